"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Frequent words are encoded as their ranks, and adjacent rank pairs are counted in tiles. Frequent
pairs are then ranked and replace the words, so two adjacent pairs overlap to form a trigram, and so
on. An n-gram can only be frequent if both of its (n-1)-grams are (the Apriori property), so pruning
infrequent items loses no results and shrinks the sequences at every level.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    length,
    lit,
    make_valid_utf8,
    substring_index,
)

from stopwise.llm.batches import CHUNK_BYTES, iter_chunks, from_blobs
from stopwise.llm.columns import whole_text
from stopwise.llm.pair_tiles import Pairs, find_frequent_pairs, pair_keys
from stopwise.llm.ranks import HEAD_SIZE, Ranking, rank_by_count
from stopwise.llm.words import TokenizedTexts, concat_utf8, split_words
from stopwise.operators.joins import join_lookup
from stopwise.operators.picks import salted_top_per_key
from stopwise.session import keeping_only_result, materialize, materialize_blobs

UNDETERMINED = "und"

# Phrases never span these delimiters.
_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_IS_DELIMITER = bytes(byte in _DELIMITERS for byte in range(256))
_IN_WORD = bytes(byte not in _DELIMITERS + b" \t" for byte in range(256))

# Sentinel rank for a delimiter or a run of infrequent items.
_GAP = -1


@keeping_only_result
def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    head_size: int = HEAD_SIZE,
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    Texts are split into segments on ``.,;:!?`` and line breaks, then tokenized on spaces and tabs,
    with A-Z lowercased. ``a`` is the count of the ``phrase`` within segments, including overlaps,
    and ``n`` is the language's total word count. Splitting a phrase gives two parts with counts
    ``l`` and ``r`` and a ``score`` of exactly ``1000 * a * n // (l * r)``. The lowest-scoring split
    is reported, with ties going to the leftmost.

    A phrase is dropped if it is contained in a longer frequent phrase that accounts for at least
    ``absorbed_percent`` of its count. ``head_size`` limits the ranks broadcast at each level.

    Texts are never truncated. Null text is treated as empty, a null ``lang`` becomes ``und``, and
    rows are not deduplicated. No other columns are read. Empty input returns no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "a phrase must occur at least once, and have at least two words"
        )
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNDETERMINED))
    texts = docs.select(whole_text(), lang.alias("lang"))
    levels = [
        rank_by_count(_count_words(texts).where(col("n") >= min_count), head_size)
    ]
    sequences = _encode_word_ranks(texts, levels[0])
    while True:
        dtype = _rank_dtype(levels[-1])
        extract_pairs = partial(_iter_pair_batches, kind=dtype)
        pair_counts = find_frequent_pairs(
            sequences, extract_pairs, min_count, levels[-1].total
        )
        levels.append(rank_by_count(pair_counts, head_size))
        if len(levels) == max_words or not levels[-1].size:
            return _score_phrases(levels, absorbed_percent)
        sequences = _encode_pair_ranks(sequences, dtype, levels[-1])


def top_collocations(phrases: DataFrame, top_k: int = 2000) -> DataFrame:
    """Return the ``top_k`` phrases per language, with a 1-based ``rank``.

    Phrases are ordered by descending ``score``, then descending frequency, then UTF-8 bytes.
    """
    return salted_top_per_key(
        phrases, ["lang"], [desc("score"), desc("a"), "phrase"], top_k, "rank"
    )


def _tokenize_with_language(chunk: pa.RecordBatch) -> TokenizedTexts:
    """Tokenize a chunk, prefixing each word with its language and a newline."""
    words = split_words(chunk["text"], _IN_WORD)
    languages = chunk["lang"].dictionary_encode()
    token_langs = np.repeat(languages.indices.to_numpy().astype(np.int64), words.counts)
    encoded = pa.array(token_langs << 32 | words.ids).dictionary_encode()
    lang_ids, word_ids = np.divmod(encoded.dictionary.to_numpy(), 1 << 32)
    parts = languages.dictionary.take(lang_ids), words.vocabulary.take(word_ids)
    keys = pc.binary_join_element_wise(
        *(part.cast(pa.string()) for part in parts), "\n"
    )
    return TokenizedTexts(encoded.indices.to_numpy(), keys, words.bounds, words.edges)


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the count ``n`` per word ``key``. The empty word holds its language's total."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
            words = _tokenize_with_language(chunk)
            total_keys = pc.binary_join_element_wise(
                chunk["lang"].cast(pa.string()), "", "\n"
            )
            yield pa.record_batch(
                {"key": words.vocabulary, "n": np.bincount(words.ids)}
            )
            yield pa.record_batch({"key": total_keys, "n": words.counts})

    return (
        texts.mapInArrow(count_partition, "key string, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _encode_word_ranks(texts: DataFrame, ranking: Ranking) -> DataFrame:
    head = ranking.head

    def extract_keys(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words = _tokenize_with_language(chunk)
        return words.vocabulary, words.owners(), words.ids

    def get_ranks(chunk: pa.RecordBatch) -> np.ndarray:
        words = _tokenize_with_language(chunk)
        is_delimiter = np.frombuffer(
            concat_utf8(chunk["text"])[0].translate(_IS_DELIMITER), bool
        )
        gap_indices = np.searchsorted(words.edges[:, 0], np.flatnonzero(is_delimiter))
        return np.insert(
            head.ranks(words.vocabulary, chunk["tail"])[words.ids], gap_indices, _GAP
        )

    df = ranking.with_tails(texts, ["text", "lang"], extract_keys)
    return _build_rank_sequences(df, "text", get_ranks, _rank_dtype(ranking))


def _encode_pair_ranks(
    sequences: DataFrame, kind: np.dtype, ranking: Ranking
) -> DataFrame:
    head = ranking.head

    def extract_keys(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ranks, offsets = from_blobs(chunk["ranks"], kind)
        starts = _pair_starts(ranks)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        pairs = pa.table(
            {"row": rows, "left": ranks[starts], "right": ranks[starts + 1]}
        )
        distinct_pairs = pairs.group_by(
            pairs.column_names, use_threads=False
        ).aggregate([])
        rows, left, right = (column.to_numpy() for column in distinct_pairs.columns)
        return pair_keys(left, right), rows, np.arange(len(rows))

    def get_ranks(chunk: pa.RecordBatch) -> np.ndarray:
        ranks, _ = from_blobs(chunk["ranks"], kind)
        starts = _pair_starts(ranks)
        pair_ranks = np.full(len(ranks), _GAP)
        pair_ranks[starts] = head.ranks(
            pair_keys(ranks[starts], ranks[starts + 1]), chunk["tail"]
        )
        return pair_ranks

    df = ranking.with_tails(sequences, ["ranks"], extract_keys)
    return _build_rank_sequences(df, "ranks", get_ranks, _rank_dtype(ranking))


def _build_rank_sequences(
    df: DataFrame,
    column: str,
    get_ranks: Callable[[pa.RecordBatch], np.ndarray],
    kind: np.dtype,
) -> DataFrame:
    """Pack each chunk's runs of two or more ``ranks`` into one row, ending each run with a gap."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column=column):
            ranks = get_ranks(chunk)
            starts = _pair_starts(ranks)
            keep_mask = np.zeros(len(ranks), bool)
            keep_mask[starts] = keep_mask[starts + 1] = keep_mask[starts + 2] = True
            if len(starts):
                yield pa.record_batch(
                    {"ranks": [ranks[keep_mask].astype(kind).tobytes()]}
                )

    return materialize_blobs(df.mapInArrow(pack, "ranks binary"), "sequences")


def _rank_dtype(ranking: Ranking) -> np.dtype:
    return np.dtype("<i4" if ranking.size < 1 << 31 else "<i8")


def _pair_starts(ranks: np.ndarray) -> np.ndarray:
    return np.flatnonzero((ranks[:-1] != _GAP) & (ranks[1:] != _GAP))


def _iter_pair_batches(
    batches: Iterator[pa.RecordBatch], kind: np.dtype
) -> Iterator[Pairs]:
    for chunk in iter_chunks(batches, 2 * CHUNK_BYTES, "ranks"):
        ranks, _ = from_blobs(chunk["ranks"], kind)
        starts = _pair_starts(ranks)
        yield ranks[starts], ranks[starts + 1]


def _score_phrases(levels: Sequence[Ranking], absorbed_percent: int) -> DataFrame:
    """Decode phrases level by level, drop absorbed ones, and score by prefix and suffix counts."""
    word = substring_index("key", "\n", -1)
    lang = F.left("key", length("key") - length(word) - 1).alias("lang")
    lang_totals = levels[0].table.where(word == "").select(lang, "n")
    count_cols = [array("n").alias(name) for name in ("prefixes", "suffixes")]
    decoded = levels[0].table.select("rank", lang, word.alias("phrase"), *count_cols)
    results = []
    for level, next_level in zip_longest(levels[1:], levels[2:]):
        decoded = materialize(_extend_phrases(decoded, level.table), "phrases")
        filtered = decoded
        if next_level:
            parts = next_level.table.selectExpr(
                "explode(array(key.left, key.right)) AS rank", "n"
            )
            filtered = decoded.join(
                parts.groupBy("rank").agg(F.max("n").alias("n")), "rank", "left"
            )
            is_absorbed = 100 * col("n") >= absorbed_percent * col("suffixes")[0]
            filtered = filtered.where(col("n").isNull() | ~is_absorbed)
        results.append(filtered.select("lang", "phrase", "prefixes", "suffixes"))
    phrases = join_lookup(reduce(DataFrame.union, results), lang_totals, ["lang"])
    return phrases.withColumn("cut", _min_split_score()).selectExpr(
        "lang", "phrase", "suffixes[0] AS a", "cut.l", "cut.r", "n", "cut.score"
    )


def _extend_phrases(phrases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the next level's phrases by joining each pair to its two overlapping subphrases.

    ``prefixes`` holds counts by increasing prefix length, ``suffixes`` by decreasing suffix length.
    """
    left_phrases = phrases.withColumnRenamed("rank", "left").drop("suffixes")
    last_word = substring_index("phrase", " ", -1).alias("word")
    right_phrases = phrases.select(col("rank").alias("right"), last_word, "suffixes")
    joined = join_lookup(pairs.select("rank", "n", "key.*"), left_phrases, ["left"])
    return join_lookup(joined, right_phrases, ["right"]).select(
        "rank",
        "lang",
        concat_ws(" ", "phrase", "word").alias("phrase"),
        concat("prefixes", array("n")).alias("prefixes"),
        concat(array("n"), "suffixes").alias("suffixes"),
    )


def _min_split_score() -> Column:
    # The products can overflow 64 bits, so use decimals to keep them exact.
    score = """CAST(suffixes[0] AS DECIMAL(38, 0)) * n * 1000
        DIV (CAST(prefixes[k - 1] AS DECIMAL(38, 0)) * suffixes[k])"""
    split = f"named_struct('score', {score}, 'k', k, 'l', prefixes[k - 1], 'r', suffixes[k])"
    return expr(f"array_min(transform(sequence(1, size(prefixes) - 1), k -> {split}))")
