"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from stopwise.llm.batches import annotate, iter_chunks, run_starts, count_unique
from stopwise.llm.columns import unique_column_name, whole_text
from stopwise.llm.words import concat_utf8
from stopwise.session import materialize, materialize_and_measure

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
BUCKET_BITS = 16

# Each character produces several n-grams, so use smaller chunks than in other modules.
_CHUNK_BYTES = 128 << 10
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model backed by tables in shared storage, to support any number of languages.

    ``languages`` holds the ``documents`` count of each ``lang`` and assigns it to one of ``blocks``
    broadcast blocks. ``counts`` holds the n-gram count (``grams``) per ``lang`` and ``bucket``.
    """

    languages: DataFrame
    counts: DataFrame
    blocks: int
    smoothing: float


def fit_languages(
    docs: DataFrame, smoothing: float = 0.1, block_size: int = 64
) -> LanguageModel:
    """Fit a model by counting n-grams in the full ``text`` of each row with a non-null ``lang``.

    Each task pre-aggregates counts for ``block_size`` languages at a time before the shuffle. Each
    language takes 256 kB, and inference broadcasts about ``block_size`` languages per block.
    Duplicate rows are counted separately, null texts contribute only to the priors, and empty input
    produces a model with no languages.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), whole_text()
    ).dropna()

    def flush_counts(counts_by_lang: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            buckets = np.flatnonzero(counts)
            columns = [pa.repeat(lang, len(buckets)), buckets, counts[buckets]]
            yield pa.record_batch(columns, ["lang", "bucket", "grams"])

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(int)
        for chunk in iter_chunks(batches, 4 * _CHUNK_BYTES):
            for lang in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                buckets = _ngram_cell_indices(texts, np.zeros(len(texts), int))
                counts_by_lang[lang.as_py()] += np.bincount(
                    buckets, minlength=1 << BUCKET_BITS
                )
                if len(counts_by_lang) > block_size:
                    yield from flush_counts(counts_by_lang)
        yield from flush_counts(counts_by_lang)

    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket long, grams long"
    )
    counts = partial_counts.groupBy("lang", "bucket").agg(F.sum("grams").alias("grams"))
    doc_counts = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    doc_counts, metrics = materialize_and_measure(
        doc_counts, "languages", languages=F.count("*")
    )
    num_blocks = max(math.ceil(metrics["languages"] / block_size), 1)
    block_column = {"block": pmod(xxhash64("lang"), num_blocks)}
    counts = materialize(counts, "gram-counts").withColumns(block_column)
    return LanguageModel(
        doc_counts.withColumns(block_column), counts, num_blocks, smoothing
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred``, with its posterior ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. Rows are scored independently, including
    duplicates and rows with null ids, and empty input returns no rows. Other columns are preserved
    unless an output column has the same name. Results are materialized between language blocks.
    """
    log_joint_col = unique_column_name(docs, "log_joint")
    defaults = {"lang_pred": UNDETERMINED, "score": 0.0, log_joint_col: -math.inf}
    df = docs.drop(*defaults).withColumns({k: lit(v) for k, v in defaults.items()})
    for block in range(model.blocks):
        df = _update_best_language(
            materialize(df, "languages") if block else df, model, block, log_joint_col
        )
    return df.drop(log_joint_col)


def _update_best_language(
    df: DataFrame, model: LanguageModel, block: int, log_joint_col: str
) -> DataFrame:
    """Score one block of languages and update each row's best prediction and its log joint."""
    in_block = col("block") == block
    doc_counts = dict(
        sorted(model.languages.where(in_block).select("lang", "documents").collect())
    )
    langs = np.array(list(doc_counts), object)
    log_priors = np.log(list(doc_counts.values()))
    ngrams = model.counts.where(in_block).toArrow()
    counts = np.full((len(langs), 1 << BUCKET_BITS), float(model.smoothing))
    lang_indices = pc.index_in(ngrams["lang"], pa.array(langs, pa.string())).to_numpy()
    counts[lang_indices, ngrams["bucket"].to_numpy()] += ngrams["grams"].to_numpy()
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    broadcast_log_probs = df.sparkSession.sparkContext.broadcast(log_probs)
    state_cols = ["lang_pred", "score", log_joint_col]

    def predict(chunk: pa.RecordBatch) -> dict:
        best_lang, score, max_log_joint = (np.array(chunk[name]) for name in state_cols)
        cells, cell_counts = count_unique(
            _ngram_cell_indices(chunk["text"], np.arange(len(chunk)))
        )
        if len(cells) and len(langs):
            cell_rows = cells >> BUCKET_BITS
            buckets = (cells & (2**BUCKET_BITS - 1)).astype(np.intp)
            row_starts = run_starts(cell_rows)
            log_likelihoods = [
                np.add.reduceat(weights[buckets] * cell_counts, row_starts)
                for weights in broadcast_log_probs.value
            ]
            log_joint = np.column_stack(log_likelihoods) + log_priors
            rows = cell_rows[row_starts]
            candidate = langs[log_joint.argmax(axis=1)]
            block_max = log_joint.max(axis=1)
            prev_max = max_log_joint[rows]
            is_better = (block_max > prev_max) | (block_max == prev_max) & (
                candidate < best_lang[rows]
            )
            best_lang[rows], max_log_joint[rows] = np.where(
                is_better, candidate, best_lang[rows]
            ), np.maximum(block_max, prev_max)
            prev_sum_exp = np.exp(prev_max - max_log_joint[rows]) / np.where(
                score[rows] > 0, score[rows], 1
            )
            score[rows] = 1 / (
                prev_sum_exp + np.exp(log_joint - max_log_joint[rows, None]).sum(axis=1)
            )
        return dict(zip(state_cols, (best_lang, score, max_log_joint)))

    schema = f"lang_pred string, score double, {log_joint_col} double"
    return annotate(df, predict, schema, state_cols, _CHUNK_BYTES)


def _ngram_cell_indices(texts: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Return each n-gram's flat index in a row-by-bucket matrix, given each text's row index.

    N-grams are extracted from lowercased runs of letters and may include the run's boundaries.
    """
    lowercased = pc.utf8_lower(texts)
    characters = np.frombuffer(
        f" {concat_utf8(lowercased)[0].decode()}".encode("utf-32-le"), "<U1"
    )
    is_letter = np.strings.isalpha(characters)
    code_points = characters.view(np.uint32) * is_letter
    cell_dtype = np.uint32 if row_indices.max() < 1 << (32 - BUCKET_BITS) else np.uint64
    lengths = pc.utf8_length(lowercased).to_numpy() + 1
    row_offsets = np.repeat(row_indices.astype(cell_dtype) << BUCKET_BITS, lengths)

    cells = []
    hashes = np.full(len(code_points), sys.maxunicode, np.uint32)
    interior_mask = True
    for offset in range(MAX_NGRAM_SIZE):
        count = max(len(code_points) - max(offset, 1), 0)
        hashes = (hashes[:count] + code_points[offset:][:count]) * _GOLDEN_RATIO
        hashes ^= hashes >> 15
        if offset < 2:
            is_valid = is_letter[:count] | is_letter[offset:][:count]
        else:
            is_valid = is_letter[offset - 1 :][:count] & interior_mask
            interior_mask = is_valid[:-1]
        cells.append((row_offsets[:count] | hashes >> (32 - BUCKET_BITS))[is_valid])
    return np.concatenate(cells)
