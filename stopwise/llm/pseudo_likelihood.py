"""Score documents by masked pseudo-likelihood, using a network trained on the whole corpus.

See Salazar et al., "Masked language model scoring" (2020). Text is split on ASCII whitespace and
ASCII letters are lowercased. Every word is ranked by frequency in a table that grows with the
corpus, and its rank is its code in the network's hierarchical softmax. Words of similar frequency
form a class. Counts only determine the tree structure: all probabilities come from the network.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    exp,
    floor,
    log2,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from stopwise.llm.batches import (
    CHUNK_BYTES,
    annotate,
    annotate_blobs,
    sizes_to_offsets,
    iter_chunks,
    from_blobs,
    to_blobs,
)
from stopwise.llm.columns import whole_text
from stopwise.llm.ranks import HEAD_SIZE, Ranking, rank_by_count
from stopwise.llm.window_network import WindowNetwork
from stopwise.llm.words import hash_strings, split_words
from stopwise.session import keeping_only_result, materialize_blobs

_KEY_DTYPE = np.dtype("<i8")
_SCORE_COLUMNS = ("n_tokens", "log_likelihood", "pseudo_perplexity")

# A model replica needs to train on about this many tokens to justify the cost of shuffling it.
_TOKENS_PER_REPLICA = 16_000_000
_ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    In each of the ``epochs``, the texts are split into ``merges`` shards. Each task trains a model
    replica on its partition of a shard, and Spark averages the replicas, weighted by token count,
    before the next shard. The parameters therefore depend slightly on partitioning. Up to
    ``head_size`` ranks are broadcast and the rest are joined, which doesn't affect the encoding.
    """

    reach: int = 2
    hidden: int = 8
    own_rows: int = 32_749
    epochs: int = 1
    merges: int = 3
    rate: float = 0.2
    head_size: int = HEAD_SIZE


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model and its ranked vocabulary, which is stored in the shared folder."""

    vocabulary: Ranking
    network: WindowNetwork
    parameters: np.ndarray


def fit_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Build the vocabulary and train the network on every token, without truncating texts.

    Null text has no tokens, and duplicate rows are counted each time. If there are no tokens, the
    network stays untrained and all words are equally likely. Only the ``text`` column is read.
    """
    vocabulary = _build_vocabulary(docs, training.head_size)
    return _train_model(
        _encode_documents(docs.select("text"), vocabulary, []), vocabulary, training
    )


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score each full text by masking one token at a time and summing natural log-probabilities.

    Adds ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity``, which is higher for less likely
    texts. These are 0, 0 and null if the text is null or has no tokens. Rows are scored
    independently, including duplicates and null ids, so identical texts get the same score and
    empty input returns no rows. Other columns are preserved unless an output column has the same
    name.
    """
    input_df = docs.drop(*_SCORE_COLUMNS)
    return _score_documents(_encode_documents(input_df, model.vocabulary, ["*"]), model)


@keeping_only_result
def score_own_corpus(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit a model to ``docs`` and return scores by ``doc_id``, encoding the texts only once."""
    vocabulary = _build_vocabulary(docs, training.head_size)
    encoded_df = _encode_documents(docs, vocabulary, ["doc_id"])
    return _score_documents(encoded_df, _train_model(encoded_df, vocabulary, training))


def _build_vocabulary(docs: DataFrame, head_size: int) -> Ranking:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
            words = split_words(chunk["text"])
            keys = hash_strings(words.vocabulary).view(_KEY_DTYPE)
            yield pa.record_batch({"key": keys, "n": np.bincount(words.ids)})

    partial_counts_df = docs.select(whole_text()).mapInArrow(
        count_words, "key long, n long"
    )
    return rank_by_count(
        partial_counts_df.groupBy("key").agg(F.sum("n").alias("n")), head_size
    )


def _num_oov_buckets(vocabulary: Ranking) -> int:
    """Return the number of extra ranks used as hash buckets for out-of-vocabulary words."""
    return max(vocabulary.size, 1024)


def _rank_dtype(vocabulary: Ranking) -> np.dtype:
    return np.dtype("<i4" if vocabulary.size < 1 << 30 else "<i8")


def _encode_documents(
    docs: DataFrame, vocabulary: Ranking, passthrough_cols: list[str]
) -> DataFrame:
    """Encode each text as word ``ranks``, keeping ``passthrough_cols`` in a ``row`` struct."""
    head = vocabulary.head
    vocab_size = vocabulary.size
    num_oov_buckets = _num_oov_buckets(vocabulary)
    dtype = _rank_dtype(vocabulary)

    def encode_common_words(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        keys = hash_strings(words.vocabulary).view(_KEY_DTYPE)
        ranks = head.ranks(pa.array(keys)).astype(dtype)[words.ids]
        rare_positions = np.flatnonzero(ranks < 0)
        rare_keys = to_blobs(
            keys[words.ids[rare_positions]],
            np.searchsorted(rare_positions, words.bounds),
        )
        return {"ranks": to_blobs(ranks, words.bounds), "rare": rare_keys}

    def extract_rare_keys(
        chunk: pa.RecordBatch,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        keys, offsets = from_blobs(chunk["rare"], _KEY_DTYPE)
        doc_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        return pa.array(keys), doc_indices, np.arange(len(keys))

    def fill_missing_ranks(chunk: pa.RecordBatch) -> dict:
        ranks, offsets = from_blobs(chunk["ranks"], dtype)
        keys, _ = from_blobs(chunk["rare"], _KEY_DTYPE)
        ranks = ranks.copy()
        tail_ranks = head.ranks(pa.array(keys), chunk["tail"])
        ranks[ranks < 0] = np.where(
            tail_ranks < 0, vocab_size + keys % num_oov_buckets, tail_ranks
        )
        return {"ranks": to_blobs(ranks, offsets)}

    df = docs.select(
        "text", *([struct(*passthrough_cols).alias("row")] if passthrough_cols else [])
    )
    df = annotate(df, encode_common_words, "ranks binary, rare binary").drop("text")
    df = vocabulary.with_tails(
        materialize_blobs(df, "common-ranks"), ["rare"], extract_rare_keys
    )
    df = annotate_blobs(
        df, fill_missing_ranks, "ranks binary", ["ranks", "rare", "tail"]
    )
    return materialize_blobs(df.drop("rare", "tail"), "ranks")


def _train_model(
    encoded_df: DataFrame, vocabulary: Ranking, training: TrainingConfig
) -> MaskedModel:
    # There are two frequency classes per power of two, so fewer than 128 rows are collected.
    classes_df = vocabulary.table.groupBy(floor(2 * log2("n"))).agg(
        count("*"), F.sum("n")
    )
    class_stats = [row[1:] for row in sorted(classes_df.collect(), reverse=True)]
    class_sizes, token_counts = np.array(
        [*class_stats, (_num_oov_buckets(vocabulary), 1)]
    ).T
    num_dedicated_rows = min(training.own_rows, int(class_sizes.sum()))
    network = WindowNetwork(
        sizes_to_offsets(class_sizes),
        num_dedicated_rows,
        training.reach,
        training.hidden,
    )
    parameters = network.initial(token_counts / token_counts.sum())

    parallelism = encoded_df.sparkSession.sparkContext.defaultParallelism
    num_replicas = max(
        parallelism, vocabulary.total // training.merges // _TOKENS_PER_REPLICA
    )
    for step in range(training.epochs * training.merges):
        shard_df = encoded_df.where(
            pmod(xxhash64("ranks"), training.merges) == step % training.merges
        )
        model = MaskedModel(vocabulary, network, parameters)
        learning_rate = training.rate / (1 + step) ** 0.5
        parameters = parameters + _compute_mean_update(
            shard_df.select("ranks").coalesce(num_replicas), model, learning_rate
        )
    return MaskedModel(vocabulary, network, parameters)


def _compute_mean_update(
    encoded_df: DataFrame, model: MaskedModel, learning_rate: float
) -> np.ndarray:
    """Train one replica per task and compute the token-weighted mean update per parameter block."""
    network = model.network
    dtype = _rank_dtype(model.vocabulary)
    initial_params = encoded_df.sparkSession.sparkContext.broadcast(model.parameters)
    schema = "block long, tokens long, change binary"

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = initial_params.value.copy()
        squared_grads = np.ones(len(initial_params.value), np.float32)
        n_tokens = 0
        for chunk in iter_chunks(batches, column="ranks"):
            ranks, offsets = from_blobs(chunk["ranks"], dtype)
            network.train(parameters, squared_grads, ranks, offsets, learning_rate)
            n_tokens += len(ranks)
        block_starts = np.arange(0, len(parameters) if n_tokens else 0, _ROWS_PER_BLOCK)
        offsets = np.append(block_starts, len(parameters)) * network.hidden
        updates = to_blobs((parameters - initial_params.value).ravel(), offsets)
        weights = np.full(len(block_starts), n_tokens)
        yield pa.record_batch(
            {"block": block_starts, "tokens": weights, "change": updates}
        )

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sums = defaultdict(float)
        weights = defaultdict(int)
        for record in (
            row
            for chunk in iter_chunks(batches, column="change")
            for row in chunk.to_pylist()
        ):
            update = np.frombuffer(record["change"], np.float32).astype(float)
            weighted_sums[record["block"]] += update * record["tokens"]
            weights[record["block"]] += record["tokens"]
        for block, n_tokens in weights.items():
            mean = (weighted_sums[block] / n_tokens).astype(np.float32).tobytes()
            yield pa.record_batch(
                {"block": [block], "tokens": [n_tokens], "change": [mean]}
            )

    means_df = (
        encoded_df.mapInArrow(train_replica, schema)
        .repartition("block")
        .mapInArrow(average_updates, schema)
    )
    update = b"".join(row.change for row in sorted(means_df.collect())) or bytes(
        model.parameters.nbytes
    )
    return np.frombuffer(update, np.float32).reshape(model.parameters.shape)


def _score_documents(encoded_df: DataFrame, model: MaskedModel) -> DataFrame:
    network = model.network
    dtype = _rank_dtype(model.vocabulary)
    parameters = encoded_df.sparkSession.sparkContext.broadcast(model.parameters)

    def score(chunk: pa.RecordBatch) -> dict:
        ranks, offsets = from_blobs(chunk["ranks"], dtype)
        log_probs = network.log_probabilities(parameters.value, ranks, offsets)
        token_counts = np.diff(offsets)
        doc_indices = np.repeat(np.arange(len(chunk)), token_counts)
        return {
            "n_tokens": token_counts,
            "log_likelihood": np.bincount(doc_indices, log_probs, len(chunk)),
        }

    scored_df = annotate_blobs(
        encoded_df, score, "n_tokens long, log_likelihood double", ["ranks"]
    )
    perplexity = exp(-try_divide("log_likelihood", "n_tokens"))
    return scored_df.withColumn("pseudo_perplexity", perplexity).select(
        "row.*", *_SCORE_COLUMNS
    )
