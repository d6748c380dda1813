"""Score document quality with boosted trees trained on full-text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stopwise.llm.batches import annotate, count_unique
from stopwise.llm.boosting import BoostingConfig, Forest
from stopwise.llm.quality_rules import STOP_WORDS
from stopwise.llm.samples import sample_doc_ids, with_texts
from stopwise.llm.words import TokenizedTexts, concat_utf8, split_words

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "symbol_share": "#*$%&|<>",
    "period_share": ".",
    "comma_share": ",;:",
    "exclamation_share": "!?",
}

STATISTICS = (
    "n_words",
    "mean_word_length",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "stutter_share",
    "words_per_line",
    "distinct_line_share",
    *_CHARACTER_CLASSES,
)

_NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 15_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest to a deterministic sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, where 1 means high quality. Only the sample's
    statistics are collected to the driver. Null labels and labels with no matching document are
    ignored, and the minimum is used when an id has several labels. If no labels remain, the
    forest always predicts 0.5.
    """
    valid_labels_df = labels.where(col("label").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min(col("label").cast("int")).alias("label")
    )
    examples_df = annotate(
        with_texts(sample_doc_ids(valid_labels_df, max_examples), docs),
        lambda chunk: compute_text_statistics(chunk["text"]),
        ", ".join(f"{name} double" for name in STATISTICS),
    )
    table = examples_df.drop("text").toArrow().sort_by("doc_id")
    features = np.column_stack([table[name].to_numpy() for name in STATISTICS])
    return boosting.fit(features, table["label"].to_numpy())


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, the probability that each full text is high quality, without a shuffle.

    Null text is treated as empty and scored with all statistics set to 0. Rows are scored
    independently, including duplicates and null ids, so identical texts get the same score and
    empty input returns no rows. An existing ``score`` column is replaced; others are preserved.
    """

    def predict(chunk: pa.RecordBatch) -> dict:
        statistics = compute_text_statistics(chunk["text"])
        return {
            "score": forest.predict(
                np.column_stack([statistics[name] for name in STATISTICS])
            )
        }

    return annotate(docs, predict, "score double")


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. Ratios with a zero denominator are 0."""
    words = split_words(texts)
    lines = split_words(texts, _NOT_NEWLINE)
    doc_indices = words.owners()
    n_words = words.counts.clip(1)
    n_lines = lines.counts.clip(1)

    def mean_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)) / n_words

    next_ids = np.append(words.ids[1:] + 1, 0)[: len(doc_indices)]
    next_ids[words.bounds[1:][words.counts > 0] - 1] = 0
    bigrams = pa.array(next_ids * len(words.vocabulary) + words.ids).dictionary_encode()
    is_stop_word = pc.is_in(
        words.vocabulary, pa.array(STOP_WORDS, words.vocabulary.type)
    )
    n_distinct_words, top_word_counts = _compute_distinct_and_top_counts(
        words, words.ids
    )
    statistics = {
        "n_words": words.counts.astype(np.float64),
        "mean_word_length": mean_per_doc(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "stop_word_share": mean_per_doc(
            is_stop_word.to_numpy(zero_copy_only=False)[words.ids]
        ),
        "distinct_word_share": n_distinct_words / n_words,
        "top_word_share": top_word_counts / n_words,
        "distinct_pair_share": _compute_distinct_and_top_counts(
            words, bigrams.indices.to_numpy()
        )[0]
        / n_words,
        "stutter_share": mean_per_doc(next_ids == words.ids + 1),
        "words_per_line": words.counts / n_lines,
        "distinct_line_share": _compute_distinct_and_top_counts(lines, lines.ids)[0]
        / n_lines,
    }
    data, offsets = concat_utf8(texts)
    for name, chars in _CHARACTER_CLASSES.items():
        mask = data.translate(bytes(chr(byte) in chars for byte in range(256)))
        match_counts = np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )
        statistics[name] = match_counts / (np.diff(offsets) - 1).clip(1)
    return statistics


def _compute_distinct_and_top_counts(
    words: TokenizedTexts, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct id count and highest id frequency, given one id per word."""
    keys, counts = count_unique(words.owners() << 32 | ids)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=len(max_counts)), max_counts
