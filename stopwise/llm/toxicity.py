"""Train a toxicity classifier on positive and unlabelled (PU) documents, with no negative labels.

The classifier is linear in a text's terms, which are words and word prefixes. Each feature is the
number of distinct words matching the term, normalised by the square root of the text's distinct
word count so that incidental matches don't flag long texts. Training minimises the risk from Kiryo
et al., "Positive-unlabeled learning with non-negative risk estimator" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log

from stopwise.llm.batches import (
    annotate,
    sizes_to_offsets,
    iter_chunks,
    to_list_array,
    ranges,
    count_unique,
)
from stopwise.llm.boosting import sigmoid
from stopwise.llm.samples import sample_doc_ids, with_texts
from stopwise.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from stopwise.session import materialize_and_measure

# Prefixes of these lengths let the model generalise to unseen inflections.
STEM_LENGTHS = range(3, 9)

_WINDOW_WORDS = 200
_MIN_EVIDENCE = 3.0
_VOTES_PER_TEXT = 3
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3


class SparseFeatures(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, of length ``num_rows``."""
        return np.bincount(self.rows, weights[self.columns] * self.values, num_rows)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per term. Terms are words, or prefixes ending in ``*``."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 4_000,
    max_unlabelled: int = 12_000,
) -> ToxicityModel:
    """Fit a model on deterministic samples of the ``confirmed`` toxic ids and of all ``docs``.

    ``prior`` is the fraction of all documents that are toxic, confirmed or not. Sample sizes are
    capped at ``max_confirmed`` and ``max_unlabelled``. Texts stay on the executors: only features
    for the discriminative terms are collected to the driver, and every such term gets a weight.

    Ids are deduplicated, and null or unmatched ids are ignored. If there are no confirmed
    documents, or the prior is 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be between 0 and 1")
    ids = docs.select("doc_id").dropna().distinct()
    toxic_ids = sample_doc_ids(
        ids.join(confirmed.select("doc_id"), "doc_id", "semi"), max_confirmed
    )
    sampled_ids = toxic_ids.withColumn("confirmed", lit(True)).union(
        sample_doc_ids(ids, max_unlabelled, seed=1).withColumn("confirmed", lit(False))
    )
    sample, counts = materialize_and_measure(
        with_texts(sampled_ids, docs),
        "sample",
        confirmed=count_if("confirmed"),
        all=count("*"),
    )
    if not counts["confirmed"] or prior in (0, 1):
        return ToxicityModel([], np.zeros(0), _log_odds(prior))

    sample_ratio = counts["confirmed"] / (counts["all"] - counts["confirmed"])
    term_scores = _select_discriminative_terms(sample, sample_ratio, prior)
    terms = list(term_scores)

    def extract_features(chunk: pa.RecordBatch) -> dict:
        rows, columns, values = _build_features(
            *_tokenize_and_index(chunk["text"], terms)
        )
        return {
            "terms": to_list_array(rows, columns, len(chunk)),
            "sizes": to_list_array(rows, values, len(chunk)),
        }

    table = annotate(
        sample, extract_features, "terms array<int>, sizes array<double>"
    ).drop("text")
    table = table.toArrow().sort_by(
        [("confirmed", "ascending"), ("doc_id", "ascending")]
    )
    columns = table["terms"].combine_chunks()
    values = table["sizes"].combine_chunks()
    entries = pc.list_parent_indices(columns), columns.flatten(), values.flatten()
    features = SparseFeatures(*map(np.asarray, entries))
    inverse_l2 = np.array(list(term_scores.values()))
    fitted = minimise_pu_risk(
        features, table["confirmed"].to_numpy(), prior, inverse_l2
    )
    return ToxicityModel(terms, *fitted)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, where 0.5 or more means the text is predicted toxic.

    The score is the maximum over the full text and its sliding windows (50% overlap), so clean
    text can't dilute a toxic passage. Null text is treated as empty and gets the model's base
    score. Rows are scored independently, including duplicates and null ids, so identical texts get
    identical scores and empty input returns no rows. An existing ``score`` column is replaced and
    other columns are preserved.
    """

    def predict(chunk: pa.RecordBatch) -> dict:
        words, term_indices = _tokenize_and_index(chunk["text"], model.terms)
        raw_scores = _build_features(words, term_indices).times(
            model.weights, len(chunk)
        )
        windows, text_indices = _sliding_windows(words)
        np.maximum.at(
            raw_scores,
            text_indices,
            _build_features(windows, term_indices).times(
                model.weights, len(text_indices)
            ),
        )
        return {"score": sigmoid(model.bias + raw_scores)}

    return annotate(docs, predict, "score double")


def minimise_pu_risk(
    features: SparseFeatures,
    is_positive: np.ndarray,
    prior: float,
    inverse_l2: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using Adam on the sigmoid loss.

    The negative-class risk is estimated as the loss of classifying unlabelled texts as negative,
    minus ``prior`` times the same loss on positive texts. It only drops below zero through
    overfitting, so it is clipped at zero. ``inverse_l2`` is the inverse L2 regularisation strength
    of each weight: larger values mean less shrinkage.
    """
    positive_coefs = prior * is_positive / is_positive.sum()
    negative_coefs = ~is_positive / (~is_positive).sum() - positive_coefs
    weight_decay = prior / is_positive.sum() / inverse_l2
    parameters = np.append(np.zeros(len(inverse_l2)), _log_odds(prior))
    weights, (first_moment, second_moment) = parameters[:-1], np.zeros(
        (2, len(parameters))
    )
    for step in range(_TRAINING_STEPS):
        scores = sigmoid(parameters[-1] + features.times(weights, len(is_positive)))
        logit_grads = (
            (negative_coefs * (negative_coefs @ scores > 0) - positive_coefs)
            * scores
            * (1 - scores)
        )
        weight_grads = np.bincount(
            features.columns, logit_grads[features.rows] * features.values, len(weights)
        )
        gradient = np.append(weight_grads + weight_decay * weights, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step + 1, 100)
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        weights.clip(0, out=weights)
    return weights, float(parameters[-1])


def _select_discriminative_terms(
    sample: DataFrame, sample_ratio: float, prior: float
) -> dict[str, float]:
    """Return all terms that are significantly more frequent in confirmed texts, with their scores.

    A term that occurs only in toxic texts has a lift of ``1 / prior``, so the minimum lift scales
    with that value. The score (``evidence``) is a Poisson log-likelihood ratio.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"], ALPHANUMERIC)
            terms = _expand_terms(words).dictionary_encode()
            rows, columns, counts = _term_counts(words, terms.indices)[0]
            bins = 2 * columns + chunk["confirmed"].to_numpy(zero_copy_only=False)[rows]
            totals = np.bincount(
                bins, counts.clip(0, _VOTES_PER_TEXT), 2 * len(terms.dictionary)
            )
            totals = totals.astype(np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                [terms.dictionary, *totals], ["term", "unlabelled", "confirmed"]
            )

    partial_counts = sample.mapInArrow(
        count_partition_terms, "term string, unlabelled long, confirmed long"
    )
    observed = F.sum("confirmed")
    expected = (F.sum("unlabelled") + 1) * sample_ratio
    evidence = (observed * log(observed / expected) - observed + expected).alias(
        "evidence"
    )
    term_stats = partial_counts.groupBy("term").agg(
        evidence, (observed / expected).alias("lift")
    )
    selected = term_stats.where(
        (col("lift") >= prior**-0.4) & (col("evidence") >= _MIN_EVIDENCE)
    )
    return dict(sorted(selected.drop("lift").collect()))


def _expand_terms(words: TokenizedTexts) -> pa.Array:
    """Return the lowercased vocabulary, followed by its prefixes for each stem length."""
    lowered = pc.utf8_lower(words.vocabulary).cast(pa.string())
    stems = [
        pc.utf8_replace_slice(lowered, length, 2**31, "*") for length in STEM_LENGTHS
    ]
    has_stem = [
        pc.greater_equal(pc.utf8_length(lowered), length) for length in STEM_LENGTHS
    ]
    return pa.concat_arrays(
        [lowered, *(pc.if_else(*pair, None) for pair in zip(has_stem, stems))]
    )


def _tokenize_and_index(
    texts: pa.Array, terms: list[str]
) -> tuple[TokenizedTexts, pa.Array]:
    """Tokenize texts and map each :func:`_expand_terms` entry to its ``terms`` index, or null."""
    words = split_words(texts, ALPHANUMERIC)
    return words, pc.index_in(_expand_terms(words), pa.array(terms, pa.string()))


def _sliding_windows(words: TokenizedTexts) -> tuple[TokenizedTexts, np.ndarray]:
    """Return full-size windows over texts longer than one window, and each window's text index."""
    stride = _WINDOW_WORDS // 2
    max_starts = words.counts - _WINDOW_WORDS
    counts = np.where(max_starts > 0, -(-max_starts // stride) + 1, 0)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = np.minimum(
        stride * ranges(np.zeros_like(counts), counts), max_starts[text_indices]
    )
    sizes = np.full(len(text_indices), _WINDOW_WORDS)
    positions = ranges(words.bounds[text_indices] + starts, sizes)
    return (
        TokenizedTexts(
            words.ids[positions],
            words.vocabulary,
            sizes_to_offsets(sizes),
            words.edges[positions],
        ),
        text_indices,
    )


def _build_features(words: TokenizedTexts, term_indices: pa.Array) -> SparseFeatures:
    counts, num_distinct = _term_counts(words, term_indices)
    # Scale so that a word contributes about 1 in a typical text and about 3 in the shortest ones.
    return counts._replace(
        values=counts.values * np.sqrt(200 / (20 + num_distinct[counts.rows]))
    )


def _term_counts(
    words: TokenizedTexts, term_indices: pa.Array
) -> tuple[SparseFeatures, np.ndarray]:
    """Count each text's distinct words, per term and in total.

    ``term_indices`` maps each :func:`_expand_terms` entry to a feature column, or null.
    """
    text_word_keys, _ = count_unique(words.owners() << 32 | words.ids)
    text_indices = text_word_keys >> 32
    word_ids = text_word_keys.astype(np.int32)
    pairs = []
    for word_to_column in np.split(
        term_indices.fill_null(-1).to_numpy(), 1 + len(STEM_LENGTHS)
    ):
        columns = word_to_column[word_ids]
        pairs.append(text_indices[columns >= 0] << 32 | columns[columns >= 0])
    keys, counts = count_unique(np.concatenate(pairs))
    return SparseFeatures(keys >> 32, keys.astype(np.int32), counts), np.bincount(
        text_indices
    )


def _log_odds(probability: float) -> float:
    return float(np.log((probability + 1e-12) / (1 - probability + 1e-12)))
