"""Detect and redact personal data (PII) using only built-in functions, without a shuffle.

Candidate generators produce overlapping spans, boosted trees score each span from its format and
context, and a calibrated threshold per kind selects the spans to redact. The trees are trained on a
bounded sample and compiled into a SQL expression, so no text is ever sent to Python.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    concat,
    exists,
    explode_outer,
    expr,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from stopwise.llm.boosting import BoostingConfig, Forest, sigmoid
from stopwise.llm.columns import let, unique_column_name, whole_text
from stopwise.llm.span_candidates import KINDS, find_candidate_spans, with_features
from stopwise.llm.spans import slice_indexed_text, encode_utf32, exclusive_scan

_DEFAULT_BOOSTING = BoostingConfig(trees=40, depth=6, learning_rate=0.4, ridge=1.0)


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree span classifier with Platt scaling and a decision threshold per kind."""

    forest: Forest
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate is personal data."""
        return sigmoid(self.slope * self.forest.margins(features) + self.intercept)

    def as_sql(self, features: str) -> str:
        """Return a SQL expression that computes the calibrated probability from a feature array."""
        log_odds = (
            f"{self.slope!r}D * ({self.forest.as_sql(features)}) + {self.intercept!r}D"
        )
        return f"0.5D + 0.5D * tanh(0.5D * ({log_odds}))"


def fit_span_model(
    annotated_df: DataFrame,
    max_candidates: int = 30_000,
    recall_weight: float = 2.0,
    boosting: BoostingConfig = _DEFAULT_BOOSTING,
) -> SpanModel:
    """Train on fully annotated texts whose ``spans`` have a ``kind``, ``start`` and ``end``.

    A candidate is positive if it exactly matches an annotated span. A deterministic sample of at
    most ``max_candidates`` is collected, and three quarters of it is used to train the trees. The
    holdout is used to calibrate scores and choose the threshold that maximizes F-beta for each
    kind, with ``recall_weight`` as beta. Kinds with no positive holdout examples default to 0.5.
    If there are no candidates, the model selects nothing.
    """
    candidates_df = _with_candidates(
        annotated_df.select(whole_text(), "spans"), "text", "candidates"
    )
    candidates_df = candidates_df.select("*", inline("candidates"))

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == col("start")) & (span["end"] == col("end"))
        return same_offsets & (span["kind"] == _kind_name(col("kind")))

    label = exists("spans", matches_candidate).eqNullSafe(True).alias("label")
    sample_hash = xxhash64("text", "kind", "start", "end").alias("draw")
    examples_df = candidates_df.where(~col("base")).select(
        sample_hash, "kind", label, "features"
    )
    rows = examples_df.orderBy("draw", "label").take(max_candidates)
    if not rows:
        return SpanModel(
            boosting.fit(np.zeros((0, 1)), np.zeros(0)),
            0.0,
            -1.0,
            _default_thresholds(),
        )
    hashes, kinds, labels, features = map(np.array, zip(*rows))
    is_holdout = hashes % 4 == 0
    forest = boosting.fit(features[~is_holdout], labels[~is_holdout])
    calibration = fit_platt_scaling(
        forest.margins(features[is_holdout]), labels[is_holdout]
    )
    model = SpanModel(forest, *calibration, _default_thresholds())
    for kind_index in np.unique(kinds[is_holdout & labels]):
        kind_mask = is_holdout & (kinds == kind_index)
        probabilities = model.probabilities(features[kind_mask])
        model.thresholds[KINDS[kind_index]] = find_best_threshold(
            probabilities, labels[kind_mask], recall_weight
        )
    return model


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the detected personal data ``spans`` and the ``redacted`` text to each document.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``score``.
    Spans flagged ``base`` are well-formed addresses, card numbers and international numbers, and
    are always included with a score of 1. Other spans are included if they meet the threshold for
    their kind and aren't contained in another span. Spans are sorted by start, then in
    :data:`KINDS` order. Overlapping spans are replaced by a single placeholder named after the
    first, such as ``<EMAIL>``.

    Texts are never truncated. Null text has no spans and stays null. Rows are processed
    independently, including duplicates and null ids, and empty input returns no rows. Other
    columns are preserved unless an output column has the same name.
    """
    text_col = unique_column_name(docs, "whole_text")
    spans_col = unique_column_name(docs, "candidates")
    df = _with_candidates(
        docs.drop("spans", "redacted").withColumn(text_col, whole_text()),
        text_col,
        spans_col,
    )
    thresholds = ", ".join(f"{model.thresholds[kind]!r}D" for kind in KINDS)
    # This field order sorts each span after every span that contains it.
    selected_sql = f"""sort_array(filter(
        transform({spans_col}, it -> named_struct(
            'start', it.start, 'shortness', -it.end, 'added', NOT it.base,
            'doubt', -if(it.base, 1D, {model.as_sql("it.features")}),
            'kind', it.kind, 'end', it.end)),
        it -> NOT it.added OR -it.doubt >= array({thresholds})[it.kind]))"""
    df = df.withColumn(spans_col, _evaluate_once(expr(selected_sql)))
    spans = col(spans_col)
    prev_max_ends = exclusive_scan(transform(spans, lambda span: span["end"]), greatest)
    spans_with_max_end = zip_with(
        spans, prev_max_ends, lambda span, max_end: span.withField("reach", max_end)
    )
    redacted = when(size(spans) > 0, _redact_spans(col(text_col), spans)).otherwise(
        col("text")
    )
    output_cols = {"spans": _select_outermost_spans(spans), "redacted": redacted}
    return (
        df.withColumn(spans_col, _evaluate_once(spans_with_max_end))
        .withColumns(output_cols)
        .drop(text_col, spans_col)
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return its slope and intercept.

    See Platt, "Probabilistic outputs for support vector machines" (1999). Smoothed targets keep
    the coefficients finite when the margins separate the classes perfectly.
    """
    if labels.all() or not labels.any():
        return 1.0, 0.0
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return float(coefficients[0]), float(coefficients[1])


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold that maximizes F-beta, midway between the two scores it separates."""
    negated_scores, score_indices = np.unique(-probabilities, return_inverse=True)
    true_positives = np.bincount(score_indices, labels).cumsum()
    num_selected = np.bincount(score_indices).cumsum()
    best_index = np.argmax(
        true_positives / (recall_weight**2 * labels.sum() + num_selected)
    )
    return float(-np.append(negated_scores, 0)[best_index : best_index + 2].mean())


def _default_thresholds() -> dict[str, float]:
    return dict.fromkeys(KINDS, 0.5)


def _with_candidates(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    candidates_df = df.withColumn(
        output_col, _evaluate_once(find_candidate_spans(col(text_col)))
    )
    return candidates_df.withColumn(
        output_col, _evaluate_once(with_features(col(output_col), col(text_col)))
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer can't inline it at every reference."""
    return explode_outer(array(value))


def _kind_name(kind: Column) -> Column:
    return lit(list(KINDS))[kind]


def _select_outermost_spans(spans: Column) -> Column:
    def to_sort_key(span: Column) -> Column:
        return struct(
            *(
                span[name].alias(name)
                for name in ("start", "kind", "end", "added", "doubt")
            )
        )

    def to_output_struct(span: Column) -> Column:
        return struct(
            _kind_name(span["kind"]).alias("kind"),
            *(span[name].cast("long").alias(name) for name in ("start", "end")),
            (-span["doubt"]).alias("score"),
            (~span["added"]).alias("base"),
        )

    selected_spans = F.filter(
        spans, lambda span: ~span["added"] | (span["end"] > span["reach"])
    )
    return transform(
        sort_array(transform(selected_spans, to_sort_key)), to_output_struct
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact(utf32_text: Column) -> Column:
        def redact_segment(span: Column) -> Column:
            placeholder = concat(lit("<"), upper(_kind_name(span["kind"])), lit(">"))
            preceding_text = slice_indexed_text(
                utf32_text, span["reach"], span["start"]
            )
            return when(
                span["start"] >= span["reach"], concat(preceding_text, placeholder)
            )

        trailing_text = slice_indexed_text(
            utf32_text, array_max(transform(spans, lambda span: span["end"]))
        )
        return concat(array_join(transform(spans, redact_segment), ""), trailing_text)

    return let(encode_utf32(text), redact)
