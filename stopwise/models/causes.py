"""Classify an alert's cause from its text using a decision list (Yarowsky, 1994).

The cause is usually one short phrase surrounded by place names and passenger advice. Using only
the most predictive unigram or bigram ignores that noise, regardless of text length.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sqrt,
    struct,
    upper,
    when,
)

from stopwise.functions.feed import CAUSE
from stopwise.functions.times import as_utc
from stopwise.models.scoring import ScoredPredictions
from stopwise.operators.joins import join_lookup
from stopwise.operators.picks import first_per_key, greatest_per_key
from stopwise.schemas import ALERTS
from stopwise.session import materialize

# Added to every alert, so its rule acts as a fallback to the most frequent cause.
_FALLBACK_TERM = ""

# Z-score of the Wilson interval, which penalises the precision of rules with low support.
_WILSON_Z = 2.0


def learn_cause_rules(alerts: DataFrame) -> DataFrame:
    """Learn one rule per ``term`` in labelled alerts: its most frequent cause and a ``strength``.

    Strength is the lower bound of the Wilson score interval for the rule's precision.
    """
    grouped = alerts.select("cause", explode(_extract_terms()).alias("term")).groupBy(
        "term", "cause"
    )
    hits, total = F.max("count"), F.sum("count")
    margin = sqrt(hits * (1 - hits / total) + _WILSON_Z**2 / 4) * _WILSON_Z
    return (
        grouped.count()
        .groupBy("term")
        .agg(
            F.max(struct("count", "cause"))["cause"].alias("predicted_cause"),
            ((hits + _WILSON_Z**2 / 2 - margin) / (total + _WILSON_Z**2)).alias(
                "strength"
            ),
        )
    )


def apply_cause_rules(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each alert's id, stored cause and ``predicted_cause`` from its best matching rule."""
    terms = alerts.select("entity_id", "cause", explode(_extract_terms()).alias("term"))
    best_matches = first_per_key(
        join_lookup(terms, rules, ["term"]),
        ["entity_id"],
        [desc("strength"), "predicted_cause"],
    )
    return best_matches.select("entity_id", "cause", "predicted_cause")


def classify_alert_cause(
    alerts: DataFrame, cutoff: datetime | str
) -> ScoredPredictions:
    """Train on labelled alerts last seen before ``cutoff`` and predict the cause of the rest."""
    latest = greatest_per_key(
        alerts.select(*ALERTS.names), ["entity_id"], ["fetched_at"]
    )
    is_labelled = col("cause") != CAUSE.default
    is_training = is_labelled & (col("fetched_at") < as_utc(cutoff))
    rules = materialize(learn_cause_rules(latest.where(is_training)), "cause-rules")
    is_correct = when(
        is_labelled, col("predicted_cause").eqNullSafe(col("cause")).cast("double")
    )
    metrics = {"examples": count(is_correct), "accuracy": avg(is_correct)}
    return ScoredPredictions(
        apply_cause_rules(latest.where(~is_training), rules), metrics
    )


def _extract_terms() -> Column:
    """Extract the distinct unigrams and bigrams from the full header and description."""
    # Uppercase first so that case folding also normalises variants such as "ß" and "SS".
    text = lower(upper(concat_ws(". ", "header_text", "description_text")))
    unigrams = regexp_extract_all(text, lit(r"(\p{L}++)"))
    bigrams = regexp_extract_all(text, lit(r"(?<!\p{L})(?=(\p{L}++ \p{L}++))"))
    return array_distinct(concat(array(lit(_FALLBACK_TERM)), unigrams, bigrams))
