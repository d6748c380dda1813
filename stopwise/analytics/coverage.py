"""Completeness checks for the two log tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, unix_micros, when, zeroifnull

from stopwise.functions.times import MICROS_PER_SECOND
from stopwise.operators.flatten import flatten_feed
from stopwise.operators.ordered import Series, with_previous

_CYCLE_KEY = ["table_name", "fetched_at"]


def find_polling_gaps(
    logs: Mapping[str, DataFrame], threshold_seconds: int = 60
) -> DataFrame:
    """Find long gaps between a log's consecutive polling cycles, with both cycles' row counts."""
    gap_micros = unix_micros("fetched_at") - unix_micros("previous.fetched_at")
    return (
        with_previous(
            _count_rows_per_cycle(logs, "size"),
            Series.by_time(["table_name"], "fetched_at"),
        )
        .where(gap_micros > threshold_seconds * MICROS_PER_SECOND)
        .select(
            "table_name",
            col("previous.fetched_at").alias("stopped_at"),
            col("fetched_at").alias("resumed_at"),
            (gap_micros / MICROS_PER_SECOND).alias("seconds"),
            col("previous.size").alias("rows_before"),
            col("size").alias("rows_after"),
        )
    )


def audit_ingestion(snapshots: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile payload row counts with stored row counts for each non-empty captured cycle."""
    expected_counts = _count_rows_per_cycle(
        {feed: flatten_feed(snapshots, feed) for feed in logs}, "expected_rows"
    )
    stored_rows = zeroifnull("stored_rows")
    expected_rows = col("expected_rows")
    status = (
        when(stored_rows == 0, "missing")
        .when(stored_rows < expected_rows, "partial")
        .when(stored_rows > expected_rows, "surplus")
        .otherwise("complete")
    )
    joined = expected_counts.join(
        _count_rows_per_cycle(logs, "stored_rows"), _CYCLE_KEY, "left"
    )
    return joined.withColumns({"stored_rows": stored_rows, "status": status})


def _count_rows_per_cycle(logs: Mapping[str, DataFrame], count_col: str) -> DataFrame:
    tagged_logs = [
        df.select(lit(name), "fetched_at").toDF(*_CYCLE_KEY)
        for name, df in logs.items()
    ]
    return (
        reduce(DataFrame.union, tagged_logs)
        .groupBy(*_CYCLE_KEY)
        .agg(count("*").alias(count_col))
    )
