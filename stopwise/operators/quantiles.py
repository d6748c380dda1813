"""Exact quantiles of an integer column, without collecting a group's values in one task.

Spark's ``percentile`` holds every distinct value of a group in one in-memory map. This module
counts values and accumulates the counts slice by slice, making a quantile an ordinary aggregate::

    ranked_values(calls, ["route_id"], "delay").groupBy("route_id").agg(quantile("delay", 0.9))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, zeroifnull

from stopwise.operators.ordered import Series, with_running_totals


def ranked_values(
    df: DataFrame, keys: Sequence[str], value_col: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` and cumulative counts per key and distinct non-null ``value_col``.

    Each column in ``sums`` is summed per key as ``<column>_total``.
    """
    counts = df.groupBy(*keys, value_col).agg(
        count("*").alias("n"), *(F.sum(name).alias(name) for name in sums)
    )
    return with_running_totals(counts, Series.by_number(keys, value_col), ["n", *sums])


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate :func:`ranked_values` to the exact, linearly interpolated quantile."""
    position = f"(n_total - 1) * {fraction}D"
    lower, upper = (
        expr(
            f"double(min(`{value_col}`) FILTER (WHERE n_so_far > {round_fn}({position})))"
        )
        for round_fn in ("floor", "ceil")
    )
    return lower + (upper - lower) * expr(f"max({position} % 1)")


def count_where(condition: Column) -> Column:
    """Aggregate :func:`ranked_values` to the number of rows whose value meets ``condition``."""
    return zeroifnull(F.sum(when(condition, col("n"))))


def weighted_mean(value_col: str) -> Column:
    """Aggregate :func:`ranked_values` to the mean, weighting each value by its count."""
    return F.sum(col(value_col).cast("double") * col("n")) / F.sum("n")
