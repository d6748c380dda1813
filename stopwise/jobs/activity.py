"""Daily HyperLogLog sketches of the prediction log, for distinct counts over any date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    nullif,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType

from stopwise.jobs.progress import read_pending_days
from stopwise.schemas import BYTES, LONG, build_schema
from stopwise.storage.table import Table

DAILY_ACTIVITY_SCHEMA = build_schema(
    fetch_date=DateType(), row_count=LONG, runs=BYTES, stops=BYTES
)

# 2^14 HyperLogLog registers take 16 kB and have a standard error of about 0.8 percent.
_REGISTER_BITS = 14


def activity_table(spark: SparkSession, path: str) -> Table:
    """Return the daily summary table at ``path``."""
    return Table(spark, path, DAILY_ACTIVITY_SCHEMA)


def update_daily_summaries(files: Sequence[str], table: Table) -> None:
    """Upsert a summary for each day that :func:`read_pending_days` finds in the log's ``files``."""
    pending_df, day_counts = read_pending_days(files, table)
    if day_counts:
        unchanged = table.read().where(
            ~col("fetch_date").cast("string").isin(list(day_counts))
        )
        table.replace(
            unchanged.unionByName(build_daily_summaries(pending_df)), day_counts
        )


def build_daily_summaries(predictions: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of runs and stops per ``fetch_date``."""
    run_hash = when(col("trip_id") != "", xxhash64("trip_id", "start_date"))
    return predictions.groupBy("fetch_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(run_hash, _REGISTER_BITS).alias("runs"),
        hll_sketch_agg(nullif("stop_id", lit("")), _REGISTER_BITS).alias("stops"),
    )


def estimate_distinct_activity(
    summaries: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Estimate distinct runs and stops per day in a range, plus a total row with a null date."""
    if first_day:
        summaries = summaries.where(col("fetch_date") >= first_day)
    if last_day:
        summaries = summaries.where(col("fetch_date") <= last_day)
    aggregates = [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        _estimate_distinct_count("runs").alias("approx_runs"),
        _estimate_distinct_count("stops").alias("approx_stops"),
    ]
    daily = summaries.groupBy("fetch_date").agg(*aggregates)
    return daily.unionByName(summaries.agg(*aggregates), allowMissingColumns=True)


def _estimate_distinct_count(sketch_col: str) -> Column:
    # An unmerged sketch's estimate depends on insertion order. A self-union forces the estimate to
    # use only the registers, which are unaffected by order or duplicates.
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))
