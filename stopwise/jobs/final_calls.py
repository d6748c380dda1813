"""Incrementally maintain the latest prediction for each stop of each run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, translate

from stopwise.analytics.observations import CALL_KEY, IS_DATED_RUN
from stopwise.functions.timetable import calendar_date
from stopwise.jobs.progress import read_pending_days
from stopwise.schemas import INSTANT, TRIP_UPDATES, build_schema
from stopwise.storage.table import Partitioning, Table
from stopwise.storage.upsert import upsert

FINAL_CALLS_SCHEMA = build_schema(TRIP_UPDATES, first_fetched_at=INSTANT)


def final_calls_table(spark: SparkSession, path: str) -> Table:
    """Return the final calls table at ``path``.

    It is partitioned by service date, so merging one day of the log touches few partitions.
    """
    partitioning = Partitioning(
        "service_date", calendar_date(translate("start_date", "-", ""))
    )
    return Table(spark, path, FINAL_CALLS_SCHEMA, partitioning, sort_by=CALL_KEY)


def merge_final_calls(
    files: Sequence[str], table: Table, days: Sequence[date | str] | None = None
) -> None:
    """Upsert the pending days of the prediction log in ``files``, optionally limited to ``days``.

    Only those days are read (see :func:`read_pending_days`), and only the affected service date
    partitions are rewritten. The merge is idempotent, and days may be merged in any order.
    """
    pending_df, day_counts = read_pending_days(files, table, days)
    if day_counts:
        updates = pending_df.where(IS_DATED_RUN).withColumn(
            "first_fetched_at", col("fetched_at")
        )
        with table.batch(day_counts) as batch:
            upsert(
                batch,
                table,
                updates.select(*FINAL_CALLS_SCHEMA.names),
                _get_latest_calls,
            )


def _get_latest_calls(rows: DataFrame) -> DataFrame:
    value_cols = [
        name for name in TRIP_UPDATES.names if name not in (*CALL_KEY, "fetched_at")
    ]
    merged = rows.groupBy(*CALL_KEY).agg(
        F.max(struct("fetched_at", *value_cols)).alias("last"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    return merged.select(*CALL_KEY, "last.*", "first_fetched_at")
