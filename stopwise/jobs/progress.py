"""Track which days of the prediction log a derived table still needs to process."""

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from stopwise.functions.times import as_utc, utc_date
from stopwise.schemas import INSTANT, LONG, TEXT, TRIP_UPDATES, build_schema
from stopwise.storage.table import Table

_FILE_SCHEMA = build_schema(
    file_path=TEXT, file_size=LONG, file_modification_time=INSTANT
)
_INVENTORY_SCHEMA = build_schema(_FILE_SCHEMA, fetch_date=DateType(), count=LONG)


def read_pending_days(
    files: Sequence[str], table: Table, days: Sequence[date | str] | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Return all rows for fetch dates with new data, and per-day row counts to commit as progress.

    ``files`` lists the URIs of all log files. Only new files are counted, and only files containing
    a pending day are read. Late-arriving rows are therefore always detected, and compacting the
    log doesn't trigger reprocessing. ``days`` optionally limits which days are read.
    """
    inventory = (
        _update_file_inventory(files, table)
        if files
        else table.spark.createDataFrame([], _INVENTORY_SCHEMA)
    )
    if days is not None:
        inventory = inventory.where(
            col("fetch_date").isin([as_utc(d).date() for d in days])
        )
    committed = table.progress()
    totals = inventory.groupBy("fetch_date").sum("count").collect()
    pending_counts = {
        day: count for day, count in totals if count > committed.get(day.isoformat(), 0)
    }
    is_pending = col("fetch_date").isin(list(pending_counts))
    pending_files = inventory.where(is_pending).select("file_path").distinct().collect()
    df = _read_log_files(table.spark, [row.file_path for row in pending_files]).where(
        is_pending
    )
    return df, {day.isoformat(): count for day, count in pending_counts.items()}


def _update_file_inventory(files: Sequence[str], table: Table) -> DataFrame:
    """Update and return the row counts per file and day, stored alongside the derived table."""
    inventory_table = Table(
        table.spark, f"{table.folder.uri}/inventory", _INVENTORY_SCHEMA
    )
    metadata_cols = [f"_metadata.{name}" for name in _FILE_SCHEMA.names]
    counts, new_files = inventory_table.read(), files
    if inventory_table.partitions():
        current_files = table.spark.read.load(
            list(map(unquote, files)), "binaryFile"
        ).select(*metadata_cols)
        counts = counts.join(current_files, _FILE_SCHEMA.names, "left_semi")
        new_files = [
            row.file_path
            for row in current_files.join(counts, _FILE_SCHEMA.names, "anti").collect()
        ]
    if not new_files:
        return counts
    new_df = _read_log_files(table.spark, new_files).select(
        *metadata_cols, "fetch_date"
    )
    inventory_table.replace(counts.union(new_df.groupBy(*new_df.columns).count()))
    return inventory_table.read()


def _read_log_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    df = spark.read.schema(TRIP_UPDATES).parquet(*map(unquote, files))
    return df.withColumn("fetch_date", utc_date("fetched_at"))
