"""Jobs that audit or rewrite the logs, or maintain tables derived from them."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, input_file_name, lit

from stopwise.analytics import coverage
from stopwise.jobs import activity, exports, final_calls
from stopwise.jobs.batches import PAYLOAD_KEY
from stopwise.jobs.compaction import compact, load_arranged
from stopwise.jobs.replay import replay_payloads
from stopwise.plans.fragments import CALLS, epoch_timestamp
from stopwise.session import map_concurrently, scratch_path
from stopwise.sources import landing
from stopwise.sources.tables import Tables
from stopwise.storage.realtime import LOG_TABLES

_SEQUENCE_COLUMNS = {
    "trip_updates": "stop_sequence",
    "vehicle_positions": "current_stop_sequence",
}


def audit_ingestion(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile each captured cycle against the logs as missing, partial, complete or surplus.

    Run this before deleting old payloads. It checks the logs in ``store_dir`` if given, otherwise
    those in ``data_dir``. A surplus means that a batch was stored twice.
    """
    store = Tables(spark, store_dir or data_dir)
    logs = {name: store[name] for name in LOG_TABLES}
    return coverage.audit_ingestion(Tables(spark, data_dir)["feed_snapshots"], logs)


def replay_archived_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    archive_dir: str | None = None,
    since: datetime | str | None = None,
    until: datetime | str | None = None,
) -> DataFrame:
    """Repair both logs by replaying the payloads in a time range, and return each cycle's outcome.

    Run this after a decoder change, or when an audit finds missing or duplicated cycles. The store
    must have no concurrent writers. Payloads in ``[since, until)`` are read from ``landing_dir``
    and its ``archive_dir``, listing only the matching dates, or otherwise from ``feed_snapshots``.
    A cycle is unchanged, added, replaced or, if the payloads can't account for its rows, skipped.
    Tables derived from a replaced cycle are not updated and must be rebuilt.
    """
    if archive_dir and not landing_dir:
        raise ValueError(
            "an archive_dir needs the landing_dir whose files were moved there"
        )
    tables = Tables(spark, data_dir)
    store = tables.realtime_store(out_dir, names=LOG_TABLES)

    def read_snapshots(feed: str) -> DataFrame:
        if landing_dir is None:
            return tables.log("feed_snapshots", since, until).drop("fetch_date")
        snapshots = landing.scan_feed_snapshots(
            spark, landing_dir, [feed], since, until
        )
        if archive_dir:
            archive_path = landing.archived_landing_path(
                spark, landing_dir, archive_dir
            )
            archived = landing.scan_feed_snapshots(
                spark, archive_path, [feed], since, until
            )
            snapshots = archived.unionByName(
                snapshots.join(archived, PAYLOAD_KEY, "left_anti")
            )
        return snapshots.drop("n_bytes", "path")

    def replay_feed(feed: str) -> DataFrame:
        cycles = replay_payloads(read_snapshots(feed), feed, store)
        return cycles.select(lit(feed).alias("table_name"), "*")

    replay_results = map_concurrently(spark, replay_feed, LOG_TABLES)
    store.settle()
    return reduce(DataFrame.union, replay_results.values())


def polling_gaps(
    spark: SparkSession, data_dir: str, longer_than_seconds: int = 60
) -> DataFrame:
    """Find the periods in which a log has no polling cycles, so downstream reports have no data.

    High row counts on both sides of a gap indicate a collector outage; low counts indicate a pause
    in service.
    """
    tables = Tables(spark, data_dir)
    return coverage.find_polling_gaps(
        {name: tables[name] for name in LOG_TABLES}, longer_than_seconds
    )


POLLING_GAPS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, lag(fetched_at) OVER in_turn AS stopped_at,
        fetched_at AS resumed_at, (epoch_us(fetched_at) - epoch_us(stopped_at)) / 1e6 AS seconds,
        lag(count(*)) OVER in_turn AS rows_before, count(*) AS rows_after
    FROM {name} GROUP BY fetched_at WINDOW in_turn AS (ORDER BY fetched_at) QUALIFY seconds > 60"""
    for name in LOG_TABLES
)


def compact_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact both logs into a few sorted files per day and return daily control totals.

    Polling produces thousands of small files a day. A store is compacted in place, while plain
    Parquet logs are rewritten into a store at ``out_dir``.
    """
    store = Tables(spark, data_dir).realtime_store(
        out_dir, names=LOG_TABLES, load=load_arranged
    )

    def compute_totals(name: str) -> DataFrame:
        log = (
            store.tables[name]
            .read(with_partition=True)
            .withColumn("table_name", lit(name))
        )
        return _control_totals(log, _SEQUENCE_COLUMNS[name])

    map_concurrently(spark, compact, [store.tables[name] for name in LOG_TABLES])
    store.settle()
    return reduce(DataFrame.union, map(compute_totals, LOG_TABLES))


def _control_totals(log: DataFrame, sequence_col: str) -> DataFrame:
    group_cols = ["table_name", "fetch_date"]
    cycles = log.select(*group_cols, "fetched_at").distinct()
    trip_totals = log.groupBy(
        *group_cols, "trip_id", input_file_name().alias("file")
    ).agg(count("*").alias("rows"), F.sum(sequence_col).alias("sequences"))
    return (
        trip_totals.unionByName(cycles, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            count("fetched_at").alias("cycles"),
            count_distinct("trip_id").alias("trips"),
            F.sum("sequences").alias("sequence_sum"),
            count_distinct("file").alias("files"),
        )
    )


def merge_final_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Incrementally merge the log into the table of final stop predictions and return the table.

    The table is much smaller than the log. A daily run with the same ``out_dir`` merges the new
    day, plus any earlier day with late-arriving rows. ``days`` restricts the merge to those dates.
    """
    table = final_calls.final_calls_table(
        spark, out_dir or scratch_path(spark, "final-calls")
    )
    log = Tables(spark, data_dir)["trip_updates"]
    final_calls.merge_final_calls(log.inputFiles(), table, days)
    return table.read()


MERGE_FINAL_CALLS_SQL = f"""
WITH {CALLS}
SELECT last_predictions.*, first_fetched_at FROM last_predictions JOIN (
    SELECT trip_id, start_date, stop_sequence, min(fetched_at) AS first_fetched_at
    FROM trip_updates GROUP BY ALL) USING (trip_id, start_date, stop_sequence)
"""


def approx_distinct_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct counts of trip runs and stops.

    Daily distinct counts are not additive, but their sketches can be merged. The row with a null
    date is the total across all days, computed from the sketches alone.
    """
    table = activity.activity_table(spark, out_dir or scratch_path(spark, "activity"))
    activity.update_daily_summaries(
        Tables(spark, data_dir)["trip_updates"].inputFiles(), table
    )
    return activity.estimate_distinct_activity(table.read())


def export_vehicle_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the vehicle log with readable timestamps for external tools and return the export."""
    positions = Tables(spark, data_dir)["vehicle_positions"]
    return exports.export_vehicle_log(
        positions, out_dir or scratch_path(spark, "vehicle-log")
    )


EXPORT_VEHICLE_LOG_SQL = f"""
SELECT * REPLACE (
    replace(strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || '+00:00' AS fetched_at),
    {epoch_timestamp("timestamp")} AS reported_at
FROM vehicle_positions
"""
