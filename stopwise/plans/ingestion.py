"""Jobs that ingest captured realtime payloads into the stored tables.

A new store in ``out_dir`` is seeded from the data directory's realtime tables, which are never
modified.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from stopwise.functions.times import utc_date
from stopwise.jobs.batches import store_payloads
from stopwise.jobs.upkeep import register_store
from stopwise.operators.alerts import ALERT_KEY, ALERT_ORIGIN, classify_merge_actions
from stopwise.operators.flatten import flatten_feed
from stopwise.operators.quarantine import unusable_payloads
from stopwise.schemas import FEEDS
from stopwise.session import materialize, save, scratch_path
from stopwise.sources import landing
from stopwise.sources.tables import Tables
from stopwise.streaming import ingest
from stopwise.streaming.runner import DEFAULT_INTERVAL_SECONDS

_FILES_PER_TASK = 500


def create_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create any missing realtime tables and return each table's schema and row count.

    The tables are registered under ``database`` in the session catalog and inspected through it.
    """
    database = register_store(
        spark, Tables(spark, data_dir).realtime_store(out_dir).path, database
    )
    summary_dfs = [
        df.agg(
            lit(name).alias("table_name"),
            lit(df.schema.toDDL()).alias("columns"),
            count("*").alias("row_count"),
        )
        for name, df in ((name, spark.table(f"{database}.{name}")) for name in FEEDS)
    ]
    return reduce(DataFrame.union, summary_dfs)


def ingest_once(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    strict: bool = False,
    archive_dir: str | None = None,
) -> DataFrame:
    """Ingest all pending payloads and return payload and row counts per table.

    Schedule this job when minutes of latency are acceptable. Payloads are read from ``landing_dir``
    if given, otherwise from the ``feed_snapshots`` table. Malformed payloads are quarantined unless
    ``strict`` is set. Reruns with the same ``out_dir`` process only new files. If ``archive_dir``
    is set, landed files are moved there so that later runs don't have to list them.
    """
    tables = Tables(spark, data_dir)
    store = tables.realtime_store(out_dir)
    return ingest.ingest_once(
        _payloads(tables, landing_dir, archive_dir), store, strict
    )


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    follow: bool = False,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream payloads into the store, then summarize it by table, fetch date and route.

    With ``follow``, the stream triggers every ``interval_seconds`` (minimum 15) until interrupted.
    Otherwise it stops once it has caught up. Row counts are logged for each micro-batch. If
    ``archive_dir`` is set, landed files are moved there so that triggers list only new files.
    """
    tables = Tables(spark, data_dir)
    store = tables.realtime_store(out_dir)
    payloads = _payloads(tables, landing_dir, archive_dir)
    ingest.ingest_stream(payloads, store, interval_seconds if follow else None)
    table_dfs = [
        store.read(name).selectExpr(
            f"'{name}' table_name", "route_id", "entity_id", "fetched_at"
        )
        for name in FEEDS
    ]
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", utc_date("fetched_at").alias("fetch_date"), "route_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("entity_id").alias("entities"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def append_trip_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one row per stop prediction in the payloads and return the full log.

    Use this to backfill the log from a fixed batch of snapshots. Each row carries its payload's
    capture time. Payloads are not deduplicated, so one captured twice is stored twice.
    """
    return _write_feed(Tables(spark, data_dir), "trip_updates", out_dir)


def append_vehicle_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one row per entity in the vehicle payloads and return the full log.

    Use this to backfill the log from a fixed batch of snapshots. A report is stored for every poll
    that returned it, so that vehicles that stopped reporting can be detected later.
    """
    return _write_feed(Tables(spark, data_dir), "vehicle_positions", out_dir)


def upsert_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the alert payloads, keyed by alert and route, and return the full table.

    The latest row overwrites all columns, even if a text field is now missing. Expired alerts are
    retained. Rows with a null route never match the merge key, so each poll inserts another.
    """
    return _write_feed(Tables(spark, data_dir), "alerts", out_dir)


def upsert_alerts_one_per_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert alerts with null-safe key matching and return the merge action for each key.

    This avoids duplicating network-wide alerts, which have no route, on every poll. ``action`` is
    ``inserted`` for a new key, ``updated`` if the stored row was replaced, and ``kept`` otherwise.
    """
    tables = Tables(spark, data_dir)
    store = tables.realtime_store(out_dir, null_keys="equal", names=["alerts"])
    before_df = (
        store.tables["alerts"]
        .read()
        .select(*ALERT_KEY, "fetched_at", *ALERT_ORIGIN.names)
    )
    before_df = materialize(before_df, "alerts-before")
    store_payloads(tables["feed_snapshots"], "alerts", store)
    store.settle()
    return classify_merge_actions(before_df, store.tables["alerts"].read())


def flatten_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the trip update payloads into log rows without storing them."""
    return flatten_feed(Tables(spark, data_dir)["feed_snapshots"], "trip_updates")


def flatten_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the vehicle payloads into log rows without storing them."""
    return flatten_feed(Tables(spark, data_dir)["feed_snapshots"], "vehicle_positions")


def flatten_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the alert payloads into one row per payload, alert and affected route.

    The stored table holds only the latest version of an alert. This shows what passengers were told
    at any earlier poll.
    """
    return flatten_feed(Tables(spark, data_dir)["feed_snapshots"], "alerts")


def quarantine_bad_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid payloads and return them with their rejection reasons.

    Valid payloads are written to ``<out_dir>/feed_snapshots.parquet`` for downstream jobs.
    """
    out_dir = out_dir or scratch_path(spark, "triage")
    snapshots = Tables(spark, data_dir)["feed_snapshots"]
    quarantined = save(unusable_payloads(snapshots), f"{out_dir}/quarantine.parquet")
    save(
        snapshots.join(quarantined, "snapshot_id", "anti"),
        f"{out_dir}/feed_snapshots.parquet",
    )
    return quarantined.drop("content")


def scan_feed_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[str] | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Replay the captured payloads into a landing directory and return metadata for its files.

    ``feeds`` and the capture time bounds, if given, prune the directories that are listed.
    """
    out_dir = out_dir or scratch_path(spark, "landing")
    num_files = landing.land_feed_snapshots(
        Tables(spark, data_dir)["feed_snapshots"], out_dir
    )
    # By default, Spark would launch one task for every 32 of these small files.
    num_tasks = max(spark.sparkContext.defaultParallelism, num_files // _FILES_PER_TASK)
    snapshots = landing.scan_feed_snapshots(
        spark, out_dir, feeds, since, until
    ).coalesce(num_tasks)
    return snapshots.selectExpr(
        "snapshot_id",
        "feed",
        "fetched_at",
        "n_bytes",
        "sha2(content, 256) AS sha256",
        "path",
    )


def _payloads(
    tables: Tables, landing_dir: str | None, archive_dir: str | None
) -> ingest.Payloads:
    if landing_dir:
        return ingest.Payloads.from_landing(tables.spark, landing_dir, archive_dir)
    return ingest.Payloads.from_table(tables)


def _write_feed(tables: Tables, feed: str, out_dir: str | None) -> DataFrame:
    store = tables.realtime_store(out_dir, names=[feed])
    store_payloads(tables["feed_snapshots"], feed, store)
    store.settle()
    return store.read(feed)
