"""Jobs that build or maintain a store and report statistics on the data visible to readers."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from stopwise.functions.times import as_utc
from stopwise.jobs import refresh, upkeep
from stopwise.jobs.batches import store_payloads
from stopwise.jobs.compaction import compact, load_arranged
from stopwise.operators.subset import DEFAULT_AGENCY
from stopwise.plans.defaults import FIRST_REFRESH
from stopwise.schemas import FEEDS, REALTIME_TABLES, TIMETABLE_TABLES
from stopwise.session import (
    map_concurrently,
    materialize,
    scratch_path,
    run_concurrently,
)
from stopwise.sources.tables import Tables
from stopwise.storage.layout import LOOKUP_KEYS
from stopwise.storage.realtime import LOG_TABLES, RealtimeStore
from stopwise.storage.schedule import ScheduleStore
from stopwise.streaming import ingest


def build_sql_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    agency_id: str = DEFAULT_AGENCY,
) -> DataFrame:
    """Load archives and payloads into a new store with its seven tables registered for SQL queries.

    Refreshes the timetable, ingests the payloads, then repeats both to demonstrate idempotency.
    After each stage, statistics for every table in ``database`` are collected with plain SQL.
    """
    tables = Tables(spark, data_dir)
    path = out_dir or scratch_path(spark, "store")
    realtime = RealtimeStore(spark, path)
    schedule = ScheduleStore(spark, path)
    database = upkeep.register_store(spark, path, database)

    def load_timetable() -> None:
        refresh.refresh_schedule(tables["schedule_archives"], schedule, agency_id)

    def load_feeds() -> None:
        ingest.ingest_stream(
            ingest.Payloads.from_table(tables), realtime, interval_seconds=None
        )

    stages = {
        "refreshed": [load_timetable],
        "ingested": [load_feeds],
        "repeated": [load_timetable, load_feeds],
    }
    stage_stats = []
    for stage, loaders in stages.items():
        for loader in loaders:
            loader()
        table_stats = [
            spark.sql(
                f"""SELECT '{stage}' AS stage, '{name}' AS table_name, count(*) AS row_count,
                    count(DISTINCT {schema.names[0]}) AS ids,
                    max(timestamp({_fetch_time_expr(name)})) AS last_fetched_at
                FROM {database}.{name}"""
            )
            for name, schema in (TIMETABLE_TABLES | REALTIME_TABLES).items()
        ]
        stage_stats.append(materialize(reduce(DataFrame.union, table_stats), stage))
    return reduce(DataFrame.union, stage_stats)


def index_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the tables for lookups by trip, route, vehicle and stop, and report key statistics.

    Plain tables are written to a store at ``out_dir``, while an existing store is compacted in
    place. Lookup jobs on that store can then skip most non-matching rows. Returns one row per
    table, key column and value, with its row count and its first and last fetch times.
    """
    tables = Tables(spark, data_dir)
    store = tables.realtime_store(out_dir, load=load_arranged)
    store_tables = Tables(spark, store.path)

    def read_range_partitioned(name: str) -> DataFrame:
        if name not in tables:
            return spark.createDataFrame([], TIMETABLE_TABLES[name])
        df = spark.read.parquet(tables.path(name))
        return df.repartitionByRange(*LOOKUP_KEYS[name]) if name in LOOKUP_KEYS else df

    def publish_timetable() -> None:
        if store_tables.folder.uri != tables.folder.uri:
            timetable = map_concurrently(
                spark, read_range_partitioned, TIMETABLE_TABLES
            )
            ScheduleStore(spark, store.path).replace_publisher(
                "", timetable, allow_empty=True
            )

    run_concurrently(
        spark, publish_timetable, *(partial(compact, t) for t in store.tables.values())
    )
    store.settle()
    key_value_dfs = [
        store_tables[name]
        .selectExpr(
            *keys,
            f"timestamp({_fetch_time_expr(name)}) AS time",
            f"'{name}' AS table_name",
        )
        .unpivot(["table_name", "time"], list(keys), "key_column", "key_value")
        for name, keys in LOOKUP_KEYS.items()
    ]
    return (
        reduce(DataFrame.union, key_value_dfs)
        .groupBy("table_name", "key_column", "key_value")
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("first_fetched_at"),
            F.max("time").alias("last_fetched_at"),
        )
    )


def maintain_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_refresh: datetime | str = FIRST_REFRESH,
    batches: int = 3,
    agency_id: str = DEFAULT_AGENCY,
) -> DataFrame:
    """Run refreshes, batch ingestion and compaction on a store, then vacuum the obsolete files.

    The timetable is refreshed from the archives fetched before ``first_refresh``, then from all
    archives. ``batches`` sets the number of payload batches. Returns each table's visible and
    replaced row counts, the bytes freed, and an on-disk row count to confirm that no obsolete rows
    remain.
    """
    tables = Tables(spark, data_dir)
    store = tables.realtime_store(out_dir)
    schedule = ScheduleStore(spark, store.path)
    archives = tables["schedule_archives"]

    def refresh_twice() -> DataFrame:
        initial_archives = archives.where(F.col("fetched_at") < as_utc(first_refresh))
        initial_sizes = materialize(
            refresh.refresh_schedule(initial_archives, schedule, agency_id),
            "first-refresh",
        )
        current_sizes = refresh.refresh_schedule(archives, schedule, agency_id)
        replaced_sizes = initial_sizes.join(
            current_sizes, ["publisher", "archive_id"], "left_anti"
        )
        return replaced_sizes.selectExpr("table_name", "row_count AS rows_replaced")

    def ingest_feed(feed: str) -> int:
        input_count = store.read(feed).count()
        bucket = pmod(xxhash64("snapshot_id"), batches)
        for batch in range(batches):
            payloads = tables["feed_snapshots"].where(bucket == batch)
            input_count += store_payloads(payloads, feed, store).rows_decoded
        if feed in LOG_TABLES:
            compact(store.tables[feed])
        return input_count

    replaced_counts, input_counts = run_concurrently(
        spark, refresh_twice, lambda: map_concurrently(spark, ingest_feed, FEEDS)
    )
    store.write_scripts()
    vacuum_results = upkeep.vacuum_store(spark, store.path)

    table_stats = [replaced_counts]
    for name, table in upkeep.get_store_tables(spark, store.path).items():
        name_col = lit(name).alias("table_name")
        row_count = count("*")
        rows_replaced = (
            input_counts[name] - row_count if name in input_counts else lit(0)
        )
        bytes_freed = lit(
            sum(r.bytes_freed for r in vacuum_results if r.table_name == name)
        )
        on_disk_df = upkeep.rows_on_disk(table)
        table_stats += [
            table.read().agg(
                name_col,
                row_count.alias("row_count"),
                rows_replaced.alias("rows_replaced"),
            ),
            on_disk_df.agg(
                name_col,
                row_count.alias("rows_on_disk"),
                bytes_freed.alias("bytes_freed"),
            ),
        ]
    metric_columns = ("row_count", "rows_replaced", "rows_on_disk", "bytes_freed")
    stats_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_stats
    )
    return stats_df.groupBy("table_name").agg(
        *(F.sum(col).alias(col) for col in metric_columns)
    )


def _fetch_time_expr(table: str) -> str:
    return "fetched_at" if table in REALTIME_TABLES else "NULL"


INDEX_STORE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{key}' AS key_column, {key} AS key_value,
        count(*) AS row_count, min({_fetch_time_expr(name)}::TIMESTAMPTZ) AS first_fetched_at,
        max({_fetch_time_expr(name)}::TIMESTAMPTZ) AS last_fetched_at
    FROM {name} GROUP BY {key}""" for name, keys in LOOKUP_KEYS.items() for key in keys
)
