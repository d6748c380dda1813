"""Store maintenance: register tables in the SQL catalog and vacuum obsolete data."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stopwise.schemas import ALL_TABLES, FEEDS
from stopwise.storage.files import Folder
from stopwise.storage.marks import BatchMark
from stopwise.storage.realtime import RealtimeStore
from stopwise.storage.schedule import ScheduleStore
from stopwise.storage.table import (
    STAGING_DIR,
    Table,
    batch_number,
    list_partition_versions,
)

LIVE_FOLDER = "live"


class UnusedFolder(NamedTuple):
    """An obsolete directory found by vacuum, with the bytes freed and the bytes remaining."""

    table_name: str
    path: str
    bytes_freed: int
    bytes_left: int


def get_store_tables(spark: SparkSession, path: str) -> dict[str, Table]:
    """Return the seven tables of the store at ``path``, keyed by name."""
    return ScheduleStore(spark, path).tables | RealtimeStore(spark, path).tables


def register_store(spark: SparkSession, path: str, database: str | None = None) -> str:
    """Register a store's tables in a catalog database and return the database's SQL name.

    The store's writers then keep those tables up to date and register any that are still missing.
    """
    catalog = RealtimeStore(spark, path).catalog
    database = catalog.choose_database(database)
    for name, table in get_store_tables(spark, path).items():
        if table.folder.exists(table.name):
            catalog.follow(name, ALL_TABLES[name], table, None)
            catalog.write_script(name, ALL_TABLES[name], table)
    return database


def vacuum_store(spark: SparkSession, path: str) -> list[UnusedFolder]:
    """Vacuum the obsolete directories left by merges, refreshes, compaction and failed writes.

    Only files written by this process are deleted. Files from earlier runs are reported in
    ``bytes_left``; nothing reads them, so their owner can delete those paths at any time. Current
    data, receipts, checkpoints and batches that can still be committed are never included, so it is
    safe to run this concurrently with a writer and to interrupt it at any point.
    """
    store_dir = Folder(spark, path)
    live_groups = [f"{LIVE_FOLDER}/{name}" for name in store_dir.children(LIVE_FOLDER)]
    unused = []
    for group in (*FEEDS, ScheduleStore.FOLDER, *live_groups):
        folder = Folder(spark, f"{store_dir.uri}/{group}")
        for name in list(_find_superseded_folders(folder)):
            table = name.partition("/")[0]
            table_name = (
                table
                if table in ALL_TABLES
                else f"{group}/{table}".removesuffix("/data")
            )
            bytes_freed = folder.free(name)
            unused.append(
                UnusedFolder(
                    table_name, f"{folder.uri}/{name}", bytes_freed, folder.size(name)
                )
            )
    return unused


def rows_on_disk(table: Table) -> DataFrame:
    """Read every Parquet file under a table's directory, including superseded versions."""
    reader = table.spark.read.schema(table.schema).option("recursiveFileLookup", True)
    return reader.parquet(table.location)


def _find_superseded_folders(folder: Folder) -> Iterator[str]:
    last_committed = BatchMark(folder).last().number
    for table in folder.children():
        for child in folder.children(table):
            if table == STAGING_DIR and 0 < batch_number(child) <= last_committed:
                yield f"{table}/{child}"
            elif "=" in child:
                yield from list_partition_versions(
                    folder, f"{table}/{child}", last_committed
                )[:-1]
