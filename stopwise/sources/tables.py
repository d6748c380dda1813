"""Locate and read the transit tables in a data directory."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopwise.functions.times import as_utc, utc_date
from stopwise.operators.alerts import NullKeys
from stopwise.schemas import ALL_TABLES, FEEDS, REALTIME_TABLES, TIMETABLE_TABLES
from stopwise.session import map_concurrently, scratch_path, use_small_splits
from stopwise.storage.files import Folder
from stopwise.storage.realtime import (
    LOG_TABLES,
    LoadFunction,
    RealtimeStore,
    load_loose,
)
from stopwise.storage.schedule import ScheduleStore


class Tables:
    """Access to the tables in a data directory by name.

    A table is read from the standalone Parquet file or directory ``<name>.parquet``, falling back
    to the store that ingestion and schedule refreshes maintain in the same directory. Reading a log
    table applies :func:`use_small_splits` to the session.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        if any(ALL_TABLES[name] == ALL_TABLES[log_name] for log_name in LOG_TABLES):
            use_small_splits(self.spark)
        if self._is_stored(name):
            store_cls = RealtimeStore if name in REALTIME_TABLES else ScheduleStore
            return store_cls(self.spark, self.folder.uri).read(name)
        if not self._is_plain(name):
            columns = ", ".join(ALL_TABLES[name].names)
            raise FileNotFoundError(
                f"this job needs a table of {columns} at {self.path(name)}"
            )
        return self.spark.read.schema(ALL_TABLES[name]).parquet(self.path(name))

    def __contains__(self, name: str) -> bool:
        return self._is_plain(name) or self._is_stored(name)

    def path(self, name: str) -> str:
        """Return the path of the standalone Parquet table ``name``."""
        return f"{self.folder.uri}/{name}.parquet"

    def present(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested tables that exist, keyed by name."""
        return {name: self[name] for name in names if name in self}

    def timetable(self, all_columns: bool = False) -> dict[str, DataFrame]:
        """Return the timetable tables keyed by name, optionally with non-standard columns."""
        if all_columns and not self._is_stored("routes"):
            return map_concurrently(
                self.spark,
                lambda name: self.spark.read.parquet(self.path(name)),
                TIMETABLE_TABLES,
            )
        return {name: self[name] for name in TIMETABLE_TABLES}

    def realtime(self) -> dict[str, DataFrame]:
        """Return trip updates, vehicle positions and alerts, keyed by table name."""
        return {name: self[name] for name in REALTIME_TABLES}

    def log(
        self,
        name: str,
        since: datetime | str | None = None,
        until: datetime | str | None = None,
    ) -> DataFrame:
        """Return the rows fetched in ``[since, until)``, with their ``fetch_date``.

        When reading from a store, other date partitions are pruned without listing their files.
        """
        since, until = (as_utc(bound) if bound else None for bound in (since, until))
        if name in LOG_TABLES and self._is_stored(name):
            use_small_splits(self.spark)
            table = RealtimeStore(self.spark, self.folder.uri).tables[name]
            start_date = since.date() if since else date.min
            end_date = until.date() if until else date.max
            partitions = [
                day
                for day in table.partitions()
                if str(start_date) <= day <= str(end_date)
            ]
            df = table.read(partitions, with_partition=True)
        else:
            df = self[name].withColumn("fetch_date", utc_date("fetched_at"))
        if since:
            df = df.where(col("fetched_at") >= since)
        if until:
            df = df.where(col("fetched_at") < until)
        return df

    def recent(self, name: str) -> DataFrame:
        """Read the minimal part of a realtime table guaranteed to include its latest cycle."""
        if name in LOG_TABLES and self._is_stored(name):
            table = RealtimeStore(self.spark, self.folder.uri).tables[name]
            committed = (table.folders([day]) for day in reversed(table.partitions()))
            non_empty = (
                dirs
                for dirs in committed
                if any(map(table.folder.children, dirs.values()))
            )
            return table.read(next(non_empty, []))
        return self[name]

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a standalone Parquet table as a stream, including files added later."""
        if not self._is_plain(name):
            raise FileNotFoundError(
                f"this job streams the files at {self.path(name)}. To keep the same live table in a"
                " store, run `stopwise watch` on the store's landing folder"
            )
        reader = self.spark.readStream.schema(ALL_TABLES[name])
        reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        # A glob lets the path be a single file. Otherwise the file source requires a directory.
        return reader.parquet(f"{self.folder.uri}/{{{name}.parquet}}")

    def realtime_store(
        self,
        path: str | None = None,
        null_keys: NullKeys = "distinct",
        names: Collection[str] = FEEDS,
        load: LoadFunction = load_loose,
    ) -> RealtimeStore:
        """Open the store at ``path``, seeding ``names`` from this directory's standalone tables.

        Defaults to the store in this directory if there is one, or else a new scratch store.
        Tables that have already been written to are left unchanged.
        """
        if path is None:
            has_store = any(map(self._is_stored, REALTIME_TABLES))
            path = self.folder.uri if has_store else scratch_path(self.spark, "store")
        seed_tables = {name: self[name] for name in names if self._is_plain(name)}
        return RealtimeStore(self.spark, path, null_keys).create_tables(
            seed_tables, load
        )

    def _is_plain(self, name: str) -> bool:
        return self.folder.exists(f"{name}.parquet")

    def _is_stored(self, name: str) -> bool:
        if self._is_plain(name):
            return False
        if name in TIMETABLE_TABLES:
            return self.folder.exists(ScheduleStore.FOLDER)
        return name in REALTIME_TABLES and self.folder.exists(name)
