"""Storage for each publisher's current timetable.

The four tables share a commit marker, so a refresh publishes them atomically. Each is partitioned
by ``shelf``, an ID shared by the publishers that were last refreshed together. A refresh writes to
an unused partition and removes its publishers' rows from their previous partitions. Timetables that
change daily thus end up in one partition that is simply truncated, while the others are neither
read nor rewritten.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    create_map,
    inline,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from stopwise.schemas import (
    EXTRA_COLUMNS,
    INSTANT,
    LONG,
    TEXT,
    TIMETABLE_TABLES,
    build_schema,
)
from stopwise.session import map_concurrently
from stopwise.storage.catalog import Catalog
from stopwise.storage.files import Folder
from stopwise.storage.layout import LOOKUP_KEYS
from stopwise.storage.table import Batch, Partitioning, Table

EDITIONS_SCHEMA = build_schema(
    publisher=TEXT,
    table_name=TEXT,
    archive_id=LONG,
    fetched_at=INSTANT,
    agency_id=TEXT,
    header=ArrayType(TEXT),
    row_count=LONG,
    shelf=LONG,
)

REJECTIONS_SCHEMA = build_schema(
    archive_id=LONG, publisher=TEXT, fetched_at=INSTANT, problem=TEXT
)


class ScheduleStore:
    """Stores the routes, trips, stop times and stops of every publisher under ``path``.

    ``editions`` records the source of each table, and ``rejections`` lists unusable archives.
    """

    FOLDER = "schedule"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path).uri
        self.path = f"{self.root}/{self.FOLDER}"
        self.catalog = Catalog(spark, self.root)
        self.editions = Table(spark, self.path, EDITIONS_SCHEMA, name="editions")
        self.rejections = Table(spark, self.path, REJECTIONS_SCHEMA, name="rejections")
        self.tables = {
            name: Table(
                spark,
                self.path,
                _stored_schema(name),
                Partitioning("shelf", col("shelf"), LONG),
                sort_by=("publisher", *LOOKUP_KEYS.get(name, schema.names[:1])),
                name=name,
                on_change=partial(self.catalog.follow, name, schema),
            )
            for name, schema in TIMETABLE_TABLES.items()
        }

    @contextmanager
    def drafting(self) -> Iterator["Draft"]:
        """Yield a draft whose tables are committed atomically when the block exits."""
        with self.editions.batch() as batch:
            for table in self.tables.values():
                table.create()
            yield Draft(self, batch)
        for name, table in self.tables.items():
            self.catalog.write_script(name, TIMETABLE_TABLES[name], table)

    def replace_publisher(
        self,
        publisher: str,
        timetable: Mapping[str, DataFrame],
        allow_empty: bool = False,
    ) -> None:
        """Overwrite one publisher's four tables with DataFrames of arbitrary string columns.

        A timetable with no stop times (e.g. from a mistyped agency) raises ``ValueError`` unless
        ``allow_empty`` is set.
        """
        tables, editions = {}, []
        for name, standard_schema in TIMETABLE_TABLES.items():
            df = timetable[name]
            extra_columns = [
                column for column in df.columns if column not in standard_schema.names
            ]
            map_args = [
                arg
                for column in extra_columns
                for arg in (lit(column), df[f"`{column}`"])
            ]
            tables[name] = df.select(
                *(column for column in df.columns if column not in extra_columns),
                lit(publisher).alias("publisher"),
                create_map(*map_args).cast("map<string,string>").alias("extra_columns"),
            ).to(_stored_schema(name))
            metadata = {
                "publisher": publisher,
                "table_name": name,
                "header": df.columns,
            }
            editions.append(
                struct(*(lit(v).alias(column) for column, v in metadata.items()))
            )
        editions_df = self.spark.range(1, numPartitions=1).select(
            inline(array(*editions))
        )
        with self.drafting() as draft:
            staged = map_concurrently(
                self.spark, lambda name: draft.write(tables[name], name), tables
            )
            if not allow_empty and staged["stop_times"].isEmpty():
                raise ValueError(
                    "the new timetable has no stop times, so the stored one was kept"
                )
            draft.supersede(editions_df.to(EDITIONS_SCHEMA))

    def sizes(self) -> DataFrame:
        """Return the row count, column count and source archive of every publisher's tables."""
        return self.editions.read().select(
            "publisher",
            "table_name",
            "archive_id",
            "row_count",
            array_size("header").cast("long").alias("column_count"),
        )

    def read(self, name: str) -> DataFrame:
        """Read the standard columns of one table for all publishers."""
        return self.read_by_publisher(name).select(*TIMETABLE_TABLES[name].names)

    def read_by_publisher(self, name: str) -> DataFrame:
        """Read one table for all publishers, with ``publisher`` and the ``extra_columns`` map."""
        return self.tables[name].read()

    def read_publisher(self, name: str, publisher: str) -> DataFrame:
        """Read one publisher's table with exactly the columns of its CSV file, in header order."""
        is_publisher = col("publisher") == publisher
        edition = (
            self.editions.read()
            .where(is_publisher & (col("table_name") == name))
            .first()
        )
        if edition is None:
            raise KeyError(f"no timetable is stored for publisher {publisher!r}")
        df = self.tables[name].read([str(edition.shelf)]).where(is_publisher)
        standard_columns = TIMETABLE_TABLES[name].names
        return df.select(
            *(
                (
                    column
                    if column in standard_columns
                    else col("extra_columns")[column].alias(column)
                )
                for column in edition.header
            )
        )


class Draft:
    """New timetables staged for an unused partition, invisible until ``batch`` is committed."""

    def __init__(self, store: ScheduleStore, batch: Batch):
        self.batch = batch
        self._store = store
        self._stored = store.editions.read()
        self._taken = {
            shelf for (shelf,) in self._stored.select("shelf").distinct().collect()
        }
        self._shelf = lit(next(n for n in count() if n not in self._taken)).cast(LONG)
        self._written: list[DataFrame] = []

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        """Stage rows for one table, sorted by its lookup keys, and read them back."""
        table = self._store.tables[name]
        partitioned_df = rows.withColumn("shelf", self._shelf)
        staged_df = (
            self.batch.write(table, partitioned_df, arranged=True).rows().drop("shelf")
        )
        self._written.append(
            staged_df.select("publisher", lit(name).alias("table_name"))
        )
        return staged_df

    def supersede(self, editions: DataFrame) -> None:
        """Record the ``editions`` of all staged tables and delete those publishers' old rows."""
        join_keys = ["publisher", "table_name"]
        store = self._store
        counts_df = reduce(DataFrame.union, self._written).groupBy(*join_keys).count()
        metadata = {"row_count": zeroifnull("count"), "shelf": self._shelf}
        new_df = (
            editions.join(counts_df, join_keys, "left")
            .withColumns(metadata)
            .select(*EDITIONS_SCHEMA.names)
        )
        current_df = self._stored.join(editions, "publisher", "left_anti").unionByName(
            new_df
        )
        current_df = self.batch.write(
            store.editions, current_df, store.editions.partitions()
        ).rows()
        if not self._taken:
            return
        superseded_df = self._stored.join(
            current_df, ["publisher", "shelf"], "left_anti"
        )
        stale_partitions, active_partitions = (
            {str(shelf) for (shelf,) in df.select("shelf").distinct().collect()}
            for df in (superseded_df, current_df)
        )

        def delete_superseded_rows(table: Table) -> None:
            df = table.read(stale_partitions & active_partitions, with_partition=True)
            self.batch.write(
                table,
                df.join(superseded_df, "publisher", "anti"),
                stale_partitions,
                arranged=True,
            )

        if stale_partitions:
            map_concurrently(store.spark, delete_superseded_rows, store.tables.values())


def _stored_schema(name: str) -> StructType:
    return build_schema(
        build_schema(publisher=TEXT), TIMETABLE_TABLES[name], EXTRA_COLUMNS
    )
