"""Upsert rows into a table by key, reading and rewriting only the affected partitions."""

import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stopwise.schemas import TEXT
from stopwise.session import materialize_and_measure, temporary_tables
from stopwise.storage import layout
from stopwise.storage.table import Batch, Partitioning, Table

# Reduces a DataFrame to one row per key.
MergeFunction = Callable[[DataFrame], DataFrame]

FIRST_BUCKETS = 8
ROWS_PER_BUCKET = 20_000

# Up to this row count, a write spends more time opening files than writing data.
FEW_ROWS = 500_000


def upsert(
    batch: Batch, table: Table, rows: DataFrame, merge_fn: MergeFunction
) -> None:
    """Upsert ``rows`` into a table whose partition value (e.g. a date) is derived from the key."""
    with temporary_tables(table.spark):
        merged_df, metrics = materialize_and_measure(
            merge_fn(rows).select(*table.schema.names),
            "news",
            partitions=collect_set(table.partitioning.text),
            size=F.count("*"),
        )
        row_count, stale_partitions = metrics["size"], list(
            table.folders(metrics["partitions"])
        )
        if stale_partitions:
            existing_df = table.read(stale_partitions)
            merged_df, row_count = (
                merge_fn(existing_df.union(merged_df)),
                row_count + existing_df.count(),
            )
        if row_count <= FEW_ROWS:
            merged_df = _repartition_for_write(
                merged_df, table.partitioning.value, len(metrics["partitions"])
            )
        batch.write(table, merged_df, stale_partitions, arranged=True)


class KeyedTable(Table):
    """A table hash-partitioned on ``key``, for rows whose timestamps keep changing.

    The bucket count grows with the table, so each holds at most about :data:`ROWS_PER_BUCKET`
    rows. A batch reads and writes at most one bucket per key, regardless of table size. Over the
    table's lifetime, rebucketing rewrites each row about twice.

    Rows without a key are append-only. ``apart`` evaluates to their partition value, which must
    not be numeric, and to null for keyed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        apart: Column | None = None,
        **options: Any,
    ):
        self.key = key
        self._apart = lit(None).cast("string") if apart is None else apart
        initial_partitioning = Partitioning("bucket", self._bucket(FIRST_BUCKETS), TEXT)
        super().__init__(spark, path, schema, initial_partitioning, **options)
        self._count_name = f"{self.name}_buckets"

    def bucket_count(self) -> int:
        """Return the current number of hash buckets."""
        return self.mark.last().progress.get(self._count_name, FIRST_BUCKETS)

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read all rows of the buckets that ``keys`` hash to, for joining against those keys."""
        buckets = keys.select(self._hashed(self.bucket_count())).distinct().collect()
        return self.read([bucket for (bucket,) in buckets])

    def upsert(
        self,
        batch: Batch,
        rows: DataFrame,
        merge_fn: MergeFunction,
        rebuild: bool = False,
    ) -> None:
        """Upsert keyed ``rows`` into their buckets, and append those without a key.

        With ``rebuild``, all existing rows are also merged and rebucketed. This is needed once if
        they were loaded without deduplication, or if the key definition has changed.
        """
        num_buckets = self.bucket_count()
        is_keyed = self._apart.isNull()
        rows = rows.select(*self.schema.names)
        with temporary_tables(self.spark):
            updates_df, metrics = materialize_and_measure(
                merge_fn(rows.union(self.read()) if rebuild else rows).select(
                    *self.schema.names
                ),
                "news",
                buckets=collect_set(when(is_keyed, self._hashed(num_buckets))),
                keys=count_if(is_keyed),
                size=F.count("*"),
            )
            stale_buckets = [] if rebuild else list(self.folders(metrics["buckets"]))
            existing_df = self.read(stale_buckets)
            avg_bucket_rows = metrics["keys"] / num_buckets + (
                existing_df.count() / len(stale_buckets) if stale_buckets else 0
            )
            if avg_bucket_rows > ROWS_PER_BUCKET:
                num_buckets <<= math.ceil(
                    math.log2(2 * avg_bucket_rows / ROWS_PER_BUCKET)
                )
                stale_buckets = (
                    []
                    if rebuild
                    else [value for value in self.partitions() if value.isdecimal()]
                )
                existing_df = self.read(stale_buckets)
            merged_df = (
                merge_fn(existing_df.union(updates_df)) if stale_buckets else updates_df
            )
            bucketed_df = merged_df.withColumn("bucket", self._bucket(num_buckets))
            if metrics["size"] + len(stale_buckets) * avg_bucket_rows <= FEW_ROWS:
                bucketed_df = _repartition_for_write(
                    bucketed_df, col("bucket"), len(metrics["buckets"])
                )
            else:
                bucketed_df = bucketed_df.hint("rebalance", "bucket")
            batch.write(
                self,
                bucketed_df,
                self.partitions() if rebuild else stale_buckets,
                arranged=True,
            )
        batch.progress[self._count_name] = num_buckets

    def write_options(self) -> dict[str, object]:
        """Return options with small pages, so lookups can skip most of a bucket's one row group."""
        page_rows = layout.ROWS_PER_GROUP // 100
        return {**super().write_options(), "parquet.page.row.count.limit": page_rows}

    def _hashed(self, count: int) -> Column:
        return pmod(xxhash64(*self.key), count).cast("string")

    def _bucket(self, count: int) -> Column:
        return coalesce(self._apart, self._hashed(count))


def _repartition_for_write(
    rows: DataFrame, partition_col: Column, partitions: int
) -> DataFrame:
    """Repartition a small write across cores, keeping each table partition in a single task.

    Adaptive query execution coalesces by size, which would leave one task to open every file
    sequentially.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(min(cores, partitions), 1), partition_col)
