"""Compact a polled table's small files into a few sorted files per partition."""

import math
from collections import Counter
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from stopwise.storage.files import is_own
from stopwise.storage.table import (
    Batch,
    ConcurrentWriteError,
    Table,
    batch_number,
    is_arranged,
)

# Each file is sorted by a single task, which needs about 200 bytes per row.
ROWS_PER_FILE = 2_000_000
WRITES_PER_MERGE = 30

_FEW_FILES = 4
_FEW_ROWS = 50_000


class CompactionError(RuntimeError):
    """Row counts differ between the rewritten and original files. The originals stay in use."""


def compact(table: Table) -> int:
    """Compact each partition into a few sorted files and return how many partitions were rewritten.

    Retries once after a concurrent commit, so that the new batch is included.
    """

    def compact_once() -> int:
        uncompacted = [
            partition
            for partition, files in _files(table).items()
            if len(set(map(batch_number, files))) > 1
            or not all(map(is_arranged, files))
        ]
        if uncompacted:
            _rewrite_partitions(table, uncompacted)
        return len(uncompacted)

    with suppress(ConcurrentWriteError):
        return compact_once()
    return compact_once()


def compact_small_files(batch: Batch) -> None:
    """Compact the partitions that a committed batch appended to, once they have many small files.

    A partition is rewritten once it has grown by 50%, which bounds write amplification. Partitions
    with files from an earlier run are skipped: those files can't be reclaimed, so a rewrite would
    double the partition's storage.
    """
    for write in batch.writes:
        if not write.arranged:
            table = write.table
            partition_files = _files(table, write.partitions - write.replacing)
            if to_compact := [
                partition
                for partition, files in partition_files.items()
                if _needs_compaction(table, files)
            ]:
                _rewrite_partitions(table, to_compact)


def load_arranged(table: Table, rows: DataFrame) -> None:
    """Load ``rows`` into a new table as sorted, compacted files."""
    with table.batch() as batch:
        _write_sorted(batch, table, rows.withColumn(*table.partitioning[:2]))


def _rewrite_partitions(table: Table, partitions: Sequence[str]) -> None:
    with table.batch() as batch:
        _write_sorted(
            batch, table, table.read(partitions, with_partition=True), partitions
        )


def _write_sorted(
    batch: Batch,
    table: Table,
    rows: DataFrame,
    overwrite_partitions: Sequence[str] = (),
) -> None:
    """Write ``rows`` as sorted files, failing the batch on a row count mismatch in any partition.

    Rows are range-partitioned by the table's partition and sort columns. This clusters each key
    into few files while still splitting a skewed day or key across as many tasks as it needs.
    """
    partition_col = table.partitioning.name

    def count_by_partition(df: DataFrame) -> Counter:
        return Counter(
            dict(df.groupBy(df[partition_col].cast("string")).count().collect())
        )

    expected = count_by_partition(rows)
    # Allow smaller files when cores would otherwise be idle.
    parallelism = min(
        table.spark.sparkContext.defaultParallelism, _FEW_FILES * len(expected)
    )
    total = expected.total()
    num_files = max(
        math.ceil(total / ROWS_PER_FILE), min(parallelism, total // _FEW_ROWS), 1
    )
    repartitioned = rows.repartitionByRange(num_files, partition_col, *table.sort_by)
    if (
        count_by_partition(
            batch.write(
                table, repartitioned, overwrite_partitions, arranged=True
            ).rows()
        )
        != expected
    ):
        raise CompactionError(table.location)


def _files(table: Table, partitions: set[str] | None = None) -> dict[str, list[str]]:
    return {
        partition: [f"{folder}/{name}" for name in table.folder.children(folder)]
        for partition, folder in table.folders(partitions).items()
    }


def _needs_compaction(table: Table, files: Sequence[str]) -> bool:
    uncompacted_batches = {
        batch_number(file) for file in files if not is_arranged(file)
    }
    if len(uncompacted_batches) < WRITES_PER_MERGE or not all(map(is_own, files)):
        return False
    compacted_bytes = sum(
        table.folder.size(file) for file in files if is_arranged(file)
    )
    return 2 * table.folder.size(files[0].rpartition("/")[0]) >= 3 * compacted_bytes
