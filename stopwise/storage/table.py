"""Single-writer partitioned Parquet tables that support appends and partition overwrites::

    <path>/<table>/<column>=<value>/version=<batch>/*.parquet

A partition resolves to its latest version directory, which is also its location in Spark's catalog.
Commits don't list the partitions, so the cost of a batch is independent of the partition count.
Tables under the same path share a commit marker, so they are updated atomically.
"""

import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType, DateType, StructType

from stopwise.schemas import TEXT, build_schema
from stopwise.storage import files
from stopwise.storage.layout import lookup_options
from stopwise.storage.marks import BatchMark, CommitMarker

# Partition for rows whose partition value is null.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

STAGING_DIR = "staging"


class Partitioning(NamedTuple):
    """A partition column and its ``value`` expression, which must yield valid directory names."""

    name: str
    value: Column
    kind: DataType = DateType()

    @property
    def text(self) -> Column:
        """The partition value as a string, in the format returned by :meth:`Table.partitions`."""
        return coalesce(self.value.cast("string"), lit(NULL_PARTITION_VALUE))


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modified the table. The failed batch commits nothing."""


class Table:
    """The table ``name`` under ``path``, whose lookup-optimized files are sorted by ``sort_by``.

    ``on_change`` is called after every batch, with the table and the partitions that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
        name: str = "data",
        on_change: Callable[
            ["Table", Collection[str]], None
        ] = lambda table, partitions: None,
    ):
        self.spark = spark
        self.folder = files.Folder(spark, path)
        self.mark = BatchMark(self.folder)
        self.name = name
        self.location = f"{self.folder.uri}/{name}"
        self.schema = schema
        self.partitioning = partitioning or Partitioning("part", lit("all"), TEXT)
        self.sort_by = sort_by
        self.on_change = on_change

    def create(self) -> None:
        """Create the table if missing, and replay the last ``on_change`` in case it was lost."""
        self.folder.create(self.name)
        targets = [target.split("/") for target in self.mark.last().moves.values()]
        self.on_change(
            self,
            {
                _parse_partition_value(dir_name)
                for name, dir_name, *_ in targets
                if name == self.name
            },
        )

    def partitions(self) -> list[str]:
        """Return the sorted partition values as strings."""
        return [
            _parse_partition_value(dir_name)
            for dir_name in self.folder.children(self.name)
            if "=" in dir_name
        ]

    def folders(self, partitions: Iterable[str] | None = None) -> dict[str, str]:
        """Map existing ``partitions`` (default: all) to their current directory under the path."""
        return self._folders_after(self.mark.last().number, partitions)

    def read(
        self, partitions: Iterable[str] | None = None, with_partition: bool = False
    ) -> DataFrame:
        """Read ``partitions`` (default: all) as of the last commit, without listing any others.

        Replaced files are retained for one more batch, or until the writer calls :meth:`settle`.
        """
        partitioning = self.partitioning
        last_batch = self.mark.last().number
        full_schema = build_schema(
            self.schema, **{partitioning.name: partitioning.kind}
        )
        folders = self._folders_after(last_batch, partitions).values()
        if not folders:
            df = self.spark.createDataFrame([], full_schema).limit(0)
        else:
            reader = self.spark.read.schema(full_schema).option(
                "basePath", self.location
            )
            df = reader.parquet(*(f"{self.folder.uri}/{folder}" for folder in folders))
            if self.mark.has_passed(last_batch):
                df = df.where(
                    ~col("_metadata.file_name").startswith(
                        _format_batch_number(last_batch + 1)
                    )
                )
        return df.select(*(full_schema if with_partition else self.schema).names)

    def progress(self) -> dict[str, Any]:
        """Return the committed progress of each input. Only the writer may call this."""
        return self._resume().progress

    def has_applied(self, progress: Mapping[str, int] | None) -> bool:
        """Return whether the committed progress is at or beyond ``progress``."""
        committed = self.progress()
        return bool(progress) and all(
            committed.get(name, -1) >= n for name, n in progress.items()
        )

    @contextmanager
    def batch(self, progress: Mapping[str, Any] | None = None) -> Iterator["Batch"]:
        """Yield a batch whose writes are committed atomically with ``progress`` on success."""
        last_commit = self._resume()
        batch = Batch(
            last_commit.number + 1, {**last_commit.progress, **(progress or {})}
        )
        try:
            yield batch
            marker = batch.as_mark()
            if self.mark.has_passed(last_commit.number):
                raise ConcurrentWriteError(self.folder.uri)
        except BaseException:
            self.folder.free(batch.staging)
            raise
        self.mark.commit(marker)
        for write in batch.writes:
            write.table.on_change(write.table, write.partitions | write.replacing)
        for folder in last_commit.replaced:
            self.folder.free(folder)

    def append(
        self, rows: DataFrame, progress: Mapping[str, int] | None = None
    ) -> None:
        """Append ``rows``, unless ``progress`` has already been committed."""
        if not self.has_applied(progress):
            with self.batch(progress) as batch:
                batch.write(self, rows)

    def replace(
        self, rows: DataFrame, progress: Mapping[str, int] | None = None
    ) -> None:
        """Overwrite the table with ``rows``, unless ``progress`` has already been committed."""
        if not self.has_applied(progress):
            with self.batch(progress) as batch:
                batch.write(self, rows, self.partitions(), arranged=True)

    def settle(self) -> None:
        """Delete the versions replaced by the last batch. The writer calls this when it is done."""
        for folder in self.mark.last().replaced:
            self.folder.free(folder)

    def write_options(self) -> dict[str, object]:
        """Return the Parquet write options for lookup-optimized files."""
        return lookup_options(self.sort_by) if self.sort_by else {}

    def level(self, partition: str) -> str:
        """Return a partition's directory name, ``<column>=<value>``."""
        return f"{self.partitioning.name}={partition}"

    def _resume(self) -> CommitMarker:
        visible_commit = self.mark.last()
        recovered_commit = self.mark.resume()
        if recovered_commit != visible_commit:
            self.create()
        return recovered_commit

    def _folders_after(
        self, number: int, partitions: Iterable[str] | None
    ) -> dict[str, str]:
        versions = {
            partition: list_partition_versions(
                self.folder, f"{self.name}/{self.level(partition)}", number
            )
            for partition in (self.partitions() if partitions is None else partitions)
        }
        return {
            partition: folders[-1] for partition, folders in versions.items() if folders
        }


class Write(NamedTuple):
    """Rows staged in ``folder`` for ``partitions``. Partitions in ``replacing`` are overwritten."""

    table: Table
    folder: str
    arranged: bool
    partitions: set[str]
    replacing: set[str]

    def rows(self) -> DataFrame:
        """Read the staged rows with their partition column. Valid only until the batch ends."""
        partitioning = self.table.partitioning
        uri = f"{self.table.folder.uri}/{self.folder}"
        full_schema = build_schema(
            self.table.schema, **{partitioning.name: partitioning.kind}
        )
        return self.table.spark.read.schema(full_schema).parquet(uri)


class Batch:
    """An atomic set of writes to the tables under one path, invisible until committed."""

    def __init__(self, number: int, progress: dict[str, Any]):
        self.number = number
        self.progress = progress
        self.writes: list[Write] = []
        self._label = f"{_format_batch_number(number)}_{files.RUN}"
        self.staging = f"{STAGING_DIR}/{self._label}_{uuid.uuid4().hex}"

    def write(
        self,
        table: Table,
        rows: DataFrame,
        overwrite_partitions: Iterable[str] = (),
        arranged: bool = False,
    ) -> Write:
        """Stage ``rows``, replacing ``overwrite_partitions`` and appending to other partitions.

        If ``rows`` already has the partition column, it is used as is. With ``arranged``, files
        are sorted for lookups.
        """
        column_name = table.partitioning.name
        staging_dir = f"{self.staging}/{files.RUN}_{uuid.uuid4().hex}"
        partition_col = (
            column_name
            if column_name in rows.columns
            else table.partitioning.value.alias(column_name)
        )
        rows = rows.select(*table.schema.names, partition_col)
        options = {}
        if arranged:
            rows = rows.sortWithinPartitions(column_name, *table.sort_by)
            options = table.write_options()
        rows.write.options(**options).partitionBy(column_name).parquet(
            f"{table.folder.uri}/{staging_dir}"
        )
        partitions = {
            _parse_partition_value(dir_name)
            for dir_name in table.folder.children(staging_dir)
            if "=" in dir_name
        }
        write = Write(
            table, staging_dir, arranged, partitions, set(overwrite_partitions)
        )
        self.writes.append(write)
        return write

    def as_mark(self) -> CommitMarker:
        """Build the commit marker, mapping each staged directory to a current or new version."""
        overwritten = {
            (write.table.name, value)
            for write in self.writes
            for value in write.replacing
        }
        moves, replaced = {}, set()
        for write in self.writes:
            table = write.table
            changed_partitions = write.partitions | write.replacing
            current_versions = table.folders(changed_partitions)
            for partition in changed_partitions:
                dir_name = table.level(partition)
                version = current_versions.get(partition)
                if version is None or (table.name, partition) in overwritten:
                    replaced.add(version)
                    version = f"{table.name}/{dir_name}/version={self._label}"
                layout_tag = "arranged" if write.arranged else "loose"
                moves[f"{write.folder}/{dir_name}"] = (
                    f"{version}/{self._label}_{layout_tag}_"
                )
        return CommitMarker(
            self.number, self.progress, self.staging, moves, sorted(replaced - {None})
        )


def list_partition_versions(
    folder: files.Folder, partition_dir: str, number: int
) -> list[str]:
    """List a partition's version directories up to and including batch ``number``, oldest first."""
    names = [
        name for name in folder.children(partition_dir) if name.startswith("version=")
    ]
    return [f"{partition_dir}/{name}" for name in names if batch_number(name) <= number]


def batch_number(name: str) -> int:
    """Parse the batch number from a version, file or staging directory name, or return 0."""
    digits = posixpath.basename(name).removeprefix("version=").partition("_")[0]
    return int(digits) if digits.isdecimal() else 0


def is_arranged(file: str) -> bool:
    """Return whether a data file was sorted for lookups when it was written."""
    return "_arranged_" in file


def read_table(spark: SparkSession, path: str, name: str = "data") -> DataFrame:
    """Read the current rows of any :class:`Table` without knowing its schema or partitioning."""
    folder = files.Folder(spark, path)
    last_batch = BatchMark(folder).last().number
    partition_versions = (
        list_partition_versions(folder, f"{name}/{dir_name}", last_batch)
        for dir_name in folder.children(name)
    )
    current_paths = [
        f"{folder.uri}/{versions[-1]}" for versions in partition_versions if versions
    ]
    if not current_paths:
        raise FileNotFoundError(f"no rows were ever written to a table at {path}")
    return spark.read.parquet(*current_paths)


def _format_batch_number(number: int) -> str:
    return f"{number:010d}"


def _parse_partition_value(dir_name: str) -> str:
    return dir_name.partition("=")[2]
