"""List, validate and extract timetable archives.

Each row holds an archive inline in ``content`` or references a file in ``location``. Files are
accessed with range reads, so they can be of any size, including ZIP64. Compressed members aren't
splittable, so the unit of work is one member for file-backed archives and the whole archive for
inline ones. Decompression is streamed and never loads a whole member into memory.
"""

import hashlib
import io
import lzma
import shutil
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stopwise.schemas import LONG, TEXT, TIMETABLE_TABLES, build_schema
from stopwise.session import materialize, scratch_path, temporary_tables
from stopwise.storage.files import Folder, open_task_input, task_output
from stopwise.storage.table import Table

TIMETABLE_MEMBERS = tuple(f"{name}.txt" for name in TIMETABLE_TABLES)

CHUNK_BYTES = 1 << 20

# An output batch is flushed to Spark once it reaches this many bytes or rows.
_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 10_000

# Exceptions raised by a corrupt, encrypted or unsupported ZIP, depending on where reading fails.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class RejectedArchiveError(Exception):
    """Raised when an archive is unusable. The message gives the rejection reason."""


class StorageError(Exception):
    """Raised when a storage read fails. Fails the task, as the archive itself may be valid."""


class ArchiveSplit(NamedTuple):
    """An open archive file and the members assigned to one task (``share``).

    A ``None`` entry in ``share`` represents all members that weren't explicitly requested.
    """

    archive_id: int
    file: BinaryIO
    share: Sequence[str | None]


class _RangeReader(io.RawIOBase):
    """A seekable file wrapper that fetches only the requested byte range on each read."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._place, self._size)[whence]
        if position < 0:
            raise OSError("an offset lies before the start of the file")
        self._place = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._place)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._place)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


@contextmanager
def rejecting_damage() -> Iterator[None]:
    """Re-raise errors from reading a corrupt ZIP as :class:`RejectedArchiveError`."""
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise RejectedArchiveError(f"unreadable: {error}") from error


def open_archive(file: BinaryIO, required: Iterable[str] = ()) -> zipfile.ZipFile:
    """Open a ZIP and check that its central directory lists the ``required`` top-level members."""
    with rejecting_damage():
        archive = zipfile.ZipFile(file)
    if missing := [name for name in required if name not in archive.namelist()]:
        raise RejectedArchiveError(f"missing member: {', '.join(missing)}")
    return archive


def check_members(archive: zipfile.ZipFile, besides: Iterable[str] = ()) -> None:
    """Reject an archive if any member fails to decompress.

    Members listed in ``besides`` are skipped because they are read elsewhere.
    """
    skipped_entries = list(map(archive.getinfo, besides))
    for entry in archive.infolist():
        if entry not in skipped_entries:
            _check_member(archive, entry)


def _check_member(archive: zipfile.ZipFile, entry: zipfile.ZipInfo | str) -> None:
    with rejecting_damage(), archive.open(entry) as member:
        while member.read(CHUNK_BYTES):
            pass


def as_files(archives: DataFrame) -> DataFrame:
    """Write any inline ``content`` to shared files, so that multiple tasks can open each archive."""
    if "content" not in archives.columns:
        return archives
    output_dir = Folder(
        archives.sparkSession, scratch_path(archives.sparkSession, "archives")
    ).uri

    def write_archive(split: ArchiveSplit) -> list[dict]:
        location = f"{output_dir}/{split.archive_id}.zip"
        with task_output(location) as target:
            shutil.copyfileobj(split.file, target, CHUNK_BYTES)
        return [{"location": location}]

    return expand_archives(archives, build_schema(location=TEXT), write_archive).drop(
        "problem"
    )


def assign_members_to_tasks(archives: DataFrame, members: Iterable[str]) -> DataFrame:
    """Add the ``share`` column, which lists the members of each :class:`ArchiveSplit`.

    File-backed archives are exploded to one row per requested member, plus one for the rest.
    """
    all_members = lit([*members, None]).cast("array<string>")
    if "content" in archives.columns:
        return archives.withColumn("share", all_members)
    splits = archives.withColumn(
        "share", explode(transform(all_members, lambda x: array(x)))
    )
    # Repartition explicitly: these rows are tiny regardless of how much work they represent.
    return splits.repartition(archives.sparkSession.sparkContext.defaultParallelism)


def expand_archives(
    archives: DataFrame,
    added_schema: StructType,
    expand: Callable[[ArchiveSplit], Iterable[dict]],
) -> DataFrame:
    """Flat-map each archive with ``expand``, whose rows must match ``added_schema``.

    Input columns other than ``content`` and ``share`` are passed through. Rows are streamed as
    they are produced. If an archive is rejected, a final row gives the reason in ``problem``.
    """
    passthrough_schema = archives.drop("content", "share").schema
    added_schema = build_schema(added_schema, problem=TEXT)
    row_type = to_arrow_type(added_schema)

    def expand_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
        for index in range(len(batch)):
            split = _open_split(batch, index)
            try:
                with split.file:
                    yield from ((index, row) for row in expand(split))
            except RejectedArchiveError as error:
                yield index, {"problem": str(error)}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indexed_rows in _batch_rows(expand_batch(batch)):
                indices, rows = zip(*indexed_rows)
                columns = (
                    batch.select(passthrough_schema.names).take(list(indices)).columns
                )
                columns += pa.array(rows, row_type).flatten()
                yield pa.RecordBatch.from_arrays(
                    columns, passthrough_schema.names + added_schema.names
                )

    return archives.mapInArrow(
        process_partition, build_schema(passthrough_schema, added_schema)
    )


def _open_split(batch: pa.RecordBatch, index: int) -> ArchiveSplit:
    row = {name: batch[name][index] for name in batch.column_names}
    if "content" in row:
        source = pa.BufferReader(row["content"].as_buffer())
    else:
        source = open_task_input(row["location"].as_py())
    members = row["share"].as_py() if "share" in row else []
    return ArchiveSplit(
        row["archive_id"].as_py(), io.BufferedReader(_RangeReader(source)), members
    )


def _batch_rows(
    indexed_rows: Iterator[tuple[int, dict]],
) -> Iterator[list[tuple[int, dict]]]:
    batch, batch_bytes = [], 0
    for index, row in indexed_rows:
        batch.append((index, row))
        batch_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def list_archive_members(archives: DataFrame) -> DataFrame:
    """Return one row per entry in each ZIP's central directory, without extracting anything.

    An unreadable or empty archive produces one row with a null ``member``.
    """

    def list_entries(split: ArchiveSplit) -> list[dict]:
        base_row = {"archive_bytes": split.file.seek(0, io.SEEK_END)}
        try:
            entries = open_archive(split.file).infolist()
        except RejectedArchiveError:
            entries = []
        return [
            {
                **base_row,
                "member_pos": i,
                "member": entry.orig_filename,
                "n_bytes": entry.file_size,
            }
            for i, entry in enumerate(entries)
        ] or [base_row]

    entry_schema = build_schema(
        archive_bytes=LONG, member_pos=LONG, member=TEXT, n_bytes=LONG
    )
    return expand_archives(
        _select_source_columns(archives), entry_schema, list_entries
    ).select("archive_id", *entry_schema.names)


def extract_schedule_archives(
    archives: DataFrame, staging_dir: str, members: Sequence[str] = TIMETABLE_MEMBERS
) -> tuple[DataFrame, DataFrame]:
    """Extract ``members`` of every valid archive to ``<staging_dir>/<archive_id>/<member>``.

    Returns the extracted files and the rejected archives with their reasons. Both are also saved
    to the table ``<staging_dir>/report``. Writes are atomic and idempotent: a file appears at its
    final path only once complete, and a task retry or rerun overwrites it with the same bytes.
    """
    spark = archives.sparkSession
    archives = _select_source_columns(archives)
    staging_uri = Folder(spark, staging_dir).uri

    def validate_split(split: ArchiveSplit) -> list[dict]:
        archive = open_archive(split.file, members)
        for name in split.share:
            if name is None:
                check_members(archive, besides=members)
            else:
                _check_member(archive, name)
        return []

    def extract_split(split: ArchiveSplit) -> Iterator[dict]:
        archive = open_archive(split.file, members)
        for name in filter(None, split.share):
            path = f"{staging_uri}/{split.archive_id}/{name}"
            digest = hashlib.sha256()
            size = 0
            with archive.open(name) as member, task_output(path) as target:
                while chunk := member.read(CHUNK_BYTES):
                    digest.update(chunk)
                    size += target.write(chunk)
            yield {
                "member": name,
                "n_bytes": size,
                "sha256": digest.hexdigest(),
                "path": path,
            }

    file_schema = build_schema(member=TEXT, n_bytes=LONG, sha256=TEXT, path=TEXT)
    with temporary_tables(spark):
        # Validate everything first so that a corrupt archive is never partially extracted.
        validation_results = expand_archives(
            assign_members_to_tasks(archives, members), build_schema(), validate_split
        )
        rejected = materialize(
            collect_archive_problems(validation_results, ["archive_id"]), "rejected"
        )
        valid_archives = archives.join(rejected, "archive_id", "left_anti")
        files = expand_archives(
            assign_members_to_tasks(valid_archives, members), file_schema, extract_split
        ).drop("location")
        table = Table(spark, f"{staging_uri}/report", files.schema)
        table.replace(files.unionByName(rejected, allowMissingColumns=True))
    report = table.read()
    return (
        report.where("problem IS NULL").drop("problem"),
        report.where("problem IS NOT NULL").select("archive_id", "problem"),
    )


def collect_archive_problems(
    validation_results: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one ``problem`` per archive rejected by any task, grouped by ``key_columns``."""
    rejections = validation_results.where("problem IS NOT NULL").groupBy(*key_columns)
    return rejections.agg(F.min("problem").alias("problem"))


def _select_source_columns(archives: DataFrame) -> DataFrame:
    return archives.select(
        "archive_id", "content" if "content" in archives.columns else "location"
    )
