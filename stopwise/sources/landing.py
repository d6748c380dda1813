"""Read and write the landing directory, where a collector stores one file per captured response::

    <feed>/<YYYY-MM-DD>/<publisher>@<epoch microseconds>@<snapshot id>.pb
    schedule/<YYYY-MM-DD>/<publisher>@<epoch microseconds>@<archive id>.zip

Feed and publisher are percent-encoded. A collector writes to a dot-prefixed temporary name and
renames the file once it is complete. If a name doesn't match this pattern, such as ``latest.pb``,
the publisher is empty, the capture time is the file's modification time and the ID is a hash of
its path. The date directory is the UTC capture date. It is optional, but enables partition pruning.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from datetime import date, datetime, timedelta
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    split_part,
    timestamp_micros,
    try_url_decode,
    unix_micros,
    when,
    xxhash64,
)

from stopwise.functions.times import as_utc, utc_date
from stopwise.schemas import BYTES, FEED_SNAPSHOTS, INSTANT, LONG, TEXT, build_schema
from stopwise.storage.files import Folder, split_uri, task_output

SCHEDULE_FOLDER = "schedule"

_BINARY_FILE_SCHEMA = build_schema(
    path=TEXT, modificationTime=INSTANT, length=LONG, content=BYTES
)
_FILE_NAME_PATTERN = r"/([^/@]*)@(-?[0-9]+)@(-?[0-9]+)\.[a-z]+$"
_DATE_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

# Represents the empty string, which isn't a valid directory name.
_EMPTY_NAME_PLACEHOLDER = "+"


def land_feed_snapshots(snapshots: DataFrame, landing_dir: str) -> int:
    """Write each captured payload to its own file for replay and return the file count."""
    return _write_landing_files(
        snapshots.withColumnRenamed("snapshot_id", "id"), landing_dir, "pb"
    )


def land_schedule_archives(archives: DataFrame, landing_dir: str) -> int:
    """Write each captured archive to its own file for replay and return the file count."""
    captures = archives.withColumns(
        {"id": col("archive_id"), "feed": lit(SCHEDULE_FOLDER)}
    )
    return _write_landing_files(captures, landing_dir, "zip")


def scan_feed_snapshots(
    spark: SparkSession,
    landing_dir: str,
    feeds: Collection[str] | None = None,
    since: datetime | str | None = None,
    until: datetime | str | None = None,
) -> DataFrame:
    """Read non-empty payload files as ``feed_snapshots`` rows, with ``n_bytes`` and ``path``.

    Optionally filters by ``feeds`` and by capture time in ``[since, until)``. Directories for
    other feeds and dates are pruned without being listed.
    """
    landing = Folder(spark, landing_dir)
    since, until = (as_utc(bound) if bound else None for bound in (since, until))
    paths = [landing.uri]
    if feeds is not None or since or until:
        paths = [
            f"{landing.uri}/{name}"
            for name in _list_pruned_paths(landing, feeds, since, until)
        ]
    feed = _decode_name(split_part("path", lit("/"), lit(landing.uri.count("/") + 2)))
    captures = _with_capture_metadata(
        _load(spark.read, paths, "pb"), "snapshot_id"
    ).withColumn("feed", feed)
    if since:
        captures = captures.where(col("fetched_at") >= since)
    if until:
        captures = captures.where(col("fetched_at") < until)
    return captures.select(
        *FEED_SNAPSHOTS.names, col("length").alias("n_bytes"), "path"
    )


def stream_feed_snapshots(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    files_per_batch: int = 100_000,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream one feed's payload files as ``feed_snapshots`` rows, regardless of file age.

    Given an ``archive_dir`` on the same file system, Spark moves each micro-batch's files to
    :func:`archived_landing_path` when the next one starts, so a trigger lists only the files of
    those two batches. In that case, no other query may read the same landing directory, and file
    names must not be reused.
    """
    feed_dir = Folder(spark, f"{landing_dir}/{_encode_name(feed)}")
    feed_dir.create()
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if archive_dir is not None:
        reader.options(
            cleanSource="archive", sourceArchiveDir=Folder(spark, archive_dir).uri
        )
    captures = _with_capture_metadata(_load(reader, feed_dir.uri, "pb"), "snapshot_id")
    return captures.withColumn("feed", lit(feed)).select(*FEED_SNAPSHOTS.names)


def archived_landing_path(
    spark: SparkSession, landing_dir: str, archive_dir: str
) -> str:
    """Return the path of the archived files, which keep the landing layout and can be scanned."""
    return Folder(spark, archive_dir).uri + split_uri(Folder(spark, landing_dir).uri)[2]


def scan_schedule_archives(
    spark: SparkSession, input_dir: str, by_path: bool = True
) -> DataFrame:
    """Return one row per non-empty ``.zip`` file under ``input_dir``, with its ``location``.

    File contents aren't read, so archives can be of any size. If tasks can't access the file
    system through Arrow, set ``by_path=False`` to load the ``content`` instead, up to 2 GiB per
    archive. When scanning a landing directory, feed payloads aren't listed.
    """
    landing = Folder(spark, input_dir)
    root = (
        f"{landing.uri}/{SCHEDULE_FOLDER}"
        if landing.exists(SCHEDULE_FOLDER)
        else landing.uri
    )
    captures = _with_capture_metadata(_load(spark.read, root, "zip"), "archive_id")
    source_column = col("path").alias("location") if by_path else "content"
    return captures.select("archive_id", "publisher", "fetched_at", source_column)


def _list_pruned_paths(
    landing: Folder,
    feeds: Collection[str] | None,
    since: datetime | None,
    until: datetime | None,
) -> Iterator[str]:
    """Yield the relative paths under ``feeds``, skipping hidden entries and out-of-range dates."""
    first_date = str(since.date() if since else date.min)
    last_date = str((until - timedelta(microseconds=1)).date() if until else date.max)
    for feed in (
        landing.children() if feeds is None else sorted(set(map(_encode_name, feeds)))
    ):
        for name in landing.children(feed):
            is_hidden = name[0] in "._" or feed[0] in "._"
            if not is_hidden and (
                first_date <= name <= last_date or not _DATE_PATTERN.fullmatch(name)
            ):
                yield f"{feed}/{name}"


def _load(reader, paths: str | Sequence[str], extension: str) -> DataFrame:
    files = reader.load(
        paths,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{extension}",
    )
    return files.where("length > 0")


def _with_capture_metadata(files: DataFrame, id_column: str) -> DataFrame:
    publisher, micros, capture_id = (
        regexp_extract("path", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    return files.withColumns(
        {
            id_column: coalesce(capture_id.try_cast("long"), xxhash64("path")),
            "publisher": _decode_name(publisher),
            "fetched_at": coalesce(
                timestamp_micros(micros.try_cast("long")), "modificationTime"
            ),
        }
    )


def _encode_name(name: str) -> str:
    # Spark ignores files and directories whose names start with a dot or an underscore.
    encoded = re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe="")
    )
    return encoded or _EMPTY_NAME_PLACEHOLDER


def _decode_name(name: Column) -> Column:
    return when(name == _EMPTY_NAME_PLACEHOLDER, "").otherwise(
        coalesce(try_url_decode(name), name)
    )


def _write_landing_files(captures: DataFrame, landing_dir: str, extension: str) -> int:
    landing = Folder(captures.sparkSession, landing_dir)
    landing.create()
    root = landing.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{_encode_name(row['publisher'])}@{row['micros']}@{row['id']}.{extension}"
                with task_output(
                    f"{root}/{_encode_name(row['feed'])}/{row['day']}/{name}"
                ) as file:
                    file.write(row["content"])
            yield batch.select(["id"])

    files = captures.select(
        "id",
        "feed",
        "publisher",
        utc_date("fetched_at").cast("string").alias("day"),
        unix_micros("fetched_at").alias("micros"),
        "content",
    )
    return files.mapInArrow(write_partition, "id long").count()
