"""Jobs that process downloaded timetable archives.

Archives of any size are read from ``landing_dir`` if it is set. Otherwise they come from the
``schedule_archives`` table.
"""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import integrity
from stopwise.jobs import refresh
from stopwise.operators.subset import DEFAULT_AGENCY
from stopwise.session import save, scratch_path
from stopwise.sources import archives, landing, timetable_csv
from stopwise.sources.tables import Tables
from stopwise.storage.schedule import ScheduleStore


def refresh_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    agency_id: str = DEFAULT_AGENCY,
) -> DataFrame:
    """Store one agency's subset of each publisher's latest valid archive, and report its size.

    Timetables rarely change, so this runs separately from ingestion, about daily. If a publisher's
    latest archive is invalid or no longer contains the agency, it falls back to the previous one.
    """
    store = ScheduleStore(spark, out_dir or scratch_path(spark, "store"))
    sizes = refresh.refresh_schedule(
        _load_archives(spark, data_dir, landing_dir), store, agency_id
    )
    store.editions.settle()
    return sizes


def list_archive_members(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """List the members of every archive, with a row of nulls for each unreadable archive.

    Reads only the ZIP central directories, so this is a cheap first check when a refresh rejects a
    download.
    """
    return archives.list_archive_members(_load_archives(spark, data_dir, landing_dir))


def extract_schedule_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Extract the four timetable files from every complete archive, and list them.

    Rejected archives and their errors are recorded in the ``<out_dir>/report`` table.
    """
    downloads = _load_archives(spark, data_dir, landing_dir)
    staging_dir = out_dir or scratch_path(spark, "staging")
    files, _ = archives.extract_schedule_archives(downloads, staging_dir)
    return files


def read_schedule_table(
    spark: SparkSession,
    data_dir: str,
    member: str = "routes.txt",
    extra_columns: bool = False,
    landing_dir: str | None = None,
) -> DataFrame:
    """Read one CSV member from every archive as strings, optionally including extra columns."""
    downloads = _load_archives(spark, data_dir, landing_dir).drop(
        "publisher", "fetched_at"
    )
    records = timetable_csv.read_schedule_table(downloads, member)
    return records if extra_columns else records.drop("extra_columns")


def union_stop_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Gather every archive's ``stop_times.txt`` into one Parquet table, and read it back.

    Rows keep their archive and publisher, so timetables can be studied across editions without
    unpacking again. An archive needs no other member to be included.
    """
    downloads = _load_archives(spark, data_dir, landing_dir).drop("fetched_at")
    records = timetable_csv.read_schedule_table(downloads, "stop_times.txt")
    return save(records, out_dir or scratch_path(spark, "stop-times")).drop(
        "extra_columns"
    )


def schedule_changes(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Diff the trips in each publisher's earliest and latest readable archives.

    Shows which trips a timetable update added, removed or changed. A rescheduled call counts as
    one removal and one addition.
    """
    return integrity.schedule_changes(_load_archives(spark, data_dir, landing_dir))


def _load_archives(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    if landing_dir:
        return landing.scan_schedule_archives(spark, landing_dir)
    return Tables(spark, data_dir)["schedule_archives"]
