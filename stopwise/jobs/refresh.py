"""Replace each publisher's timetable with one agency's subset of its latest valid archive."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, substring_index

from stopwise.operators.joins import join_lookup
from stopwise.operators.picks import greatest_per_key
from stopwise.operators.subset import DEFAULT_AGENCY, ID_COLUMNS, subset_schedule
from stopwise.schemas import TIMETABLE_TABLES
from stopwise.session import (
    materialize,
    materialize_and_measure,
    run_concurrently,
    temporary_tables,
)
from stopwise.sources.archives import as_files
from stopwise.sources.timetable_csv import (
    parse_blocks,
    prevalidate_archives,
    unpack_blocks,
)
from stopwise.storage.realtime import RealtimeStore
from stopwise.storage.schedule import Draft, ScheduleStore

log = logging.getLogger(__name__)

_ARCHIVE = ["archive_id", "publisher", "fetched_at"]
_MEMBERS = {f"{name}.txt": columns for name, columns in ID_COLUMNS.items()}


def refresh_schedule(
    archives: DataFrame, store: ScheduleStore, agency_id: str = DEFAULT_AGENCY
) -> DataFrame:
    """Refresh ``store`` and return the size of every publisher's four tables.

    An archive is valid if it can be extracted, contains the four members with their id columns,
    and has at least one stop time for the agency. A corrupt download or a renamed agency therefore
    never wipes a timetable. All new archives are prevalidated, but only each publisher's latest is
    extracted, falling back to an older one if it is invalid. Each member is decompressed in its own
    task. Rejected archives and their errors are kept in ``store.rejections``. Missing realtime
    tables are also created.
    """
    spark = archives.sparkSession
    RealtimeStore(spark, store.root).create_tables().write_scripts()
    with temporary_tables(spark), store.drafting() as draft:
        candidates = _filter_newer_archives(archives, store, agency_id)
        prevalidated = materialize(
            prevalidate_archives(candidates, _MEMBERS, agency_id), "screened"
        )
        prior_rejections = store.rejections.read().join(
            prevalidated, "archive_id", "left_anti"
        )
        rejected = [prior_rejections, prevalidated.where("problem IS NOT NULL")]
        editions = []
        pending, num_failed = prevalidated.where("problem IS NULL"), None
        while num_failed != 0:
            latest = greatest_per_key(
                pending, ["publisher"], ["fetched_at", "archive_id"]
            )
            latest_archives = archives.join(latest, "archive_id", "left_semi")
            staged_editions, failed, num_failed = _stage_archives(
                latest_archives, draft, agency_id
            )
            editions.append(staged_editions)
            rejected.append(failed)
            pending = pending.join(failed, "publisher", "semi").join(
                failed, "archive_id", "anti"
            )
        rejections = reduce(
            DataFrame.union, [df.select(*_ARCHIVE, "problem") for df in rejected]
        )
        run_concurrently(
            spark,
            lambda: draft.batch.write(
                store.rejections, rejections, store.rejections.partitions()
            ),
            lambda: draft.supersede(reduce(DataFrame.unionByName, editions)),
        )
    log.info(
        "schedule refreshed; rejected archives are in %s", store.rejections.location
    )
    return store.sizes()


def _stage_archives(
    archives: DataFrame, draft: Draft, agency_id: str
) -> tuple[DataFrame, DataFrame, int]:
    """Stage the agency's subset of one archive per publisher.

    Returns the editions of the valid archives, the failed archives, and the failure count.
    """
    blocks = unpack_blocks(as_files(archives), _MEMBERS)
    timetables = {
        name: parse_blocks(blocks.where(col("member") == f"{name}.txt"), schema.names)
        for name, schema in TIMETABLE_TABLES.items()
    }

    def stage_stop_times(df: DataFrame, name: str) -> DataFrame:
        return draft.write(df, name) if name == "stop_times" else df

    # Stage stop times first, since they determine which publishers' other tables are needed.
    subset = subset_schedule(
        timetables, agency_id, within=["publisher"], keep=stage_stop_times
    )
    valid_publishers = subset.pop("stop_times").select("publisher").distinct()
    problem = coalesce("problem", lit(f"no stop times for agency {agency_id}")).alias(
        "problem"
    )
    failed = (
        blocks.select(*_ARCHIVE, problem)
        .join(valid_publishers, "publisher", "left_anti")
        .distinct()
    )
    other_tables = {
        name: join_lookup(df, valid_publishers, ["publisher"], "left_semi")
        for name, df in subset.items()
    }
    (failed, metrics), *_ = run_concurrently(
        archives.sparkSession,
        lambda: materialize_and_measure(failed, "failed", archives=count("*")),
        *(partial(draft.write, df, name) for name, df in other_tables.items()),
    )
    table_name = substring_index("member", ".", 1).alias("table_name")
    editions = blocks.select(
        *_ARCHIVE, table_name, "header", lit(agency_id).alias("agency_id")
    )
    return (
        editions.join(failed, "publisher", "left_anti").distinct(),
        failed,
        metrics["archives"],
    )


def _filter_newer_archives(
    archives: DataFrame, store: ScheduleStore, agency_id: str
) -> DataFrame:
    """Filter out archives no newer than their publisher's current one, without opening them."""
    version = struct("fetched_at", "archive_id")
    editions = store.editions.read().where(col("agency_id") == agency_id)
    published = editions.groupBy("publisher").agg(F.max(version).alias("published"))
    joined = join_lookup(archives, published, ["publisher"])
    return joined.where(col("published").isNull() | (version > col("published"))).drop(
        "published"
    )
