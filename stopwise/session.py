"""The Spark session, its shared scratch folder, and running jobs side by side."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stopwise.storage.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# These only affect speed and file layout. No result depends on a session setting.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Where a join's partitions turn out to be this small, hash them instead of sorting.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Polled feeds compress so well that even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# An eighth of Spark's defaults, so that a task still takes as many tiny files as before.
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.files.openCostInBytes": 512 << 10,
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Without ``master``, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName("stopwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_small_splits(spark: SparkSession) -> None:
    """From now on, have the session cut files into splits no larger than :data:`SMALL_SPLITS`.

    Spark sizes a split by its bytes on disk, and a polled log takes about twenty times as many in
    a sort. A split of the usual 128 MB would need gigabytes in one task. Files are only cut when a
    query runs, so the settings have to stay.
    """
    for name, most in SMALL_SPLITS.items():
        number, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
        ).groups()
        if int(number) * 1024 ** "bkmgtp".index(unit) > most:
            spark.conf.set(name, most)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and is then given a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stopwise-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Put the scratch tables made inside the block into a new folder, and remove it at the end."""
    with Folder(spark, _scratch_folder(spark)).temporary_subfolder() as folder:
        outer = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(outer)


def _scratch_folder(spark: SparkSession) -> str:
    return _temporary_folder.get() or f"{shared_folder(spark)}/stopwise"


def save(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back. An existing one is an error."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, path: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`save`, also evaluating ``aggregates`` over the rows in the same pass."""
    observation = Observation()
    named = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return save(rows.observe(observation, *named), path), observation.get


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, into a table in the shared folder.

    The table outlives any executor and cuts the lineage. It also has a measured size, so the
    planner broadcasts it only if it really is small.
    """
    return save(rows, scratch_path(rows.sparkSession, label))


def materialize_blobs(
    rows: DataFrame, label: str, compression: str = "snappy"
) -> DataFrame:
    """Like :func:`materialize`, for rows of about a megabyte, of which a task should hold few."""
    options = {
        "parquet.block.size": 16 << 20,
        "parquet.enable.dictionary": False,
        "parquet.page.size.row.check.min": 1,
    }
    return save(
        rows, scratch_path(rows.sparkSession, label), compression=compression, **options
    )


def materialize_and_measure(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, also evaluating ``aggregates`` over the rows in the same pass."""
    return save_with_metrics(rows, scratch_path(rows.sparkSession, label), **aggregates)


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator write its result to the shared folder, and remove its other tables there."""

    @wraps(operator)
    def run(*arguments: Any, **options: Any) -> DataFrame:
        given = (*arguments, *options.values())
        spark = next(each.sparkSession for each in given if isinstance(each, DataFrame))
        path = scratch_path(spark, operator.__name__.lstrip("_"))
        with temporary_tables(spark):
            return save(operator(*arguments, **options), path)

    return run


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Submit the Spark jobs of a few independent ``work(item)`` calls at the same time.

    Every call runs to its end before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *calls: Callable[[], Any]) -> list:
    """The results of a few independent calls, made :func:`concurrently`."""
    return list(map_concurrently(spark, lambda call: call(), calls).values())
