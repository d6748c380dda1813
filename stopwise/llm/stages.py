"""Run pipeline stages over a corpus in order, with checkpoints so an interrupted job can resume."""

import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from stopwise.session import scratch_path, temporary_tables
from stopwise.storage.files import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the ``documents`` in ``data_dir`` through the named stages and return the final result.

    Each result is written as Parquet under ``work_dir`` (by default a new shared scratch path), and
    the stage's intermediate tables are then removed. A completion marker in ``receipts/``, keyed by
    stage name and input path, lets later runs skip the stage. Deleting a marker reruns that stage
    and all downstream stages. Input that was modified in place requires a new ``work_dir``.
    """
    root = Folder(spark, work_dir or scratch_path(spark, "stages"))
    source_uri = Folder(spark, f"{data_dir}/documents.parquet").uri
    for name, stage in stages:
        marker_path = (
            f"receipts/{name}-{hashlib.sha256(source_uri.encode()).hexdigest()[:16]}"
        )
        if not root.exists(marker_path):
            # Each attempt gets its own directory, so failed output is never read or blocks a retry.
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            with temporary_tables(spark):
                result = stage(spark, spark.read.parquet(source_uri), data_dir)
                result.write.parquet(f"{root.uri}/{attempt_dir}")
            root.publish_text(marker_path, attempt_dir)
        source_uri = f"{root.uri}/{root.read_text(marker_path)}"
    return spark.read.parquet(source_uri)
