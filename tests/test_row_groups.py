"""Tests for logs with Parquet row groups too large to sort in one task. Spark never splits them."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from stopwise.analytics import observations
from stopwise.plans.catalog import all_jobs
from stopwise.schemas import ALL_TABLES
from tests.compare import assert_same_rows, records
from tests.made_up import MIDNIGHT, make_arrow_table, at, update, write_tables

ROW_COUNT = 4_100_000
JOBS = all_jobs()


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory) -> str:
    """Write :data:`ROW_COUNT` predictions for one trip stop to a single row group."""
    input_dir = tmp_path_factory.mktemp("long")
    write_tables(input_dir, dict.fromkeys(ALL_TABLES.keys() - {"trip_updates"}, []))
    polls = make_arrow_table(
        "trip_updates", [update(fetched_at=at(MIDNIGHT + n)) for n in range(1000)]
    )
    updates = polls.take(np.arange(ROW_COUNT) % len(polls))
    pq.write_table(
        updates, input_dir / "trip_updates.parquet", row_group_size=ROW_COUNT
    )
    return str(input_dir)


def test_large_row_group_is_ingested_by_multiple_tasks(spark, long_dir, tmp_path):
    counts = records(JOBS["ingest_once"](spark, long_dir, str(tmp_path)))
    files = tmp_path.glob("trip_updates/data/*/*/*.parquet")
    rows_per_file = [pq.read_metadata(file).num_rows for file in files]
    assert sum(rows_per_file) == sum(row["rows_stored"] for row in counts) == ROW_COUNT
    assert max(rows_per_file) < ROW_COUNT / 3


@pytest.fixture
def sorts(monkeypatch) -> list[list[int]]:
    """Record the number of rows to sort per partition for each ``greatest_per_key`` call."""
    sizes = []
    original_fn = observations.greatest_per_key

    def record_partition_sizes(df, *args):
        sizes.append(
            [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_fn(df, *args)

    monkeypatch.setattr(observations, "greatest_per_key", record_partition_sizes)
    return sizes


def test_large_row_group_is_sorted_by_multiple_tasks(spark, long_dir, sorts):
    actual = observations.last_predictions(
        spark.read.parquet(f"{long_dir}/trip_updates.parquet")
    )
    assert_same_rows(actual, [update(fetched_at=at(MIDNIGHT + 999))])
    assert sum(sorts[0]) == ROW_COUNT and max(sorts[0]) < ROW_COUNT / 3


@pytest.mark.parametrize(
    "name",
    [
        "alert_delay_impact",
        "cluster_stop_delays",
        "detect_unannounced_disruptions",
        "forecast_arrival_delay",
        "knock_on_delays",
        "observed_headways",
        "route_punctuality",
        "segment_run_times",
        "worst_stops_by_route",
    ],
)
def test_repartitioning_input_preserves_job_results(
    spark, sample_dir, monkeypatch, sorts, name
):
    expected = records(JOBS[name](spark, sample_dir))
    input_count = sum(sorts[0])
    sorts.clear()
    monkeypatch.setattr("stopwise.operators.splits.ROWS_PER_TASK", input_count // 10)
    assert_same_rows(JOBS[name](spark, sample_dir), expected)
    assert expected and sum(sorts[0]) == input_count and max(sorts[0]) < input_count / 4
