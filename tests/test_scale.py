"""Tests for the physical plan properties that jobs rely on to handle large, skewed data."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from stopwise import session
from stopwise.analytics.timetable import get_active_trips
from stopwise.operators import graph
from stopwise.operators.joins import join_lookup
from stopwise.operators.lookups import latest_cycle_per_key
from stopwise.plans import lookups, maintenance, predictions
from stopwise.plans.catalog import all_jobs
from stopwise.schemas import ALL_TABLES, FEEDS
from stopwise.sources.tables import Tables
from tests.compare import assert_same_rows, get_final_plan, run_sql
from tests.made_up import at, update, write_tables

JOBS = all_jobs()


@pytest.mark.parametrize("name", [f"flatten_{feed}" for feed in FEEDS])
def test_flatten_pushes_down_feed_filter_and_avoids_shuffle(spark, sample_dir, name):
    plan = get_final_plan(JOBS[name](spark, sample_dir))
    assert "EqualTo(feed," in plan and "Exchange" not in plan
    assert plan.count("MapInArrow") == 1


def test_partial_window_group_limit_runs_before_shuffle(spark, sample_dir):
    plan = get_final_plan(JOBS["observed_headways"](spark, sample_dir))
    below_last_shuffle = plan.rpartition("Exchange")[2]
    assert "WindowGroupLimit" in below_last_shuffle and "Partial" in below_last_shuffle


@pytest.mark.parametrize(
    "name, tables",
    [
        ("route_update_history", 1),
        ("trip_stop_times", 1),
        ("prediction_revisions", 1),
        ("position_jumps", 1),
        ("feed_health", 1),
        ("profile_arrival_times", 1),
        ("segment_run_times", 1),
        ("interpolate_stop_times", 1),
        ("vehicle_stop_visits", 2),
        ("route_punctuality", 2),
    ],
)
def test_two_pass_operators_scan_their_input_once(spark, sample_dir, name, tables):
    assert get_final_plan(JOBS[name](spark, sample_dir)).count("FileScan") == tables


@pytest.mark.parametrize("name", ["interpolate_stop_times", "segment_run_times"])
def test_trip_stops_are_partitioned_by_trip_and_slice(spark, sample_dir, name):
    plan = get_final_plan(JOBS[name](spark, sample_dir))
    assert re.search(r"Exchange hashpartitioning\(trip_id[^)]*_slice", plan)


def test_subset_schedule_final_plan_does_not_scan_stop_times(spark, sample_dir):
    assert "stop_times.parquet" not in get_final_plan(
        JOBS["subset_schedule"](spark, sample_dir)
    )


def test_join_lookup_uses_skew_join_when_too_large_to_broadcast(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", expr("if(id % 10 = 0, id, -1)")
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(expr("sum(id * count)"))
    )


def test_latest_cycle_per_key_matches_sql_when_keys_exceed_broadcast_limit(
    spark, awkward_dir
):
    updates_df = Tables(spark, awkward_dir)["trip_updates"].repartition(3)
    latest_df = latest_cycle_per_key(updates_df, "trip_id", broadcast_bytes=0)
    assert_same_rows(latest_df, run_sql(lookups.LATEST_CYCLE_PER_TRIP_SQL, awkward_dir))
    assert "1, Partial" in get_final_plan(latest_df)


def test_store_lookup_prunes_date_partitions(spark, sample_dir, tmp_path):
    maintenance.compact_logs(spark, sample_dir, str(tmp_path))
    time_range = {"since": "2025-03-08", "until": "2025-03-08T12:00"}
    track_df = lookups.vehicle_track(spark, str(tmp_path), **time_range)
    assert {path.split("/")[-3] for path in track_df.inputFiles()} == {
        "fetch_date=2025-03-08"
    }
    assert "EqualTo(vehicle_id," in get_final_plan(track_df)


def test_latest_cycle_per_trip_prunes_date_partitions(spark, tmp_path):
    updates = [update(trip_id="daily", fetched_at=at(day * 86_400)) for day in range(4)]
    updates.append(update(trip_id="once", fetched_at=at(86_400)))
    store_dir = tmp_path / "store"
    Tables(spark, write_tables(tmp_path, {"trip_updates": updates})).realtime_store(
        str(store_dir)
    )
    latest_df = lookups.latest_cycle_per_trip(spark, str(store_dir))
    # Corrupt the partitions that should be pruned, so that rescanning them would fail.
    pruned_files = list(
        store_dir.glob("trip_updates/data/fetch_date=1970-01-0[13]/*/*.parquet")
    )
    for file in pruned_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert_same_rows(latest_df, updates[3:])
    assert len(pruned_files) == 2


@pytest.mark.parametrize(
    "name",
    [
        "ingest_once",
        "refresh_schedule",
        "compact_logs",
        "network_components",
        "cluster_stop_delays",
        "merge_final_calls",
        "schedule_changes",
        "index_store",
        "detect_unannounced_disruptions",
        "infer_route_shapes",
        "match_vehicles_to_trips",
        "maintain_store",
    ],
)
def test_multi_step_jobs_accept_empty_tables(spark, tmp_path, name):
    result = JOBS[name](spark, write_tables(tmp_path, dict.fromkeys(ALL_TABLES, [])))
    assert result.count() == {"ingest_once": 3, "maintain_store": 7}.get(name, 0)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = session.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_tables_only_deletes_tables_created_in_scope(spark):
    outer_df = session.materialize(spark.range(3), "numbers")
    with session.temporary_tables(spark):
        (inner_df,) = session.run_concurrently(
            spark, lambda: session.materialize(outer_df, "copy")
        )
    assert outer_df.count() == 3
    assert not any(
        Path(path.removeprefix("file:")).exists() for path in inner_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(spark)


def test_bloom_filter_drops_older_cycles_before_partition_sort(spark, awkward_dir):
    updates_df = Tables(spark, awkward_dir)["trip_updates"]
    plan = get_final_plan(
        latest_cycle_per_key(updates_df, "trip_id", broadcast_bytes=0)
    )
    assert re.search(
        r"(?s)1, Partial.*?Sort.*?LeftSemi[^\n]*getbit.*?trip_updates.parquet", plan
    )


def test_revisions_span_slices_without_reshuffling_polls(spark, tmp_path):
    rng = random.Random(3)
    updates = [
        update(
            stop_sequence=stop,
            arrival_delay=int(rng.random() < delay_prob),
            fetched_at=at(ts),
        )
        for stop, delay_prob in enumerate([0, 0.05, 0.5])
        for ts in rng.choices(range(0, 200_000, 1000), k=100)
    ]
    input_dir = write_tables(tmp_path, {"trip_updates": updates})
    actual = predictions.prediction_revisions(spark, input_dir)
    assert_same_rows(actual, run_sql(predictions.PREDICTION_REVISIONS_SQL, input_dir))
    assert not re.search(
        r"hashpartitioning\([^)]*(fetched_at|revision)", get_final_plan(actual)
    )


def test_page_rank_never_broadcasts_its_scores(spark, monkeypatch):
    plans = []

    def capture_plan(df, label, **aggregates):
        if label == "scores":
            plans.append(get_final_plan(df).partition("InMemoryRelation")[0])
        return session.materialize_and_measure(df, label, **aggregates)

    monkeypatch.setattr(graph, "materialize_and_measure", capture_plan)
    edges_df = spark.range(4).selectExpr(
        "id AS source", "(id + 1) % 4 AS target", "1 AS weight"
    )
    assert_same_rows(graph.page_rank(edges_df, 2), [(node, 0.25) for node in range(4)])
    assert len(plans) == 2 and all("SortMergeJoin" in plan for plan in plans)


def test_trips_are_repartitioned_before_service_date_fan_out(spark):
    trips = spark.range(0, 1000, 1, 1).selectExpr(
        "string(id) AS trip_id", "'daily' AS service_id"
    )
    services = spark.range(0, 7, 1, 1).selectExpr(
        "'daily' AS service_id", "date_from_unix_date(int(id)) AS service_date"
    )
    partition_counts = (
        get_active_trips(trips, services).groupBy(spark_partition_id()).count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 7000 and len(sizes) == spark.sparkContext.defaultParallelism
