import json
import math
import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from stopwise.analytics.observations import get_valid_vehicle_fixes
from stopwise.analytics.timetable import platforms, route_patterns, trip_patterns
from stopwise.functions.geo import nearest_on_segment
from stopwise.models import forecasts, paths, shapes
from stopwise.models.causes import classify_alert_cause
from stopwise.models.clusters import cluster_stop_delays
from stopwise.models.shapes import infer_route_shapes
from stopwise.plans import models
from stopwise.plans.defaults import CUTOFF
from stopwise.plans.fragments import CALLS, REPORTS
from stopwise.sources.tables import Tables
from tests.compare import assert_same_rows, get_physical_plan, records, run_sql
from tests.made_up import MIDNIGHT, at, make_dataframe, position, update
from tests.plain_feeds import group_by_key

DELAY_EXAMPLES_SQL = f"""WITH {CALLS}
SELECT trip_id, start_date, stop_sequence,
    lag(arrival_delay, 3) OVER (PARTITION BY trip_id, start_date ORDER BY stop_sequence) AS earlier,
    arrival_delay
FROM calls
QUALIFY abs(earlier) <= 3600 AND abs(arrival_delay) <= 3600 AND arrival_time >= {MIDNIGHT}
"""

OCCUPANCY_LEVELS_SQL = f"""WITH {REPORTS}
SELECT vehicle_id, timestamp, route_id,
    list_position({list(forecasts.OCCUPANCY_LEVELS)}, occupancy_status) - 1 AS fullness
FROM reports WHERE trip_id <> ''
"""

LATEST_ALERTS_SQL = f"""
SELECT entity_id, cause, cause <> 'UNKNOWN_CAUSE' AND epoch(fetched_at) < {MIDNIGHT} AS trains
FROM alerts
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at DESC, cause DESC) = 1
"""

STOP_PROFILES_SQL = f"""WITH {CALLS}
SELECT stop_id, quantile_cont(arrival_delay, 0.1) AS a, quantile_cont(arrival_delay, 0.5) AS b,
    quantile_cont(arrival_delay, 0.9) AS c
FROM calls WHERE stop_id <> '' AND abs(arrival_delay) <= 3600 GROUP BY stop_id HAVING count(*) >= 5
"""


def test_delay_forecast_outperforms_persistence_baseline(
    spark, larger_sample_dir, tmp_path
):
    forecast_df = models.forecast_arrival_delay(spark, larger_sample_dir, str(tmp_path))
    assert_same_rows(
        forecast_df.drop("predicted_delay"),
        run_sql(DELAY_EXAMPLES_SQL, larger_sample_dir),
    )
    rows = records(forecast_df)
    model_mae, baseline_mae = (
        fmean(abs(row[prediction_col] - row["actual_delay"]) for row in rows)
        for prediction_col in ("predicted_delay", "known_delay")
    )
    assert model_mae < 0.9 * baseline_mae
    assert json.loads((tmp_path / "scores.json").read_text()) == pytest.approx(
        {"examples": len(rows), "model_mae": model_mae, "baseline_mae": baseline_mae}
    )


def test_delay_forecast_has_no_target_leakage(spark):
    def predict_delays(last_delay: int) -> list[float]:
        rows = [
            update(
                start_date=day,
                stop_sequence=stop,
                arrival_time=start + stop,
                arrival_delay=stop,
            )
            for day, start in [("20250309", MIDNIGHT - 9000), ("20250310", MIDNIGHT)]
            for stop in range(4)
        ]
        rows[-1].update(
            arrival_delay=last_delay, arrival_time=MIDNIGHT + 3 * last_delay
        )
        result = forecasts.forecast_arrival_delay(
            make_dataframe(spark, "trip_updates", rows), CUTOFF
        )
        return [row["predicted_delay"] for row in records(result.predictions)]

    assert predict_delays(0) == predict_delays(3000) == [3.0]


def test_crowding_forecast_outperforms_mean_baseline(spark, larger_sample_dir):
    reports = records(run_sql(OCCUPANCY_LEVELS_SQL, larger_sample_dir))
    forecast_df = models.forecast_crowding(spark, larger_sample_dir)
    held_out = [row for row in reports if row["timestamp"] >= MIDNIGHT]
    assert_same_rows(forecast_df.drop("predicted_level"), held_out)
    training_levels = (
        row["fullness"] for row in reports if row["timestamp"] < MIDNIGHT
    )
    training_mean = fmean(level for level in training_levels if level is not None)
    rows = records(forecast_df.dropna())
    model_mse = fmean(
        (row["predicted_level"] - row["actual_level"]) ** 2 for row in rows
    )
    assert model_mse < 0.75**2 * fmean(
        (training_mean - row["actual_level"]) ** 2 for row in rows
    )


def test_crowding_forecast_is_in_range_and_has_no_target_leakage(spark, awkward_dir):
    positions_df = Tables(spark, awkward_dir)["vehicle_positions"]
    masked_occupancy = when(col("timestamp") < MIDNIGHT, col("occupancy_status"))
    predictions, masked_predictions = (
        records(
            forecasts.forecast_crowding(df, CUTOFF).predictions.drop("actual_level")
        )
        for df in (
            positions_df,
            positions_df.withColumn("occupancy_status", masked_occupancy),
        )
    )
    assert_same_rows(predictions, masked_predictions)
    assert predictions and all(0 <= row["predicted_level"] <= 5 for row in predictions)


def test_cause_classifier_outperforms_majority_class_baseline(spark, larger_sample_dir):
    alerts = records(run_sql(LATEST_ALERTS_SQL, larger_sample_dir))
    class_counts = Counter(alert["cause"] for alert in alerts if alert["trains"])
    predictions = records(models.classify_alert_cause(spark, larger_sample_dir))
    assert {row["entity_id"]: row["cause"] for row in predictions} == {
        alert["entity_id"]: alert["cause"] for alert in alerts if not alert["trains"]
    }
    assert all(row["predicted_cause"] in class_counts for row in predictions)
    labelled = [row for row in predictions if row["cause"] != "UNKNOWN_CAUSE"]
    baseline = fmean(
        row["cause"] == max(class_counts, key=class_counts.get) for row in labelled
    )
    assert fmean(row["cause"] == row["predicted_cause"] for row in labelled) > max(
        baseline, 0.5
    )


def test_cause_classifier_uses_full_text_and_is_case_insensitive(spark):
    def make_alert(entity_id, cause, text):
        return entity_id, cause, "DETOUR", None, text, None, at(MIDNIGHT - 1)

    labelled = [make_alert(f"w{n}", "WEATHER", "closed by a storm") for n in range(4)]
    labelled += [make_alert(f"s{n}", "STRIKE", "closed by a walkout") for n in range(5)]
    unlabelled = [
        make_alert("long", "UNKNOWN_CAUSE", "closed " * 9000 + "STORM"),
        make_alert("bare", "UNKNOWN_CAUSE", None),
    ]
    for rows, expected in [
        (labelled + unlabelled, ["WEATHER", "STRIKE"]),
        (unlabelled, [None, None]),
    ]:
        result = classify_alert_cause(make_dataframe(spark, "alerts", rows), CUTOFF)
        assert_same_rows(
            result.predictions.drop("cause"), zip(["long", "bare"], expected)
        )
        assert result.scores() == {"examples": 0, "accuracy": None}


def test_four_clusters_halve_stop_delay_variance(spark, larger_sample_dir):
    clustered_df = models.cluster_stop_delays(spark, larger_sample_dir)
    assert_same_rows(
        clustered_df.drop("cluster_id"), run_sql(STOP_PROFILES_SQL, larger_sample_dir)
    )
    assert_four_clusters_halve_the_spread(clustered_df)


def test_clustering_uses_all_four_clusters_despite_extreme_outliers(spark):
    profiles = [*combinations_with_replacement(range(4), 3), (150,) * 3, (3500,) * 3]
    rows = [
        update(
            trip_id=str(stop),
            stop_id=str(stop),
            stop_sequence=sequence,
            arrival_delay=delay,
        )
        for stop, (p10, p50, p90) in enumerate(profiles)
        for sequence, delay in enumerate([p10, p10, p50, p90, p90])
    ]
    assert_four_clusters_halve_the_spread(
        cluster_stop_delays(make_dataframe(spark, "trip_updates", rows))
    )


def assert_four_clusters_halve_the_spread(clustered_df) -> None:
    rows = records(clustered_df)
    points = np.array([[row["p10"], row["p50"], row["p90"]] for row in rows])
    labels = np.array([row["cluster_id"] for row in rows])

    def compute_sse(samples: np.ndarray) -> float:
        return ((samples - samples.mean(axis=0)) ** 2).sum()

    assert set(labels) == {0, 1, 2, 3}
    assert (
        sum(compute_sse(points[labels == k]) for k in range(4))
        <= compute_sse(points) / 2
    )


def test_shape_inference_preserves_length_of_horseshoe_loop_and_long_routes(spark):
    # Vertices of each road as (east, north) offsets in metres.
    roads = {
        "horseshoe": [(0, 0), (0, 1000), (200, 1000), (200, 0)],
        "loop": [(0, 0), (600, 0), (600, 600), (0, 600), (0, 0)],
        "long": [(0, 0), (50_000, 0)],
    }
    rng = random.Random(0)
    fixes = []
    stops = []
    stop_times = []
    lengths = {}
    for name, vertices in roads.items():
        offsets = np.cumsum(
            [0, *(math.dist(*segment) for segment in pairwise(vertices))]
        )
        lengths[name] = offsets[-1]
        for sequence, (x, y) in enumerate([vertices[0], vertices[-1]]):
            stops.append(
                (f"{name}{x}", None, f"{y / 111_195:f}", f"{1 + x / 111_195:f}")
            )
            stop_times.append((name, None, None, f"{name}{x}", str(sequence)))
        for day in range(30):
            timestamp, metres = MIDNIGHT + day * 86_400, rng.uniform(0, 200)
            while metres < offsets[-1]:
                x, y = (
                    np.interp(metres, offsets, axis) + rng.gauss(0, 8)
                    for axis in zip(*vertices)
                )
                y += 5000 * (rng.random() < 0.01)
                coords = {"lat": y / 111_195, "lon": 1 + x / 111_195}
                fixes.append(
                    position(
                        trip_id=name, vehicle_id=name, timestamp=timestamp, **coords
                    )
                )
                timestamp, metres = timestamp + 20, metres + rng.uniform(50, 300)
    shapes_df = infer_route_shapes(
        make_dataframe(spark, "vehicle_positions", fixes),
        make_dataframe(spark, "trips", [(name, name) for name in roads]),
        make_dataframe(spark, "stop_times", stop_times),
        make_dataframe(spark, "stops", stops),
    )
    route_stats = (
        shapes_df.groupBy("route_id").agg(F.max("metres"), count("*")).collect()
    )
    assert len(route_stats) == len(roads)
    for name, metres, point_count in route_stats:
        assert metres == pytest.approx(lengths[name], rel=0.1)
        assert point_count - 2 == pytest.approx(lengths[name] / 100, rel=0.1)


def test_shape_inference_recovers_curve_across_antimeridian_from_noisy_positions(spark):
    def get_road_point(fraction: float) -> tuple[float, float]:
        return 0.004 * math.sin(math.pi * fraction), 179.99 + 0.02 * fraction

    rng, fixes = random.Random(0), []
    for i in range(1200):
        stopped = i < 30
        lat, lon = (
            coord + rng.gauss(0, 0.0001)
            for coord in get_road_point(1 if stopped else rng.random())
        )
        fixes.append(
            position(
                timestamp=MIDNIGHT + i,
                lat=lat + 0.01 * (i % 40 == 39),
                lon=(lon + 180) % 360 - 180,
                current_stop_sequence=20,
                current_status="STOPPED_AT" if stopped else "IN_TRANSIT_TO",
            )
        )
    shape_df = infer_route_shapes(
        make_dataframe(spark, "vehicle_positions", fixes),
        make_dataframe(spark, "trips", [("T1", "R1")]),
        make_dataframe(
            spark,
            "stop_times",
            [("T1", None, None, "A", "9"), ("T1", None, None, "B", "20")],
        ),
        make_dataframe(
            spark, "stops", [("A", None, "0", "179.99"), ("B", None, None, None)]
        ),
    )
    points = records(shape_df.orderBy("point_no"))
    assert [point["stop_id"] for point in points] == ["A", *[None] * 23, "B"]
    for point in points:
        fraction = (point["lon"] % 360 - 179.99) / 0.02
        assert abs(point["lat"] - get_road_point(fraction)[0]) * 111_195 < 15
    length = (
        sum(
            math.dist(get_road_point(n / 500), get_road_point((n + 1) / 500))
            for n in range(500)
        )
        * 111_195
    )
    assert points[-1]["metres"] == pytest.approx(length, rel=0.01)


def metres_to_segments(point: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Return the distance in metres from a (lat, lon) point to each segment of a polyline."""
    projected = (path - point) * [111_195, 111_195 * math.cos(math.radians(point[0]))]
    deltas = np.diff(projected, axis=0, append=projected[-1:])
    fractions = (
        -(projected * deltas).sum(axis=1) / (deltas**2).sum(axis=1).clip(1e-9)
    ).clip(0, 1)
    return np.hypot(*(projected + fractions[:, None] * deltas).T)


def test_inferred_paths_pass_near_platforms_and_held_out_fixes(
    spark, larger_sample_dir, tmp_path
):
    tables = Tables(spark, larger_sample_dir)
    inferred_paths = records(
        models.infer_route_shapes(spark, larger_sample_dir, str(tmp_path))
    )
    patterns_df = route_patterns(
        trip_patterns_df := trip_patterns(tables["trips"], tables["stop_times"])
    )
    pattern_trips = records(
        trip_patterns_df.join(patterns_df, ["route_id", "stop_ids"])
    )
    pattern_trips = group_by_key(
        pattern_trips, lambda row: (row["route_id"], row["pattern_rank"])
    )
    fixes = get_valid_vehicle_fixes(
        tables["vehicle_positions"].union(tables["street_positions"])
    )
    fixes = group_by_key(records(fixes), lambda row: row["trip_id"])
    locations = {stop: coords for stop, *coords in platforms(tables["stops"]).collect()}

    def measure_length(polyline: np.ndarray) -> float:
        return sum(metres_to_segments(a, b[None])[0] for a, b in pairwise(polyline))

    fix_is_near, path_is_valid = [], []
    for row in inferred_paths:
        trips = pattern_trips[row["route_id"], row["pattern_rank"]]
        path_fixes = [fix for trip in trips for fix in fixes.get(trip["trip_id"], [])]
        held_out = np.array(
            [
                (fix["lat"], fix["lon"])
                for fix in path_fixes
                if fix["timestamp"] >= MIDNIGHT
            ]
        )
        assert (
            len(path_fixes) - row["training_fixes"]
            == row["heldout_fixes"]
            == len(held_out)
        )
        if row["training_fixes"] >= 100:
            path, segment_idx = np.column_stack([row["path_lat"], row["path_lon"]]), 0
            fix_is_near += [
                metres_to_segments(fix, path).min() <= 25 for fix in held_out
            ]
            stops = np.array(
                [locations[stop] for stop in trips[0]["stop_ids"] if stop in locations]
            )
            for stop in stops:
                nearby_indices = np.flatnonzero(metres_to_segments(stop, path) <= 50)
                segment_idx = min(
                    nearby_indices[nearby_indices >= segment_idx], default=math.inf
                )
            path_is_valid.append(
                segment_idx < math.inf
                and measure_length(path) <= 3 * measure_length(stops)
            )
    assert (
        len(fix_is_near) >= 500
        and fmean(fix_is_near) >= 0.9
        and fmean(path_is_valid) >= 0.9
    )
    scores = json.loads((tmp_path / "scores.json").read_text())
    assert scores["near_path"] == pytest.approx(fmean(fix_is_near), abs=0.03)
    assert scores["near_path"] > scores["near_straight"] + 0.2


def test_no_cutoff_trains_on_all_fixes_and_returns_non_empty_paths(spark, awkward_dir):
    rows = records(models.infer_route_shapes(spark, awkward_dir, cutoff=None))
    assert rows and all(row["path_lat"] and not row["heldout_fixes"] for row in rows)


def test_path_scoring_does_not_rescan_vehicle_positions(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    inputs = [
        tables[name] for name in ("vehicle_positions", "trips", "stop_times", "stops")
    ]
    plan = get_physical_plan(paths.route_paths(*inputs, CUTOFF).predictions)
    assert "vehicle_positions.parquet" not in plan


def test_bounding_box_filter_has_no_false_negatives(spark):
    rng = random.Random(5)

    def jitter(lat: float, lon: float) -> tuple[float, float]:
        lon_offset = rng.uniform(-0.0006, 0.0006) / math.cos(math.radians(lat))
        return lat + rng.uniform(-0.0004, 0.0004), (lon + lon_offset + 180) % 360 - 180

    centres = 300 * [(-33.5, 151.25), (0.0, 180.0), (89.9995, 10.0)]
    df = spark.createDataFrame(
        [(*jitter(*centre), [jitter(*centre), jitter(*centre)]) for centre in centres],
        "lat double, lon double, line array<struct<lat: double, lon: double>>",
    ).withColumn("boxed", paths._segments_with_bounds("line"))
    nearest = nearest_on_segment(struct("lat", "lon"), col("line")[0], col("line")[1])
    comparison_df = df.select(
        paths._is_near("boxed"), nearest.metres <= paths.NEAR_METRES
    )
    assert set(map(tuple, comparison_df.collect())) == {(True, True), (False, False)}


def test_shape_inference_materializes_each_fix_once(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = shapes.materialize

    def spy_materialize(df, label):
        materialized_dfs.append(original_materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(shapes, "materialize", spy_materialize)
    fixes = [
        position(timestamp=MIDNIGHT + 5 * step, lon=1 + step / 10_000)
        for step in range(100)
    ]
    shape_df = infer_route_shapes(
        make_dataframe(spark, "vehicle_positions", fixes),
        make_dataframe(spark, "trips", [("T1", "R1")]),
        make_dataframe(
            spark,
            "stop_times",
            [("T1", None, None, "W", "0"), ("T1", None, None, "E", "1")],
        ),
        make_dataframe(
            spark, "stops", [("W", None, "1.0", "1.0"), ("E", None, "1.0", "1.01")]
        ),
    )
    assert sum(point["fixes"] for point in records(shape_df)) == len(fixes)
    assert sum(df.count() for df in materialized_dfs) < 2 * len(fixes)
