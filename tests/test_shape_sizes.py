"""Tests for shuffle volume and partition sizes in route shape inference."""

import random
import re

from pyspark.sql import functions as F

from stopwise.analytics.observations import get_valid_vehicle_fixes
from stopwise.models import shapes
from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import MIDNIGHT, at, make_dataframe, position


def test_fixes_are_shuffled_without_tiebreaker_columns(spark, monkeypatch):
    plans = {}
    materialize = shapes.materialize
    rng = random.Random(2)

    def capture_plan(df, label):
        plans[label] = get_physical_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(shapes, "materialize", capture_plan)
    choices = {
        "vehicle_id": [None, "", "V1", "V2"],
        "timestamp": [0, *range(MIDNIGHT, MIDNIGHT + 40)],
        "fetched_at": [None, at(MIDNIGHT), at(MIDNIGHT + 1)],
        "entity_id": [None, "a", "b"],
        "trip_id": ["", "T1"],
        "lat": [None, 1.0, 1.5, 95.0],
        "speed": [None, 0.0, 3.0],
        "current_status": [None, "STOPPED_AT", "IN_TRANSIT_TO"],
    }
    rows = [
        position(**{col: rng.choice(values) for col, values in choices.items()})
        for _ in range(900)
    ]
    positions_df = make_dataframe(
        spark, "vehicle_positions", rows + rows[:100]
    ).repartition(3)
    actual = shapes.fixes_on_trips(positions_df)
    expected = get_valid_vehicle_fixes(positions_df).selectExpr(
        "*", "current_status = 'STOPPED_AT' is_standing"
    )
    assert_same_rows(actual, expected.select(actual.columns))
    post_shuffle, exchange, _ = plans["fixes-on-trips"].partition(
        "Exchange hashpartitioning"
    )
    assert exchange and not re.search(
        "entity_id|route_id|vehicle_label|bearing|speed", post_shuffle
    )


def test_shape_points_span_multiple_partitions_with_few_patterns(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    trips = [(f"T{index}", f"R{index}") for index in range(40)]
    stop_times = [
        (trip, None, None, *stop)
        for trip, _ in trips
        for stop in (("W", "0"), ("E", "1"))
    ]
    points_df = shapes.infer_route_shapes(
        make_dataframe(spark, "vehicle_positions", [position()]),
        make_dataframe(spark, "trips", trips),
        make_dataframe(spark, "stop_times", stop_times),
        make_dataframe(
            spark, "stops", [("W", None, "1.0", "1.0"), ("E", None, "1.0", "1.01")]
        ),
    )
    partition_sizes = points_df.rdd.glom().map(len).collect()
    assert (
        sum(partition_sizes) == 80
        and len(partition_sizes) == 3
        and all(partition_sizes)
    )
