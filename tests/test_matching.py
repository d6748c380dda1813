import json
from statistics import fmean

import pytest

from stopwise.models import matching
from stopwise.operators.spatial import near_segments
from stopwise.plans import models
from tests.compare import assert_same_rows, records
from tests.made_up import MIDNIGHT, position, read_table, write_tables

INPUT_TABLES = (
    "routes trips stop_times stops service_calendars service_exceptions".split()
)


def test_matching_recovers_most_trips_from_masked_and_duplicate_reports(
    spark, larger_sample_dir, tmp_path
):
    matched_df = models.match_vehicles_to_trips(
        spark, larger_sample_dir, f"{tmp_path}/out"
    )
    labelled = [row for row in records(matched_df) if row["trip_id"]]
    accuracy = fmean(row["trip_id"] == row["matched_trip_id"] for row in labelled)
    scores = json.loads((tmp_path / "out" / "scores.json").read_text())
    assert min(scores["accuracy"], accuracy) > 0.85 and 500 <= scores[
        "scored_fixes"
    ] <= len(labelled)
    assert 0 < scores["trips_filled_in"] <= scores["fixes_without_trip"]

    tables = {name: 2 * read_table(larger_sample_dir, name) for name in INPUT_TABLES}
    mask = {
        "trip_id": "",
        "route_id": "",
        "current_stop_sequence": 0,
        "current_status": "",
    }
    tables["vehicle_positions"] = [
        row | mask if row["timestamp"] >= MIDNIGHT else row
        for row in 2 * read_table(larger_sample_dir, "vehicle_positions")
    ]
    rematched_df = models.match_vehicles_to_trips(spark, write_tables(tmp_path, tables))
    assert_same_rows(rematched_df.drop("trip_id"), matched_df.drop("trip_id"))


def test_matching_without_history_handles_direction_service_days_and_midnight(
    spark, tmp_path
):
    # The route runs 2.2 km east across the antimeridian and takes ten minutes.
    trip_specs = {
        "out": ("daily", "W", "E", "8:00:00", "8:10:00"),
        "back": ("daily", "E", "W", "8:00:00", "8:10:00"),
        "next": ("daily", "W", "E", "8:20:00", "8:30:00"),
        "not running": ("never", "W", "E", "8:03:00", "8:13:00"),
        "night": ("sunday", "W", "E", "24:50:00", "25:00:00"),
    }
    stop_times = [
        (trip_id, scheduled_time, scheduled_time, stop_id, str(sequence))
        for trip_id, spec in trip_specs.items()
        for sequence, (stop_id, scheduled_time) in enumerate(zip(spec[1:3], spec[3:]))
    ]
    # Vehicle ID -> (start time in seconds, bearing, latitude, expected trip ID).
    vehicle_cases = {
        "late": (8 * 3600 + 180, 90.0, 0.001, "out"),
        "returning": (8 * 3600, 270.0, 0.001, "back"),
        "early": (8 * 3600 + 1170, 90.0, 0.001, "next"),
        "after midnight": (3000, 90.0, 0.001, "night"),
        "a day later": (86_400 + 3000, 90.0, 0.001, None),
        "elsewhere": (8 * 3600, 90.0, 0.005, None),
    }
    fixes, expected = [], []
    for vehicle_id, (start, bearing, lat, trip_id) in vehicle_cases.items():
        for elapsed in range(0, 601, 60):
            lon_offset = 0.02 * (elapsed / 600 if bearing == 90 else 1 - elapsed / 600)
            coords = {
                "lat": lat,
                "lon": (179.99 + lon_offset + 180) % 360 - 180,
                "bearing": bearing,
            }
            timestamp = MIDNIGHT + start + elapsed
            fixes.append(
                position(
                    vehicle_id=vehicle_id, timestamp=timestamp, speed=3.7, **coords
                )
            )
            expected.append((vehicle_id, timestamp, trip_id))
    tables = dict.fromkeys(INPUT_TABLES, []) | {
        "vehicle_positions": [*fixes, position(timestamp=MIDNIGHT - 86_401)],
        "trips": [(trip_id, "R1", spec[0]) for trip_id, spec in trip_specs.items()],
        "stop_times": stop_times,
        "stops": [("W", None, "0.001", "179.99"), ("E", None, "0.001", "-179.99")],
        "service_calendars": [("daily", *"1111111", "20250101", "20251231")],
        "service_exceptions": [("sunday", "20250309", "1")],
    }
    input_dir = write_tables(tmp_path, tables)
    matched_df = models.match_vehicles_to_trips(
        spark, input_dir, first_day="2025-03-09"
    )
    assert_same_rows(matched_df.drop("trip_id"), expected)


@pytest.mark.parametrize(
    "job", [models.match_vehicles_to_trips, models.route_shape_points]
)
def test_output_keys_are_unique_for_edge_case_input(spark, awkward_dir, job):
    keys = [tuple(row.values())[:3] for row in records(job(spark, awkward_dir))]
    assert len(set(keys)) == len(keys) > 0


def test_shared_segments_are_deduplicated_before_spatial_join(
    spark, tmp_path, monkeypatch
):
    segment_counts = []

    def spy_near_segments(points, segments, *args):
        segment_counts.append(segments.count())
        return near_segments(points, segments, *args)

    monkeypatch.setattr(matching, "near_segments", spy_near_segments)
    observed_at = MIDNIGHT + 8 * 3600 + 300
    tables = dict.fromkeys(INPUT_TABLES, []) | {
        "vehicle_positions": [position(timestamp=observed_at, lon=1.01)],
        "trips": [(f"T{hour}", "R1", "daily") for hour in range(24)],
        "stop_times": [
            (f"T{hour}", f"{hour}:{sequence}0:00", None, stop_id, str(sequence))
            for hour in range(24)
            for sequence, stop_id in enumerate("WE")
        ],
        "stops": [("W", None, "1.0", "1.0"), ("E", None, "1.0", "1.02")],
        "service_calendars": [("daily", *"1111111", "20250101", "20251231")],
    }
    matched_df = models.match_vehicles_to_trips(spark, write_tables(tmp_path, tables))
    assert_same_rows(matched_df, [("V1", observed_at, "T1", "T8")])
    assert segment_counts == [1]
