"""Test lookups, profiles and exports on small datasets against hand-computed results."""

import pytest

from stopwise.plans import lookups, maintenance, profiles
from tests.compare import assert_same_rows
from tests.made_up import at, position, update, write_tables

# Default time range for history lookups: 2025-03-07 06:00 to 2025-03-09 18:00.
SINCE, UNTIL = 1_741_327_200, 1_741_543_200

POSITIONS = [
    position(route_id="MX1", timestamp=0, fetched_at=at(SINCE - 0.5)),
    position(route_id="MX1", timestamp=10, fetched_at=at(SINCE)),
    position(route_id="MX1", timestamp=10, fetched_at=at(SINCE)),
    position(route_id="mx1", timestamp=50, fetched_at=at(SINCE)),
    position(route_id="", timestamp=0, fetched_at=at(SINCE)),
    position(route_id="MX1", timestamp=10**15, fetched_at=at(UNTIL)),
]
UPDATES = [
    update(trip_id="T1", stop_sequence=1, fetched_at=at(1)),
    update(trip_id="T1", stop_sequence=2, start_date="20250309", fetched_at=at(2)),
    update(trip_id="T1", stop_sequence=3, fetched_at=at(2)),
    update(trip_id="T1", stop_sequence=3, fetched_at=at(2)),
    update(trip_id="", fetched_at=at(1)),
]
ROUTES = ["MX1", "MX1", "MX1 ", "mx1", None]
ALERTS = [("a", "STRIKE", "DETOUR", None, "", route, at(0)) for route in ROUTES]
TRIPS = [(None, route, "S", None, "0", None) for route in ROUTES]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    log_tables = {"vehicle_positions": POSITIONS, "trip_updates": UPDATES}
    return write_tables(
        tmp_path_factory.mktemp("few"), log_tables | {"alerts": ALERTS, "trips": TRIPS}
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (lookups.route_vehicle_history, POSITIONS[1:3]),
        (lookups.latest_cycle_per_route, POSITIONS[3:]),
        (lookups.latest_cycle_per_trip, UPDATES[1:]),
        (lookups.route_alerts, ALERTS[:2]),
        (lookups.route_trips, TRIPS[:2]),
    ],
)
def test_lookup_matches_exactly_and_preserves_duplicates(spark, folder, job, expected):
    assert_same_rows(job(spark, folder), expected)


def test_export_formats_timestamps_and_nulls_out_of_range_values(spark, folder):
    exported = maintenance.export_vehicle_log(spark, folder).where("route_id = 'MX1'")
    assert_same_rows(
        exported.select("fetched_at", "reported_at"),
        [
            ("2025-03-07T05:59:59.500000+00:00", at(0)),
            *[("2025-03-07T06:00:00+00:00", at(10))] * 2,
            ("2025-03-09T18:00:00+00:00", None),
        ],
    )


def test_timestamp_profile_includes_zeros_and_interpolates_percentiles(spark, folder):
    assert_same_rows(
        profiles.profile_vehicle_timestamps(spark, folder),
        [
            (at(SINCE - 0.5), 1, 1, at(0), at(0), *[0.0] * 4),
            (at(SINCE), 4, 1, at(0), at(50), 17.5, 7.5, 10.0, 20.0),
            (at(UNTIL), 1, 0, None, None, *[1e15] * 4),
        ],
    )
