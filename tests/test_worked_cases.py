"""Small tests with hand-computed results for each job's tie-breaking rules and thresholds."""

import math
from datetime import date

import pytest

from stopwise.plans.catalog import all_jobs
from tests.compare import assert_same_rows
from tests.made_up import MIDNIGHT, at, position, update, write_tables

MONDAY = date(2025, 3, 10)
DAILY = ("DAILY", *"1111111", "20250310", "20250310")
METRES_PER_DEGREE = math.radians(6_371_000)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: all_jobs()[job_name](
        spark, write_tables(tmp_path, tables)
    )


def alert(
    entity_id, route_id, cause="STRIKE", effect="DETOUR", second=MIDNIGHT
) -> tuple:
    return entity_id, cause, effect, None, None, route_id, at(second)


def make_northbound_positions(*waypoints: tuple[int, float]) -> list[dict]:
    """Fixes at so many seconds after midnight and degrees north."""
    return [position(timestamp=MIDNIGHT + offset, lat=lat) for offset, lat in waypoints]


def test_one_minute_early_to_five_minutes_late_counts_as_on_time(run):
    rows = [
        update(stop_sequence=n, arrival_delay=d)
        for n, d in enumerate([-61, -60, 300, 301])
    ]
    superseded_row = update(stop_sequence=0, arrival_delay=999, fetched_at=at(0))
    routes = [("R1", "B"), ("R1", "A"), ("R1", None)]
    assert_same_rows(
        run(
            "route_punctuality",
            trip_updates=[*rows, *rows, superseded_row],
            routes=routes,
        ),
        [("R1", "20250310", "A", 4, 1, 2, 1, 0.5, 120.0, 300.7)],
    )


def test_deviation_uses_earliest_scheduled_time_even_past_midnight(run):
    arrival_time = MIDNIGHT + 90_630
    rows = [
        update(stop_sequence=n, arrival_time=arrival_time, arrival_delay=30)
        for n in (1, 2)
    ]
    stop_times = [
        ("T1", "25:10:00", None, "S1", "01"),
        ("T1", "25:11:00", None, "S1", "1"),
    ]
    deviations_df = run("schedule_deviation", trip_updates=rows, stop_times=stop_times)
    assert_same_rows(
        deviations_df.select(
            "stop_sequence", "scheduled_time", "deviation", "delay_agrees"
        ),
        [(1, MIDNIGHT + 90_600, 30, True), (2, None, None, None)],
    )


def test_trip_logged_under_another_route_counts_as_delivered_and_unplanned(run):
    delivery_df = run(
        "trip_delivery",
        trip_updates=[
            update(),
            update(trip_id="T2", route_id="R2"),
            update(trip_id=""),
        ],
        trips=[(f"T{n}", "R1", "DAILY") for n in (1, 1, 2, 3)]
        + [("T4", "R1", "NEVER")],
        service_calendars=[DAILY],
        service_exceptions=[],
    )
    assert_same_rows(
        delivery_df, [("R1", "20250310", 3, 2, 1, 0), ("R2", "20250310", 0, 0, 0, 1)]
    )


def test_excess_wait_increases_with_delay_and_ignores_scheduled_breaks(run):
    scheduled_minutes = [0, 30, 60, 90, 120, 600, 630]
    rows = [
        update(
            trip_id=f"{route_id}{minute}",
            route_id=route_id,
            arrival_time=MIDNIGHT + 60 * (minute + delay_minutes * (minute == 120)),
        )
        for route_id, delay_minutes in {"a": 25, "b": 32}.items()
        for minute in scheduled_minutes
    ]
    gtfs_times = {
        minute: f"{minute // 60}:{minute % 60:02}:00" for minute in scheduled_minutes
    }
    stop_times = [
        (f"{route_id}{minute}", gtfs_times[minute], None, "S1", "1")
        for route_id in "ab"
        for minute in scheduled_minutes
    ]
    expected_waits = {
        "a": 30 * (4 * 30**2 + 55**2) / 175,
        "b": 30 * (4 * 30**2 + 62**2) / 182,
    }
    assert_same_rows(
        run("excess_wait_times", trip_updates=rows, stop_times=stop_times),
        [
            (route_id, "20250310", 900.0, wait, wait - 900)
            for route_id, wait in expected_waits.items()
        ],
    )


def test_segments_span_skipped_stops_and_exclude_negative_run_times(run):
    rows = []
    for trip_id, run_time in {"a": 0, "b": 100, "c": -1}.items():
        arrival = {
            "stop_id": "S3",
            "arrival_time": MIDNIGHT + run_time,
            "arrival_delay": run_time,
        }
        rows += [
            update(trip_id=trip_id),
            update(trip_id=trip_id, stop_sequence=2, schedule_relationship="SKIPPED"),
            update(trip_id=trip_id, stop_sequence=3, **arrival),
        ]
    segments_df = run("segment_run_times", trip_updates=rows)
    assert_same_rows(segments_df, [("R1", "S1", "S3", 2, 50.0, 90.0, 50.0)])


def test_transfer_window_is_one_to_fifteen_minutes(run):
    # (route ID, scheduled offset, actual offset), with offsets in seconds after the arrival.
    departures = [
        ("B", 59, 500),
        ("B", 60, 59),
        ("B", 60, 70),
        ("B", 61, 500),
        ("C", 900, 60),
    ]
    departures += [("D", 901, 500), ("R1", 100, 100)]
    rows = [update(departure_time=0)]
    stop_times = [("T1", "0:00:00", None, "S1", "1")]
    for i, (route_id, scheduled, actual) in enumerate(departures):
        times = {"arrival_time": 0, "departure_time": MIDNIGHT + actual}
        rows.append(update(trip_id=str(i), route_id=route_id, **times))
        stop_times.append(
            (str(i), None, f"0:{scheduled // 60:02}:{scheduled % 60:02}", "S1", "1")
        )
    assert_same_rows(
        run("missed_connections", trip_updates=rows * 2, stop_times=stop_times),
        [("S1", "R1", "B", 1, 1, 59.0), ("S1", "R1", "C", 1, 0, 60.0)],
    )


def test_interpolation_uses_stop_index_and_rounds_down_even_when_times_decrease(run):
    times = [
        (None, None),
        ("0:01:30", "0:01:40"),
        ("x", None),
        (None, None),
        (None, "0:01:30"),
    ]
    stop_times = [
        ("T1", *pair, "S", str(3**n)) for n, pair in enumerate([*times, (None, None)])
    ]
    assert_same_rows(
        run("interpolate_stop_times", stop_times=stop_times * 2).drop(
            "trip_id", "stop_id"
        ),
        [
            (1, None, None, "unknown"),
            (3, 90, 100, "given"),
            (9, 96, 96, "interpolated"),
            (27, 93, 93, "interpolated"),
            (81, 90, 90, "copied"),
            (243, None, None, "unknown"),
        ],
    )


def test_departure_board_starts_at_current_second_and_deduplicates_trips(run):
    departures = [("gone", -1), ("b", 0), ("b", 5), ("d", 9), ("c", 9), ("a", 10)]
    fetched_at = at(MIDNIGHT + 0.9)
    rows = [
        update(trip_id=t, departure_time=MIDNIGHT + s, fetched_at=fetched_at)
        for t, s in departures
    ]
    rows.append(update())
    boards_df = run(
        "departure_boards", trip_updates=rows, trips=[], stops=[("S1", "Mill")]
    )
    assert_same_rows(
        boards_df.select("slot", "stop_name", "trip_id", "seconds_to_go"),
        [(1, "Mill", "b", 0), (2, "Mill", "c", 9), (3, "Mill", "d", 9)],
    )


def test_reverted_prediction_starts_new_revision_but_polling_gap_does_not(run):
    polls = [(0, 5), (9000, 5), (9030, 5), (9030, 6), (9060, 5)]
    rows = [
        update(start_date="", fetched_at=at(s), arrival_delay=delay)
        for s, delay in polls
    ]
    revisions_df = run("prediction_revisions", trip_updates=rows)
    assert_same_rows(
        revisions_df.select(
            "revision", "arrival_delay", "first_seen", "last_seen", "polls"
        ),
        [
            (1, 5, at(0), at(9000), 2),
            (2, 6, at(9030), at(9030), 1),
            (3, 5, at(9060), at(9060), 1),
        ],
    )


def test_predictions_are_bucketed_by_lead_time_minutes_capped_at_fifteen(run):
    rows = [
        update(
            arrival_time=MIDNIGHT + error, fetched_at=at(MIDNIGHT + error - lead_time)
        )
        for error, lead_time in [(0, 0), (30, 59), (-31, -5), (10, 60), (4, 5000)]
    ]
    assert_same_rows(
        run("prediction_accuracy", trip_updates=rows * 2),
        [
            ("R1", 0, 2, -0.5, 30.5, 1),
            ("R1", 1, 1, 10.0, 10.0, 1),
            ("R1", 15, 1, 4.0, 4.0, 1),
        ],
    )


def test_position_is_stale_after_ninety_seconds(run):
    rows = [position(timestamp=MIDNIGHT - age) for age in (-1, 0, 90, 91, 91, MIDNIGHT)]
    freshness_df = run("vehicle_freshness", vehicle_positions=rows)
    assert_same_rows(freshness_df, [("V1", MONDAY, 6, 1, 4, 2, 1, 54.2, 91)])


def test_gps_outlier_produces_two_position_jumps(run):
    # Travelling 0.01 degrees of latitude takes 18.5 seconds at the maximum plausible speed.
    rows = make_northbound_positions((0, 1.0), (19, 1.01), (37, 1.02), (38, 1.01))
    assert_same_rows(
        run("position_jumps", vehicle_positions=rows).select("timestamp", "metres"),
        [(MIDNIGHT + offset, METRES_PER_DEGREE / 100) for offset in (37, 38)],
    )


def test_daily_distance_excludes_long_reporting_gaps_and_position_jumps(run):
    rows = make_northbound_positions(
        (-300, 1.0), (0, 1.01), (301, 1.02), (302, 2.0), (402, 2.02)
    )
    distances_df = run("vehicle_daily_distance", vehicle_positions=rows)
    assert_same_rows(distances_df, [("V1", MONDAY, 2, 0.03 * METRES_PER_DEGREE, 400)])


def test_stop_visit_ends_on_departure_or_reporting_gap_over_five_minutes(run):
    rows = [
        position(timestamp=s, current_status="STOPPED_AT") for s in (1, 301, 602, 604)
    ]
    visits_df = run(
        "vehicle_stop_visits",
        vehicle_positions=[*rows, position(timestamp=603)],
        stop_times=[("T1", None, None, "B", "1"), ("T1", None, None, "A", "001")],
    )
    assert_same_rows(
        visits_df.select("first_timestamp", "stop_id", "dwell_seconds", "reports"),
        [(1, "A", 300, 2), (602, "A", 0, 1), (604, "A", 0, 1)],
    )


def test_speed_grid_includes_speeds_from_zero_to_sixty_and_floors_cell_indices(run):
    rows = [
        position(timestamp=3600 + i, lat=-0.001, lon=0.019, speed=speed)
        for i, speed in enumerate([-1.0, 0.0, 8.0, 60.0, 60.5, None])
    ]
    assert_same_rows(
        run("speed_grid", vehicle_positions=rows), [(-1, 1, 1, 3, 1, 68 / 3, 1 / 3)]
    )


def test_unreported_occupancy_is_not_counted_as_empty(run):
    statuses = {
        1: "EMPTY",
        2: "FEW_SEATS_AVAILABLE",
        3: "FULL",
        3599: "NOT_BOARDABLE",
        3600: None,
    }
    rows = [
        position(timestamp=s, occupancy_status=status) for s, status in statuses.items()
    ]
    assert_same_rows(
        run("route_crowding", vehicle_positions=rows * 2),
        [("R1", 0, 4, 2, 1, 0, 1, 1 / 3), ("R1", 1, 1, 0, 0, 1, 0, None)],
    )


def test_route_patterns_sort_stop_sequence_numerically_and_break_ties_by_first_trip(
    run,
):
    stops_by_trip = {"a": "BA", "b": "ABA", "c": "AB", "d": "AB"}
    stop_times = [
        (t, None, None, s, str(9 + n))
        for t in stops_by_trip
        for n, s in enumerate(stops_by_trip[t])
    ]
    assert_same_rows(
        run(
            "route_patterns",
            trips=[(trip_id, "R1") for trip_id in "aabcde"],
            stop_times=stop_times,
        ),
        [
            ("R1", 1, [*"AB"], 2, "c"),
            ("R1", 2, [*"BA"], 1, "a"),
            ("R1", 3, [*"ABA"], 1, "b"),
        ],
    )


def test_stop_frequency_keeps_service_date_past_midnight_and_excludes_no_pickup(run):
    departures = [
        ("9:00:00", None),
        ("09:00:00", "0"),
        ("12:00:00", "1"),
        ("25:00:00", None),
    ]
    frequency_df = run(
        "stop_frequency",
        trips=[("T1", "R1", "DAILY")],
        stop_times=[
            ("T1", None, time, "S1", "1", pickup_type)
            for time, pickup_type in departures
        ],
        service_calendars=[DAILY],
        service_exceptions=[],
    )
    assert_same_rows(frequency_df, [("S1", MONDAY, 2, 32_400, 90_000, 57_600)])


def test_rollup_counts_alert_in_each_of_its_groups_and_once_in_totals(run):
    rows = [
        alert("a", "R1"),
        alert("a", "R2", cause="WEATHER"),
        alert("b", None),
        alert("b", None),
    ]
    assert_same_rows(
        run("alert_rollup", alerts=rows).drop("last_seen"),
        [
            (cause, effect, *counts)
            for cause, *counts in [
                ("STRIKE", 2, 1, 1),
                ("WEATHER", 1, 1, 0),
                (None, 2, 2, 1),
            ]
            for effect in ("DETOUR", None)
        ],
    )


def test_only_current_alerts_with_a_route_affect_stops(run):
    current_alerts = [
        alert("a", "R1"),
        alert("b", "R1"),
        alert("a", "R2", effect="NO_SERVICE"),
    ]
    affected_stops_df = run(
        "alert_affected_stops",
        alerts=[*current_alerts, alert("c", None), alert("old", "R3", second=0)],
        trips=[("T1", "R1"), ("T2", "R2"), ("T3", "R3"), ("T4", None)],
        stop_times=[
            (f"T{n}", None, None, stop_id) for n, stop_id in zip("11234", "ABBCD")
        ],
        stops=[("A", "Mill")],
    )
    assert_same_rows(
        affected_stops_df, [("A", "Mill", 1, 2, False), ("B", None, 2, 3, True)]
    )


def test_alert_lookback_hour_excludes_start_and_includes_end(run):
    delays_by_offset = {-3600: 10, -3599: 100, -5: 3601, 0: 200, 1: 20}
    rows = [
        update(trip_id=str(offset), arrival_time=MIDNIGHT + offset, arrival_delay=delay)
        for offset, delay in delays_by_offset.items()
    ]
    alerts = [alert("a", "R1", second=MIDNIGHT + 0.5), alert("a", "R2")]
    assert_same_rows(
        run("alert_delay_impact", alerts=alerts, trip_updates=rows).drop("last_seen"),
        [("a", "R1", 2, 150.0, 15.0), ("a", "R2", 0, None, None)],
    )


def test_id_matching_is_exact_and_ignores_empty_ids(run):
    unmatched_df = run(
        "unmatched_realtime_ids",
        trip_updates=[update(trip_id="t1", fetched_at=at(s)) for s in (1, 1, 5)],
        vehicle_positions=[position(trip_id="", route_id="R1 ")],
        alerts=[alert("a", None)],
        routes=[("R1",)],
        trips=[("T1",), (None,)],
        stop_times=[],
        stops=[("S1",)],
    )
    assert_same_rows(
        unmatched_df,
        [
            ("trip_updates", "trip_id", "t1", 3, at(1), at(5)),
            ("vehicle_positions", "route_id", "R1 ", 1, at(MIDNIGHT), at(MIDNIGHT)),
        ],
    )


def test_preview_orders_by_fetch_time_then_stop_sequence(run):
    rows = [update(stop_sequence=n) for n in range(30, 0, -1)]
    rows += [update(stop_sequence=99, fetched_at=at(0))] * 2
    preview_df = run("preview_rows", trip_updates=rows).select(
        "row_no", "stop_sequence"
    )
    assert_same_rows(preview_df, enumerate([99, 99, *range(1, 19)], 1))


def test_stop_times_sort_numerically_with_non_numeric_and_null_sequences_last(run):
    stop_times = [
        ("0001.01.001", None, None, "S", seq) for seq in (None, "3a", "10", "9", "9")
    ]
    numbered_df = run("trip_stop_times", stop_times=stop_times).select(
        "call_order", "stop_sequence"
    )
    assert_same_rows(numbered_df, enumerate(["9", "9", "10", "3a", None], 1))


def test_sliding_window_includes_start_and_excludes_end(run):
    rows = [
        update(fetched_at=at(s), arrival_delay=d) for s, d in [(899.9, 300), (900, 301)]
    ]
    windows_df = run("stream_route_delay_windows", trip_updates=rows, routes=[])
    assert_same_rows(
        windows_df.select("window_start", "predictions", "late", "mean_delay"),
        [
            (at(0), 1, 0, 300.0),
            (at(300), 2, 1, 300.5),
            (at(600), 2, 1, 300.5),
            (at(900), 1, 1, 301.0),
        ],
    )


def test_delay_incident_opens_above_five_minutes_and_closes_at_four(run):
    delays = [300, 301, 241, 500, 240, 300, 400]
    rows = [
        update(fetched_at=at(400 * n), arrival_delay=delay)
        for n, delay in enumerate(delays)
    ]
    incidents_df = run("stream_delay_incidents", trip_updates=rows).drop(
        "trip_id", "start_date"
    )
    assert_same_rows(
        incidents_df, [(at(400), at(1600), 3, 500), (at(2400), None, 1, 400)]
    )
