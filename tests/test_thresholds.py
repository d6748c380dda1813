"""Boundary tests with hand-computed results at and just beyond each report's threshold."""

from datetime import date

from stopwise.analytics import coverage, payloads, performance, timetable, vehicles
from tests.compare import assert_same_rows
from tests.made_up import MIDNIGHT, at, make_dataframe, position, update


def test_polling_gap_of_exactly_one_minute_is_not_an_outage(spark):
    poll_times = [at(MIDNIGHT + offset) for offset in (0, 60, 120.000001)]
    snapshots_df = make_dataframe(
        spark, "feed_snapshots", [(1, "p", "alerts", ts, b"") for ts in poll_times]
    )
    health_df = payloads.feed_health(snapshots_df)
    assert_same_rows(health_df, [("p", "alerts", 3, 0, 2, 1, 60.000001, None)])
    gaps_df = coverage.find_polling_gaps({"log": snapshots_df})
    assert_same_rows(gaps_df, [("log", poll_times[1], poll_times[2], 60.000001, 1, 1)])


def test_two_minute_headway_is_not_bunched_and_one_hour_is_not_a_service_break(spark):
    rows = [
        update(trip_id=str(i), arrival_time=MIDNIGHT + offset)
        for i, offset in enumerate([0, 0, 119, 239, 3839, 7440])
    ]
    expected_wait = (119**2 + 120**2 + 3600**2) / (2 * 3839)
    assert_same_rows(
        performance.observed_headways(make_dataframe(spark, "trip_updates", rows)),
        [("R1", "S1", "20250310", 4, 3839 / 4, 3600, 2, expected_wait)],
    )


def test_worst_stops_exclude_stops_at_most_five_minutes_late(spark):
    rows = [
        update(stop_sequence=n, stop_id=f"S{n}", arrival_delay=300 + n) for n in (0, 1)
    ]
    worst_stops_df = performance.worst_stops_by_route(
        make_dataframe(spark, "trip_updates", rows), make_dataframe(spark, "stops", [])
    )
    assert_same_rows(worst_stops_df, [("R1", 1, "S1", None, 1, 0, 1)])


def test_delay_propagates_only_when_end_and_next_start_delays_exceed_two_minutes(spark):
    delays = [(0, 121), (121, 500), (400, 120), (400, 400), (120, 400), (121, 0)]
    rows = [
        update(
            trip_id=f"T{n}",
            stop_sequence=seq,
            arrival_time=9000 * n + 1,
            arrival_delay=delay,
        )
        for n, trip_delays in enumerate(delays)
        for seq, delay in enumerate(trip_delays)
    ]
    trips_df = make_dataframe(
        spark, "trips", [{"trip_id": f"T{n}", "block_id": "B"} for n in range(6)]
    )
    knock_on_df = performance.knock_on_delays(
        make_dataframe(spark, "trip_updates", rows), trips_df
    )
    assert_same_rows(
        knock_on_df.select("trip_id", "origin_trip_id", "depth"),
        [("T1", "T0", 1), ("T2", "T0", 2), ("T5", "T4", 1)],
    )


def test_back_to_back_and_zero_duration_trips_do_not_increase_peak_vehicles(spark):
    trip_times = {
        "a": ("1:00:00", "2:00:00"),
        "b": ("2:00:00", "3:00:00"),
        "c": ("1:30:00", "1:30:00"),
    }
    services_df = timetable.get_active_services(
        make_dataframe(
            spark, "service_calendars", [("ONCE", *"1000000", "20250310", "20250310")]
        ),
        make_dataframe(spark, "service_exceptions", []),
        timetable.date_range(spark, "2025-03-03", "2025-03-17"),
    )
    peaks_df = timetable.compute_peak_vehicles(
        make_dataframe(
            spark, "trips", [(trip_id, "R1", "ONCE") for trip_id in trip_times]
        ),
        make_dataframe(
            spark,
            "stop_times",
            [(trip_id, *times) for trip_id, times in trip_times.items()],
        ),
        services_df,
    )
    assert_same_rows(peaks_df, [("R1", date(2025, 3, 10), 2, 7200, 1, 3600)])


def test_positions_join_to_predictions_fetched_up_to_two_minutes_earlier(spark):
    expected_by_age = {-0.000001: None, 0: 45, 120: 45, 120.000001: None}
    positions = [
        position(timestamp=n, fetched_at=at(MIDNIGHT + age))
        for n, age in enumerate(expected_by_age, 1)
    ]
    joined_df = vehicles.join_positions_to_delays(
        make_dataframe(spark, "vehicle_positions", positions),
        make_dataframe(spark, "trip_updates", [update(arrival_delay=45)]),
    )
    assert_same_rows(
        joined_df.select("timestamp", "arrival_delay"),
        enumerate(expected_by_age.values(), 1),
    )
