"""Jobs that stream all available input from a data directory into a live table and return it.

Reruns with the same ``out_dir`` process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from stopwise.plans.fragments import AGENCIES, SERVED, seconds, valid_position
from stopwise.session import scratch_path
from stopwise.sources.tables import Tables
from stopwise.streaming import monitors


def stream_route_delay_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the count, mean and maximum of predicted delays per route in 15-minute windows.

    Windows slide every five minutes, for a control-room dashboard. Late-arriving rows are never
    dropped.
    """
    tables = Tables(spark, data_dir)
    path = out_dir or scratch_path(spark, "delay-windows")
    monitor = monitors.watch_route_delays(
        tables.stream("trip_updates"), tables["routes"], path
    )
    return monitor.result().drop("total_delay")


STREAM_ROUTE_DELAY_WINDOWS_SQL = f"""
SELECT route_id, make_timestamp((slide - back) * 300000000) AS window_start, agency_id,
    count(*) AS predictions, count(*) FILTER (arrival_delay > 300) AS late,
    avg(arrival_delay) AS mean_delay, max(arrival_delay) AS max_delay
FROM (SELECT route_id, arrival_delay, floor({seconds("fetched_at")} / 300)::BIGINT AS slide,
        unnest([0, 1, 2]) AS back
    FROM trip_updates WHERE arrival_time > 0 AND {SERVED})
LEFT JOIN {AGENCIES} USING (route_id)
GROUP BY ALL
"""


def stream_latest_vehicle_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest report with a valid position for each vehicle.

    Reports are ordered by event time (the vehicle's timestamp), so a map marker never jumps back
    when the feed serves a stale report.
    """
    positions = Tables(spark, data_dir).stream("vehicle_positions")
    return monitors.watch_vehicle_state(
        positions, out_dir or scratch_path(spark, "fleet")
    ).result()


STREAM_LATEST_VEHICLE_STATE_SQL = f"""
SELECT * FROM vehicle_positions WHERE timestamp > 0 AND {valid_position()}
QUALIFY row_number() OVER (PARTITION BY vehicle_id
    ORDER BY timestamp DESC, fetched_at DESC, entity_id DESC, trip_id DESC, route_id DESC,
        vehicle_label DESC, lat DESC, lon DESC, bearing DESC NULLS LAST, speed DESC NULLS LAST,
        current_stop_sequence DESC, current_status DESC, occupancy_status DESC NULLS LAST) = 1
"""


def stream_distinct_vehicle_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate vehicle reports that are repeated unchanged across polls.

    Two rows are duplicates if they differ only in ``fetched_at``, regardless of the time between
    them.
    """
    positions = Tables(spark, data_dir).stream("vehicle_positions")
    path = out_dir or scratch_path(spark, "reports")
    return monitors.watch_distinct_reports(positions, path).result()


STREAM_DISTINCT_VEHICLE_REPORTS_SQL = """
SELECT DISTINCT * EXCLUDE (fetched_at) FROM vehicle_positions WHERE timestamp > 0
"""


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each vehicle's reports using a ten-minute inactivity gap.

    Sessions approximate the vehicle's time in service and include the number of trips it operated.
    """
    positions = Tables(spark, data_dir).stream("vehicle_positions")
    path = out_dir or scratch_path(spark, "sessions")
    return monitors.watch_vehicle_sessions(positions, path).result()


STREAM_VEHICLE_SESSIONS_SQL = """
WITH spaced AS (
    SELECT vehicle_id, timestamp, trip_id,
        timestamp - lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS gap
    FROM vehicle_positions WHERE timestamp > 0),
labelled AS (
    SELECT *, max(CASE WHEN gap IS NULL OR gap >= 600 THEN timestamp END)
        OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS first_timestamp
    FROM spaced)
SELECT vehicle_id, first_timestamp, max(timestamp) AS last_timestamp,
    count(DISTINCT timestamp) AS reports, count(DISTINCT nullif(trip_id, '')) AS trips
FROM labelled GROUP BY ALL
"""


def stream_trips_with_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Left join each poll's predicted trips to the vehicle positions from the same poll.

    A row with a null vehicle is a trip shown to passengers that no known vehicle is operating.
    """
    tables = Tables(spark, data_dir)
    path = out_dir or scratch_path(spark, "matches")
    streams = tables.stream("trip_updates"), tables.stream("vehicle_positions")
    return monitors.watch_trips_with_vehicles(*streams, path).result()


STREAM_TRIPS_WITH_VEHICLES_SQL = """
SELECT u.trip_id, u.fetched_at AS update_fetched_at, vehicle_id, v.fetched_at AS position_fetched_at
FROM (SELECT DISTINCT trip_id, fetched_at FROM trip_updates WHERE trip_id <> '') u
LEFT JOIN (SELECT DISTINCT trip_id, vehicle_id, fetched_at FROM vehicle_positions) v
    ON u.trip_id = v.trip_id AND v.fetched_at >= u.fetched_at
    AND epoch_us(v.fetched_at) < epoch_us(u.fetched_at) + 15000000
"""


def stream_delay_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track delay incidents per trip run, opening above five minutes and closing at four or less.

    The hysteresis prevents a delay that fluctuates around five minutes from opening a new incident
    on every poll.
    """
    updates = Tables(spark, data_dir).stream("trip_updates")
    path = out_dir or scratch_path(spark, "incidents")
    return monitors.watch_delay_incidents(updates, path).result()


STREAM_DELAY_INCIDENTS_SQL = """
WITH polled AS (
    SELECT trip_id, start_date, fetched_at, max(arrival_delay) AS delay FROM trip_updates
    WHERE trip_id <> '' AND start_date <> '' AND arrival_time > 0 GROUP BY ALL),
states AS (
    SELECT *,
        last_value(CASE WHEN delay > 300 THEN true WHEN delay <= 240 THEN false END IGNORE NULLS)
            OVER (PARTITION BY trip_id, start_date ORDER BY fetched_at) AS is_open,
        min(CASE WHEN delay <= 240 THEN fetched_at END)
            OVER (PARTITION BY trip_id, start_date ORDER BY fetched_at DESC) AS closed_at
    FROM polled)
SELECT trip_id, start_date, min(fetched_at) AS opened_at, closed_at, count(*) AS readings,
    max(delay) AS peak_delay
FROM states WHERE is_open GROUP BY ALL
"""


def stream_alert_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the polls in which an alert first appeared or its cause, effect or text changed.

    These are the change events that warrant a notification.
    """
    snapshots = Tables(spark, data_dir).stream("feed_snapshots")
    path = out_dir or scratch_path(spark, "alert-changes")
    return monitors.watch_alert_changes(snapshots, path).result()
