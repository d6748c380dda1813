"""Jobs that report on vehicle positions."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import vehicles
from stopwise.plans.fragments import (
    FIXES,
    PLATFORMS,
    REPORTS,
    metres,
    epoch_timestamp,
    number,
    seconds,
    utc_date,
)
from stopwise.sources.tables import Tables

_LEGS_CTES = f"""{FIXES},
linked AS (
    SELECT vehicle_id, timestamp, lat, lon, lag(timestamp) OVER track AS previous_timestamp,
        lag(lat) OVER track AS from_lat, lag(lon) OVER track AS from_lon
    FROM fixes WINDOW track AS (PARTITION BY vehicle_id ORDER BY timestamp)),
legs AS (
    SELECT *, {metres("from_lat", "from_lon", "lat", "lon")} AS metres,
        timestamp - previous_timestamp AS duration
    FROM linked)"""


def vehicle_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize report age at fetch time per vehicle and UTC day.

    Helps identify faulty on-board units. A report counts as ``stale`` if it is over 90 seconds
    old, and as ``ahead`` if its timestamp is later than its fetch time.
    """
    return vehicles.vehicle_freshness(Tables(spark, data_dir)["vehicle_positions"])


VEHICLE_FRESHNESS_SQL = f"""
SELECT vehicle_id, {utc_date("fetched_at")} AS fetch_date, count(*) AS row_count,
    count(*) FILTER (timestamp <= 0) AS untimed,
    count(DISTINCT timestamp) FILTER (timestamp > 0) AS reports,
    count(*) FILTER (age > 90) AS stale, count(*) FILTER (age < 0) AS ahead,
    avg(age) AS mean_age, max(age) AS max_age
FROM (SELECT *, CASE WHEN timestamp > 0 THEN {seconds("fetched_at")} - timestamp END AS age
    FROM vehicle_positions)
GROUP BY ALL
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find GPS fixes that imply a speed above 60 metres per second since the previous fix.

    These indicate positioning errors or two vehicles sharing an ID. A single outlier usually
    produces two rows: the jump to it and the jump back.
    """
    return vehicles.position_jumps(Tables(spark, data_dir)["vehicle_positions"])


POSITION_JUMPS_SQL = f"""
WITH {_LEGS_CTES}
SELECT vehicle_id, timestamp, lat, lon, previous_timestamp, metres
FROM legs WHERE metres / duration > 60
"""


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum metres travelled and seconds tracked per vehicle and UTC day.

    Useful for maintenance planning. Excludes position jumps and legs that span a reporting gap of
    over five minutes.
    """
    return vehicles.vehicle_daily_distance(Tables(spark, data_dir)["vehicle_positions"])


VEHICLE_DAILY_DISTANCE_SQL = f"""
WITH {_LEGS_CTES}
SELECT vehicle_id, {epoch_timestamp("timestamp")}::DATE AS travel_date, count(*) AS legs,
    sum(metres) AS metres, sum(duration)::BIGINT AS seconds
FROM legs WHERE duration <= 300 AND metres / duration <= 60 GROUP BY ALL
"""


def vehicle_stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle stop visit, with a lower bound on its dwell time.

    Dwell time is measured from the first report at the stop to the last, so it is 0 for a visit
    with a single report.
    """
    tables = Tables(spark, data_dir)
    return vehicles.vehicle_stop_visits(
        tables["vehicle_positions"], tables["stop_times"]
    )


VEHICLE_STOP_VISITS_SQL = f"""
WITH {REPORTS},
flagged AS (
    SELECT *, coalesce(lag(current_status) OVER track = 'STOPPED_AT'
        AND lag(trip_id) OVER track = trip_id
        AND lag(current_stop_sequence) OVER track = current_stop_sequence
        AND timestamp - lag(timestamp) OVER track <= 300, false) AS stays
    FROM reports WINDOW track AS (PARTITION BY vehicle_id ORDER BY timestamp)),
standing AS (
    SELECT *, max(CASE WHEN NOT stays THEN timestamp END)
        OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS first_timestamp
    FROM flagged WHERE current_status = 'STOPPED_AT' AND trip_id <> '')
SELECT vehicle_id, first_timestamp, trip_id, current_stop_sequence, stop_id,
    max(timestamp) - first_timestamp AS dwell_seconds, count(*) AS reports
FROM standing LEFT JOIN (
    SELECT trip_id, {number("stop_sequence", "+")} AS current_stop_sequence, min(stop_id) AS stop_id
    FROM stop_times GROUP BY ALL) USING (trip_id, current_stop_sequence)
GROUP BY vehicle_id, first_timestamp, trip_id, current_stop_sequence, stop_id
"""


def nearest_stop(
    spark: SparkSession, data_dir: str, max_metres: float = 100.0
) -> DataFrame:
    """Match each GPS fix to the nearest platform within ``max_metres``, with nulls if none.

    This locates vehicles without relying on their reported trip or stop sequence.
    """
    tables = Tables(spark, data_dir)
    return vehicles.with_nearest_stop(
        tables["vehicle_positions"], tables["stops"], max_metres
    )


NEAREST_STOP_SQL = f"""
WITH {FIXES}, {PLATFORMS},
near AS (
    SELECT vehicle_id, timestamp, stop_id, {metres("f.lat", "f.lon", "p.lat", "p.lon")} AS metres
    FROM fixes f JOIN (SELECT *, floor(lat * 1000) + unnest([-1, 0, 1]) AS band FROM platforms) p
        ON floor(f.lat * 1000) = band
    WHERE metres <= 100
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY metres, stop_id) = 1)
SELECT vehicle_id, timestamp, stop_id, metres
FROM fixes LEFT JOIN near USING (vehicle_id, timestamp)
"""


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed and the share of slow fixes per hour of day and roughly 1 km grid cell.

    Vehicles at a stop are excluded, so slow cells indicate congestion or traffic signals. A fix is
    slow if its speed is below 8 metres per second.
    """
    return vehicles.speed_grid(Tables(spark, data_dir)["vehicle_positions"])


SPEED_GRID_SQL = f"""
WITH {FIXES}
SELECT floor(lat * 100)::BIGINT AS cell_lat, floor(lon * 100)::BIGINT AS cell_lon,
    hour({epoch_timestamp("timestamp")}) AS hour_of_day, count(*) AS fixes,
    count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS mean_speed,
    count(*) FILTER (speed < 8) / count(*) AS slow_share
FROM fixes WHERE current_status <> 'STOPPED_AT' AND speed BETWEEN 0 AND 60 GROUP BY ALL
"""


def route_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports with seats available and with standing room or less, per route and hour.

    Helps identify capacity shortages. Reports with no occupancy status are counted separately and
    don't lower ``crowded_share``.
    """
    return vehicles.route_crowding(Tables(spark, data_dir)["vehicle_positions"])


ROUTE_CROWDING_SQL = f"""
WITH {REPORTS}
SELECT route_id, hour({epoch_timestamp("timestamp")}) AS hour_of_day, count(*) AS reports,
    count(*) FILTER (occupancy_status IN ('EMPTY', 'MANY_SEATS_AVAILABLE', 'FEW_SEATS_AVAILABLE'))
        AS seated,
    count(*) FILTER (
        occupancy_status IN ('STANDING_ROOM_ONLY', 'CRUSHED_STANDING_ROOM_ONLY', 'FULL'))
        AS crowded,
    count(*) FILTER (occupancy_status IS NULL) AS unreported,
    count(*) - seated - crowded - unreported AS other_status,
    crowded / nullif(seated + crowded, 0) AS crowded_share
FROM reports GROUP BY route_id, hour_of_day
"""


def positions_with_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle report to the latest prediction for its trip, to plot delays on a map.

    This is a point-in-time join: to avoid look-ahead, it only matches predictions fetched in the
    two minutes up to the report's fetch time.
    """
    tables = Tables(spark, data_dir)
    return vehicles.join_positions_to_delays(
        tables["vehicle_positions"], tables["trip_updates"]
    )


POSITIONS_WITH_DELAY_SQL = f"""
WITH {REPORTS}
SELECT vehicle_id, timestamp, r.trip_id, r.fetched_at, u.fetched_at AS update_fetched_at,
    u.stop_id AS next_stop_id, u.arrival_delay
FROM reports r LEFT JOIN (SELECT * FROM trip_updates WHERE trip_id <> '' AND arrival_time > 0) u
    ON r.trip_id = u.trip_id AND u.fetched_at <= r.fetched_at
    AND epoch_us(u.fetched_at) >= epoch_us(r.fetched_at) - 120000000
QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp
    ORDER BY u.fetched_at DESC, u.stop_sequence, u.arrival_delay DESC, u.stop_id) = 1
"""
