"""Jobs that report on scheduled service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import timetable
from stopwise.plans.defaults import FIRST_DAY, LAST_DAY
from stopwise.plans.fragments import PLANNED_CALLS, PLATFORMS, active, clock, metres
from stopwise.sources.tables import Tables

_WEEK_SERVICES_CTE = active(
    f"SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE"
)


def services_between(
    tables: Tables, first_day: date | str, last_day: date | str
) -> DataFrame:
    """Return the active services in ``tables`` for each day of a date range."""
    days = timetable.date_range(tables.spark, first_day, last_day)
    calendars = tables["service_calendars"]
    exceptions = tables["service_exceptions"]
    return timetable.get_active_services(calendars, exceptions, days)


def interpolate_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's times in seconds since midnight, interpolating missing values.

    Many publishers only provide times for their main stops. ``time_source`` records how each time
    was derived.
    """
    return timetable.interpolate_stop_times(Tables(spark, data_dir)["stop_times"])


INTERPOLATE_STOP_TIMES_SQL = f"""
WITH {PLANNED_CALLS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY number) AS place,
        coalesce(arrival, departure) AS comes, coalesce(departure, arrival) AS goes
    FROM planned),
timed AS (SELECT * FROM placed WHERE comes IS NOT NULL),
estimated AS (
    SELECT c.*,
        b.goes + floor((a.comes - b.goes) * (c.place - b.place) / (a.place - b.place))::BIGINT
        AS estimate
    FROM placed c
    ASOF LEFT JOIN timed b ON c.trip_id = b.trip_id AND c.place > b.place
    ASOF LEFT JOIN timed a ON c.trip_id = a.trip_id AND c.place < a.place)
SELECT trip_id, number AS sequence_number, stop_id, coalesce(comes, estimate) AS arrival_seconds,
    coalesce(goes, estimate) AS departure_seconds,
    CASE WHEN arrival IS NOT NULL AND departure IS NOT NULL THEN 'given'
        WHEN comes IS NOT NULL THEN 'copied'
        WHEN estimate IS NOT NULL THEN 'interpolated' ELSE 'unknown' END AS time_source
FROM estimated
"""


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's distinct stop patterns, ranked by descending trip count.

    This distinguishes a route's two directions, short-turn trips and express trips.
    """
    tables = Tables(spark, data_dir)
    return timetable.route_patterns(
        timetable.trip_patterns(tables["trips"], tables["stop_times"])
    )


ROUTE_PATTERNS_SQL = f"""
WITH {PLANNED_CALLS}
SELECT route_id,
    row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, min(trip_id)) AS pattern_rank,
    stop_ids, count(*) AS trip_count, min(trip_id) AS first_trip_id
FROM (SELECT DISTINCT route_id, trip_id FROM trips WHERE route_id IS NOT NULL)
JOIN (SELECT trip_id, list(stop_id ORDER BY number) AS stop_ids FROM planned GROUP BY trip_id)
    USING (trip_id)
GROUP BY route_id, stop_ids
"""


def stop_frequency(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = FIRST_DAY,
    last_day: date | str = LAST_DAY,
) -> DataFrame:
    """Compute each stop's daily departure count, service span and longest gap over a date range.

    This measures the scheduled level of service. Calls without boarding are excluded, and times
    are in seconds since midnight of the service day.
    """
    tables = Tables(spark, data_dir)
    services = services_between(tables, first_day, last_day)
    return timetable.stop_frequency(tables["trips"], tables["stop_times"], services)


STOP_FREQUENCY_SQL = f"""
WITH {_WEEK_SERVICES_CTE},
leaving AS (
    SELECT DISTINCT stop_id, service_date, trip_id, {clock("departure_time")} AS leaves
    FROM stop_times JOIN trips USING (trip_id) JOIN active USING (service_id)
    WHERE stop_id IS NOT NULL AND leaves IS NOT NULL AND pickup_type IS DISTINCT FROM '1')
SELECT stop_id, service_date, count(*) AS departures, min(leaves) AS first_departure,
    max(leaves) AS last_departure, max(gap) AS longest_gap
FROM (
    SELECT *, leaves - lag(leaves) OVER (PARTITION BY stop_id, service_date ORDER BY leaves) AS gap
    FROM leaving)
GROUP BY ALL
"""


def peak_vehicles(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = FIRST_DAY,
    last_day: date | str = LAST_DAY,
) -> DataFrame:
    """Compute the peak vehicle requirement and total seconds of service per route and day.

    ``peak_trips`` is the maximum number of concurrent trips, first reached at second ``peak_at``.
    Layover time is not included.
    """
    tables = Tables(spark, data_dir)
    services = services_between(tables, first_day, last_day)
    return timetable.compute_peak_vehicles(
        tables["trips"], tables["stop_times"], services
    )


PEAK_VEHICLES_SQL = f"""
WITH {_WEEK_SERVICES_CTE},
spans AS (
    SELECT trip_id, min(clock) AS begins, max(clock) AS ends
    FROM (SELECT trip_id, unnest([{clock("arrival_time")}, {clock("departure_time")}]) AS clock
        FROM stop_times)
    GROUP BY trip_id HAVING begins < ends),
running AS (
    SELECT DISTINCT route_id, service_date, trip_id, begins, ends
    FROM trips JOIN active USING (service_id) JOIN spans USING (trip_id)
    WHERE route_id IS NOT NULL),
counted AS (
    SELECT a.*, count(*) AS under_way FROM running a JOIN running b USING (route_id, service_date)
    WHERE b.begins <= a.begins AND a.begins < b.ends GROUP BY ALL)
SELECT route_id, service_date, count(*) AS trip_count,
    sum(ends - begins)::BIGINT AS service_seconds,
    max(under_way) AS peak_trips, first(begins ORDER BY under_way DESC, begins) AS peak_at
FROM counted GROUP BY ALL
"""


def walking_transfers(
    spark: SparkSession, data_dir: str, max_metres: float = 250.0
) -> DataFrame:
    """Find all platform pairs within a straight-line distance of ``max_metres``.

    These are the candidates for transfer links, regardless of agency or station.
    """
    return timetable.find_walking_transfers(
        Tables(spark, data_dir)["stops"], max_metres
    )


WALKING_TRANSFERS_SQL = f"""
WITH {PLATFORMS}
SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
    {metres("a.lat", "a.lon", "b.lat", "b.lon")} AS metres
FROM platforms a JOIN platforms b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
WHERE a.stop_id < b.stop_id AND metres <= 250
"""
