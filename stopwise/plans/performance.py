"""Jobs that report on service performance."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import connections, performance
from stopwise.plans.fragments import (
    AGENCIES,
    CALLS,
    SERVED,
    STOP_NAMES,
    active,
    clock,
    number,
    parse_date,
)
from stopwise.sources.tables import Tables


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of on-time calls per route and service day.

    On time means between one minute early and five minutes late, based on each call's latest
    prediction. Mean and 90th-percentile delay show the size of the deviations.
    """
    tables = Tables(spark, data_dir)
    return performance.route_punctuality(tables["trip_updates"], tables["routes"])


ROUTE_PUNCTUALITY_SQL = f"""
WITH {CALLS}
SELECT route_id, start_date, agency_id, count(*) AS calls,
    count(*) FILTER (arrival_delay < -60) AS early,
    count(*) FILTER (arrival_delay BETWEEN -60 AND 300) AS on_time,
    count(*) FILTER (arrival_delay > 300) AS late, on_time / count(*) AS on_time_share,
    avg(arrival_delay) AS mean_delay, quantile_cont(arrival_delay, 0.9) AS p90_delay
FROM calls LEFT JOIN {AGENCIES} USING (route_id)
GROUP BY route_id, start_date, agency_id
"""


def schedule_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each call's deviation from the timetable with the delay reported by the feed.

    If ``delay_agrees`` is often false, the publisher is measuring against a different timetable
    from the stored one.
    """
    tables = Tables(spark, data_dir)
    return performance.schedule_deviation(tables["trip_updates"], tables["stop_times"])


SCHEDULE_DEVIATION_SQL = f"""
WITH {CALLS},
clocks AS (
    SELECT trip_id, {number("stop_sequence", "+")} AS number, min({clock("arrival_time")}) AS clock
    FROM stop_times GROUP BY ALL)
SELECT c.trip_id, start_date, stop_sequence, stop_id, arrival_time, arrival_delay,
    epoch({parse_date("start_date")})::BIGINT + clock AS scheduled_time,
    arrival_time - scheduled_time AS deviation, deviation = arrival_delay AS delay_agrees
FROM calls c LEFT JOIN clocks k ON c.trip_id = k.trip_id AND stop_sequence = number
"""


def trip_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled trips that appeared in the feed, per route and day.

    ``unseen`` trips were cancelled, untracked or not yet due when the log ended. ``unplanned``
    trips ran but were not in that day's timetable.
    """
    tables = Tables(spark, data_dir)
    return performance.trip_delivery(
        tables["trip_updates"],
        tables["trips"],
        tables["service_calendars"],
        tables["service_exceptions"],
    )


TRIP_DELIVERY_SQL = f"""
WITH logged AS (
    SELECT DISTINCT route_id, start_date, trip_id, {parse_date("start_date")} AS service_date
    FROM trip_updates),
monitored AS (
    SELECT DISTINCT route_id, start_date, service_date FROM logged
    WHERE route_id <> '' AND service_date IS NOT NULL),
{active("SELECT DISTINCT service_date FROM monitored")},
due AS (
    SELECT DISTINCT route_id, start_date, trip_id
    FROM monitored JOIN trips USING (route_id) JOIN active USING (service_id, service_date)
    WHERE trip_id IS NOT NULL),
shown AS (SELECT * FROM due SEMI JOIN logged USING (trip_id, start_date)),
extra AS (
    SELECT * FROM logged ANTI JOIN due USING (route_id, start_date, trip_id) WHERE trip_id <> '')
SELECT route_id, start_date, coalesce(d.n, 0) AS planned, coalesce(s.n, 0) AS delivered,
    planned - delivered AS unseen, coalesce(e.n, 0) AS unplanned
FROM monitored
LEFT JOIN (SELECT route_id, start_date, count(*) AS n FROM due GROUP BY ALL) d
    USING (route_id, start_date)
LEFT JOIN (SELECT route_id, start_date, count(*) AS n FROM shown GROUP BY ALL) s
    USING (route_id, start_date)
LEFT JOIN (SELECT route_id, start_date, count(*) AS n FROM extra GROUP BY ALL) e
    USING (route_id, start_date)
"""


def observed_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed headway statistics per route, stop and day.

    Passengers on frequent services don't rely on the timetable, so regularity matters more than
    punctuality. Headways under two minutes count as bunching, and those over an hour as service
    breaks.
    """
    return performance.observed_headways(Tables(spark, data_dir)["trip_updates"])


OBSERVED_HEADWAYS_SQL = f"""
WITH {CALLS},
spaced AS (
    SELECT route_id, stop_id, start_date, arrival_time - lag(arrival_time)
        OVER (PARTITION BY route_id, stop_id, start_date ORDER BY arrival_time) AS gap
    FROM calls WHERE route_id <> '' AND stop_id <> '')
SELECT route_id, stop_id, start_date, count(*) AS gaps, avg(gap) AS mean_gap, max(gap) AS max_gap,
    count(*) FILTER (gap < 120) AS bunched,
    sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait
FROM spaced WHERE gap <= 3600 GROUP BY ALL
"""


def excess_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess wait in seconds caused by irregular headways, per route and day.

    This is the standard metric for frequent services: if every vehicle is equally late, wait times
    don't increase. Trips that never ran are excluded here and counted by ``trip_delivery``.
    """
    tables = Tables(spark, data_dir)
    return performance.excess_wait_times(tables["trip_updates"], tables["stop_times"])


EXCESS_WAIT_TIMES_SQL = f"""
WITH {CALLS},
timed AS (
    SELECT calls.*, scheduled_time
    FROM calls JOIN ({SCHEDULE_DEVIATION_SQL}) USING (trip_id, start_date, stop_sequence)),
planned AS (
    SELECT route_id, stop_id, start_date, arrival_time, scheduled_time,
        scheduled_time - lag(scheduled_time)
            OVER (PARTITION BY route_id, stop_id, start_date ORDER BY scheduled_time) AS gap
    FROM timed WHERE route_id <> '' AND stop_id <> '' AND scheduled_time IS NOT NULL),
marked AS (
    SELECT *, gap > greatest(3600,
        round(3 * geomean(nullif(gap, 0)) OVER (PARTITION BY route_id, start_date))) AS is_break
    FROM planned),
periods AS (
    SELECT *, count(*) FILTER (is_break)
        OVER (PARTITION BY route_id, stop_id, start_date ORDER BY scheduled_time) AS period
    FROM marked),
spaced AS (
    SELECT route_id, start_date, CASE WHEN NOT is_break THEN gap END AS due,
        arrival_time - lag(arrival_time)
            OVER (PARTITION BY route_id, stop_id, start_date, period ORDER BY arrival_time) AS ran
    FROM periods)
SELECT route_id, start_date, sum(pow(due, 2)) / nullif(2 * sum(due), 0) AS scheduled_wait,
    sum(pow(ran, 2)) / nullif(2 * sum(ran), 0) AS actual_wait,
    actual_wait - scheduled_wait AS excess_wait
FROM spaced GROUP BY route_id, start_date HAVING excess_wait IS NOT NULL
"""


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 90th-percentile departure-to-arrival times between consecutive stops.

    A ``mean_delay_gain`` well above zero means that the segment's scheduled run time is too short.
    """
    return performance.segment_run_times(Tables(spark, data_dir)["trip_updates"])


SEGMENT_RUN_TIMES_SQL = f"""
WITH {CALLS},
pairs AS (
    SELECT route_id, lag(stop_id) OVER run AS from_stop_id, stop_id AS to_stop_id, arrival_time,
        lag(departure_time) OVER run AS departed,
        arrival_delay - lag(arrival_delay) OVER run AS gain
    FROM calls WINDOW run AS (PARTITION BY trip_id, start_date ORDER BY stop_sequence))
SELECT route_id, from_stop_id, to_stop_id, count(*) AS passages,
    quantile_cont(arrival_time - departed, 0.5) AS median_seconds,
    quantile_cont(arrival_time - departed, 0.9) AS p90_seconds, avg(gain) AS mean_delay_gain
FROM pairs
WHERE departed > 0 AND arrival_time >= departed AND from_stop_id <> '' AND to_stop_id <> ''
GROUP BY ALL
"""


def worst_stops_by_route(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each route's top ``count`` stops by total skipped and late calls.

    Use this to prioritize stops when investigating a route with poor punctuality.
    """
    tables = Tables(spark, data_dir)
    return performance.worst_stops_by_route(
        tables["trip_updates"], tables["stops"], count
    )


WORST_STOPS_BY_ROUTE_SQL = f"""
WITH {CALLS},
counted AS (
    SELECT route_id, stop_id, count(*) AS visits,
        count(*) FILTER (schedule_relationship = 'SKIPPED') AS skipped,
        count(*) FILTER ({SERVED} AND arrival_delay > 300) AS late
    FROM last_predictions WHERE route_id <> '' AND stop_id <> '' GROUP BY ALL)
SELECT route_id,
    row_number() OVER (PARTITION BY route_id ORDER BY skipped + late DESC, stop_id) AS stop_rank,
    stop_id, stop_name, visits, skipped, late
FROM counted LEFT JOIN {STOP_NAMES} USING (stop_id)
WHERE skipped + late > 0 QUALIFY stop_rank <= 3
"""


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that inherited a delay from their vehicle's previous run.

    Both the end of the previous run and the start of this one must be over two minutes late. Each
    row identifies the run where its delay chain originated. A trip that starts many chains needs
    more recovery time after it.
    """
    tables = Tables(spark, data_dir)
    return performance.knock_on_delays(tables["trip_updates"], tables["trips"])


KNOCK_ON_DELAYS_SQL = f"""
WITH {CALLS},
runs AS (
    SELECT trip_id, start_date, arg_min(arrival_time, stop_sequence) AS started,
        arg_min(arrival_delay, stop_sequence) AS start_delay,
        arg_max(arrival_delay, stop_sequence) AS end_delay
    FROM calls GROUP BY ALL),
chained AS (
    SELECT *, row_number() OVER duty AS place,
        coalesce(start_delay > 120 AND lag(end_delay) OVER duty > 120, false) AS inherited
    FROM runs
    JOIN (SELECT trip_id, min(block_id) AS block_id FROM trips GROUP BY ALL) USING (trip_id)
    WHERE block_id IS NOT NULL
    WINDOW duty AS (PARTITION BY block_id, start_date ORDER BY started, trip_id))
SELECT trip_id, start_date, block_id, start_delay, end_delay,
    last_value(CASE WHEN NOT inherited THEN trip_id END IGNORE NULLS) OVER duty AS origin_trip_id,
    place - max(CASE WHEN NOT inherited THEN place END) OVER duty AS depth
FROM chained WINDOW duty AS (PARTITION BY block_id, start_date ORDER BY place) QUALIFY inherited
"""


def missed_connections(
    spark: SparkSession, data_dir: str, change_seconds: int = 60, max_wait: int = 900
) -> DataFrame:
    """Count how often scheduled connections were missed, per stop and route pair.

    A frequently missed connection needs more transfer time, or a rule to hold the second vehicle.
    """
    tables = Tables(spark, data_dir)
    trip_updates = tables["trip_updates"]
    stop_times = tables["stop_times"]
    return connections.missed_connections(
        trip_updates, stop_times, change_seconds, max_wait
    )


MISSED_CONNECTIONS_SQL = f"""
WITH {CALLS},
clocks AS (
    SELECT trip_id, {number("stop_sequence")} AS number, min({clock("arrival_time")}) AS clock_in,
        min({clock("departure_time")}) AS clock_out
    FROM stop_times GROUP BY ALL),
visits AS (
    SELECT p.*, epoch({parse_date("start_date")})::BIGINT AS midnight,
        midnight + clock_in AS due_in, midnight + clock_out AS due_out
    FROM last_predictions p JOIN clocks k ON p.trip_id = k.trip_id AND stop_sequence = number
    WHERE route_id <> '' AND stop_id <> '' AND {SERVED}),
changes AS (
    SELECT a.stop_id, a.route_id AS from_route_id, d.route_id AS to_route_id,
        d.departure_time - a.arrival_time AS wait
    FROM visits a JOIN visits d ON a.stop_id = d.stop_id AND a.route_id <> d.route_id
        AND d.due_out - a.due_in BETWEEN 60 AND 900
    WHERE a.arrival_time > 0 AND d.departure_time > 0
    QUALIFY row_number() OVER (PARTITION BY a.trip_id, a.start_date, a.stop_sequence, d.route_id
        ORDER BY d.due_out, d.departure_time) = 1)
SELECT stop_id, from_route_id, to_route_id, count(*) AS connections,
    count(*) FILTER (wait < 60) AS missed, avg(wait) AS mean_wait
FROM changes GROUP BY ALL
"""
