"""Jobs that report on the feed's predictions."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import predictions
from stopwise.plans.fragments import (
    CALLS,
    UPDATE_TIEBREAK_ORDER,
    SERVED,
    STOP_NAMES,
    seconds,
)
from stopwise.sources.tables import Tables


def departure_boards(spark: SparkSession, data_dir: str, slots: int = 3) -> DataFrame:
    """Return the next departures and their headsigns for each stop's departure board.

    Departures and ``seconds_to_go`` are computed as of the latest stored poll.
    """
    tables = Tables(spark, data_dir)
    return predictions.departure_boards(
        tables.recent("trip_updates"), tables["trips"], tables["stops"], slots
    )


DEPARTURE_BOARDS_SQL = f"""
WITH due AS (
    SELECT *, departure_time - {seconds("fetched_at")} AS seconds_to_go FROM trip_updates
    WHERE fetched_at = (SELECT max(fetched_at) FROM trip_updates) AND trip_id <> ''
        AND stop_id <> '' AND {SERVED} AND departure_time >= {seconds("fetched_at")}
    QUALIFY row_number() OVER (
        PARTITION BY stop_id, trip_id, start_date ORDER BY departure_time, route_id) = 1)
SELECT stop_id,
    row_number() OVER (PARTITION BY stop_id ORDER BY departure_time, trip_id, start_date) AS slot,
    stop_name, trip_id, route_id, trip_headsign, departure_time, seconds_to_go
FROM due LEFT JOIN {STOP_NAMES} USING (stop_id)
LEFT JOIN (SELECT trip_id, min(trip_headsign) AS trip_headsign FROM trips GROUP BY ALL)
    USING (trip_id)
QUALIFY slot <= 3
"""


def prediction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive identical predictions in the log into one row per revision.

    This preserves the prediction history in fewer rows. ``revision`` increments each time the
    prediction changes.
    """
    return predictions.prediction_revisions(Tables(spark, data_dir)["trip_updates"])


PREDICTION_REVISIONS_SQL = f"""
WITH polled AS (
    SELECT *, (stop_id, arrival_time, arrival_delay, departure_time, schedule_relationship) AS says
    FROM trip_updates WHERE trip_id <> ''
    QUALIFY row_number() OVER (PARTITION BY trip_id, start_date, stop_sequence, fetched_at
        ORDER BY {UPDATE_TIEBREAK_ORDER}) = 1),
flagged AS (
    SELECT *, says IS DISTINCT FROM lag(says) OVER (
        PARTITION BY trip_id, start_date, stop_sequence ORDER BY fetched_at) AS differs
    FROM polled),
numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (
        PARTITION BY trip_id, start_date, stop_sequence ORDER BY fetched_at) AS revision
    FROM flagged)
SELECT trip_id, start_date, stop_sequence, revision, stop_id, arrival_time, arrival_delay,
    departure_time, schedule_relationship, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen, count(*) AS polls
FROM numbered GROUP BY ALL
"""


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error by route and lead time in minutes.

    Each call's latest prediction is used as ground truth. A negative ``mean_error`` means that
    vehicles arrived later than predicted.
    """
    return predictions.prediction_accuracy(Tables(spark, data_dir)["trip_updates"])


PREDICTION_ACCURACY_SQL = f"""
WITH {CALLS},
errors AS (
    SELECT c.route_id, p.arrival_time - c.arrival_time AS miss,
        greatest(0, least(15, floor((p.arrival_time - {seconds("p.fetched_at")}) / 60)))::BIGINT
            AS minutes_ahead
    FROM calls c JOIN (
        SELECT DISTINCT trip_id, start_date, stop_sequence, fetched_at, arrival_time
        FROM trip_updates WHERE arrival_time > 0) p USING (trip_id, start_date, stop_sequence)
    WHERE p.fetched_at < c.fetched_at)
SELECT route_id, minutes_ahead, count(*) AS predictions, avg(miss) AS mean_error,
    avg(abs(miss)) AS mean_abs_error, count(*) FILTER (abs(miss) <= 30) AS within_30
FROM errors GROUP BY ALL
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of predicted delays, by route and overall.

    All polls are included, so this describes the delays shown to passengers rather than actual
    delays. The overall row has a null route.
    """
    return predictions.approx_delay_quantiles(Tables(spark, data_dir)["trip_updates"])
