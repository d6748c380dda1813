"""Jobs that report on service alerts."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import alerts
from stopwise.plans.fragments import CALLS, STOP_NAMES, seconds
from stopwise.sources.tables import Tables


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each alert was published.

    Uses the raw payloads because the stored table records only when an alert was last seen.
    ``cleared_at`` is the first poll without the alert. If it reappears, a new episode starts.
    """
    return alerts.build_alert_episodes(Tables(spark, data_dir)["feed_snapshots"])


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct alerts and routes for every combination of cause and effect.

    Gives an overview of network disruptions. A null cause or effect marks the total over that
    column.
    """
    return alerts.alert_rollup(Tables(spark, data_dir)["alerts"])


ALERT_ROLLUP_SQL = """
SELECT cause, effect, count(DISTINCT entity_id) AS alert_count,
    count(DISTINCT route_id) AS route_count,
    count(DISTINCT entity_id) FILTER (route_id IS NULL) AS routeless_alerts,
    max(fetched_at) AS last_seen
FROM alerts GROUP BY CUBE (cause, effect) HAVING count(*) > 0
"""


def alert_affected_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops where alerts from the latest poll should be displayed.

    Lists each stop on an affected route with its counts of affected routes and notices, and
    whether any of the alerts suspends service.
    """
    tables = Tables(spark, data_dir)
    return alerts.alert_affected_stops(
        tables["alerts"], tables["trips"], tables["stop_times"], tables["stops"]
    )


ALERT_AFFECTED_STOPS_SQL = f"""
SELECT stop_id, stop_name, count(DISTINCT route_id) AS route_count,
    count(DISTINCT (entity_id, route_id)) AS notices, bool_or(effect = 'NO_SERVICE') AS no_service
FROM alerts JOIN trips USING (route_id) JOIN stop_times USING (trip_id)
    LEFT JOIN {STOP_NAMES} USING (stop_id)
WHERE fetched_at = (SELECT max(fetched_at) FROM alerts) AND stop_id IS NOT NULL
GROUP BY stop_id, stop_name
"""


def alert_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a route's delay during each of its alerts with its baseline delay.

    ``delay_during`` is the mean over the alert's final hour and ``delay_otherwise`` over the
    route's other calls. Delays of more than an hour are treated as feed errors and excluded.
    """
    tables = Tables(spark, data_dir)
    return alerts.alert_delay_impact(tables["alerts"], tables["trip_updates"])


ALERT_DELAY_IMPACT_SQL = f"""
WITH {CALLS},
notices AS (
    SELECT entity_id, route_id, max(fetched_at) AS last_seen
    FROM alerts WHERE route_id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT n.*, arrival_delay, {seconds("last_seen")} - arrival_time BETWEEN 0 AND 3599 AS during
    FROM notices n LEFT JOIN calls c ON n.route_id = c.route_id AND abs(arrival_delay) <= 3600)
SELECT entity_id, route_id, last_seen, count(*) FILTER (during) AS calls_during,
    avg(arrival_delay) FILTER (during) AS delay_during,
    avg(arrival_delay) FILTER (NOT during) AS delay_otherwise
FROM compared GROUP BY ALL
"""
