"""Jobs that look up stored rows as is. IDs match exactly; time ranges are ``[since, until)``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopwise.operators import lookups
from stopwise.plans.defaults import HUB, ROUTE, SINCE, TRIP, TRIP_SINCE, UNTIL, VEHICLE
from stopwise.plans.fragments import number
from stopwise.sources.tables import Tables

TimeBound = datetime | str | None

_PERIOD_FILTER = (
    f"fetched_at >= TIMESTAMPTZ '{SINCE}' AND fetched_at < TIMESTAMPTZ '{UNTIL}'"
)


def trip_update_history(
    spark: SparkSession,
    data_dir: str,
    trip_id: str = TRIP,
    since: TimeBound = TRIP_SINCE,
    until: TimeBound = None,
) -> DataFrame:
    """Return all predictions for a trip, ordered by fetch time and stop sequence."""
    log = Tables(spark, data_dir).log("trip_updates", since, until)
    return lookups.history(log, "trip_id", trip_id, "stop_sequence")


TRIP_UPDATE_HISTORY_SQL = f"""
SELECT * FROM trip_updates WHERE trip_id = '{TRIP}' AND fetched_at >= TIMESTAMPTZ '{TRIP_SINCE}'
ORDER BY fetched_at, stop_sequence
"""


def route_update_history(
    spark: SparkSession,
    data_dir: str,
    route_id: str = ROUTE,
    since: TimeBound = SINCE,
    until: TimeBound = UNTIL,
) -> DataFrame:
    """Return all predictions for a route, ordered by fetch time."""
    log = Tables(spark, data_dir).log("trip_updates", since, until)
    return lookups.history(log, "route_id", route_id)


ROUTE_UPDATE_HISTORY_SQL = f"""
SELECT * FROM trip_updates WHERE route_id = '{ROUTE}' AND {_PERIOD_FILTER} ORDER BY fetched_at
"""


def vehicle_track(
    spark: SparkSession,
    data_dir: str,
    vehicle_id: str = VEHICLE,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return all positions of a vehicle, ordered by fetch time."""
    log = Tables(spark, data_dir).log("vehicle_positions", since, until)
    return lookups.history(log, "vehicle_id", vehicle_id)


VEHICLE_TRACK_SQL = f"""
SELECT * FROM vehicle_positions WHERE vehicle_id = '{VEHICLE}' ORDER BY fetched_at
"""


def route_vehicle_history(
    spark: SparkSession,
    data_dir: str,
    route_id: str = ROUTE,
    since: TimeBound = SINCE,
    until: TimeBound = UNTIL,
) -> DataFrame:
    """Return all vehicle positions for a route, ordered by fetch time."""
    log = Tables(spark, data_dir).log("vehicle_positions", since, until)
    return lookups.history(log, "route_id", route_id)


ROUTE_VEHICLE_HISTORY_SQL = f"""
SELECT * FROM vehicle_positions WHERE route_id = '{ROUTE}' AND {_PERIOD_FILTER} ORDER BY fetched_at
"""


def route_alerts(
    spark: SparkSession, data_dir: str, route_id: str = ROUTE
) -> DataFrame:
    """Return the stored alerts for a route, regardless of when they were last seen."""
    return Tables(spark, data_dir)["alerts"].where(col("route_id") == route_id)


ROUTE_ALERTS_SQL = f"SELECT * FROM alerts WHERE route_id = '{ROUTE}'"


def latest_cycle(
    spark: SparkSession, data_dir: str, table: str = "trip_updates"
) -> DataFrame:
    """Return all rows from the latest polling cycle in one of the three realtime tables."""
    return lookups.latest_cycle(Tables(spark, data_dir).recent(table))


LATEST_CYCLE_SQL = (
    "SELECT * FROM trip_updates QUALIFY fetched_at = max(fetched_at) OVER ()"
)


def latest_cycle_per_key(
    spark: SparkSession,
    data_dir: str,
    table: str = "vehicle_positions",
    key: str = "vehicle_id",
) -> DataFrame:
    """Return the rows from the latest cycle in which each vehicle, trip or route appears."""
    return lookups.latest_cycle_per_key(Tables(spark, data_dir).log(table), key)


LATEST_CYCLE_PER_KEY_SQL = """
SELECT * FROM vehicle_positions QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY vehicle_id)
"""


def latest_cycle_per_trip(
    spark: SparkSession, data_dir: str, key: str = "trip_id"
) -> DataFrame:
    """Return the predictions from the latest cycle per trip, or optionally per ``route_id``."""
    return latest_cycle_per_key(spark, data_dir, "trip_updates", key)


LATEST_CYCLE_PER_TRIP_SQL = """
SELECT * FROM trip_updates QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY trip_id)
"""


def latest_cycle_per_route(
    spark: SparkSession, data_dir: str, key: str = "route_id"
) -> DataFrame:
    """Return the positions from the latest cycle per route, or optionally per ``vehicle_id``."""
    return latest_cycle_per_key(spark, data_dir, "vehicle_positions", key)


LATEST_CYCLE_PER_ROUTE_SQL = """
SELECT * FROM vehicle_positions QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY route_id)
"""


def route_trips(spark: SparkSession, data_dir: str, route_id: str = ROUTE) -> DataFrame:
    """Return the scheduled trips for a route across all service days."""
    return Tables(spark, data_dir)["trips"].where(col("route_id") == route_id)


ROUTE_TRIPS_SQL = f"SELECT * FROM trips WHERE route_id = '{ROUTE}'"


def trip_stop_times(
    spark: SparkSession, data_dir: str, trip_id: str = TRIP
) -> DataFrame:
    """Return a trip's stop times, numbered in travel order by ``call_order``.

    Stop sequences are stored as strings, where 10 sorts before 9, so they are compared numerically.
    """
    stop_times = Tables(spark, data_dir)["stop_times"].where(col("trip_id") == trip_id)
    return lookups.calls_in_travel_order(stop_times)


TRIP_STOP_TIMES_SQL = f"""
SELECT *, {number("stop_sequence")} AS sequence_number,
    row_number() OVER (ORDER BY sequence_number NULLS LAST, arrival_time NULLS LAST,
        departure_time NULLS LAST, stop_id NULLS LAST, stop_sequence NULLS LAST,
        pickup_type NULLS LAST) AS call_order
FROM stop_times WHERE trip_id = '{TRIP}'
"""


def stop_timetable(spark: SparkSession, data_dir: str, stop_id: str = HUB) -> DataFrame:
    """Return the scheduled stop times at a stop across all service days."""
    return Tables(spark, data_dir)["stop_times"].where(col("stop_id") == stop_id)


STOP_TIMETABLE_SQL = f"SELECT * FROM stop_times WHERE stop_id = '{HUB}'"
