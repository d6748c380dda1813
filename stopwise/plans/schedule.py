"""Jobs that subset, validate and publish the all-agency timetable."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stopwise.analytics import integrity
from stopwise.jobs.exports import export_agency_timetables
from stopwise.operators import subset
from stopwise.operators.subset import DEFAULT_AGENCY
from stopwise.plans.fragments import clock, decimal, number, valid_position
from stopwise.session import materialize, save, scratch_path
from stopwise.sources.tables import Tables
from stopwise.storage.schedule import ScheduleStore

# Source of the ``detail`` column for each table in the subset listing.
_DETAIL_COLUMNS = {
    "routes": "route_long_name",
    "trips": "trip_headsign",
    "stop_times": "arrival_time",
    "stops": "stop_name",
}

_SUBSET_CTES = f"""WITH kept_routes AS (SELECT * FROM routes WHERE agency_id = '{DEFAULT_AGENCY}'),
kept_trips AS (
    SELECT * FROM trips t SEMI JOIN kept_routes r ON t.route_id IS NOT DISTINCT FROM r.route_id),
kept_stop_times AS (
    SELECT * FROM stop_times c SEMI JOIN kept_trips t ON c.trip_id IS NOT DISTINCT FROM t.trip_id),
kept_stops AS (
    SELECT * FROM stops s SEMI JOIN kept_stop_times c ON s.stop_id IS NOT DISTINCT FROM c.stop_id)
"""


def subset_schedule(
    spark: SparkSession, data_dir: str, agency_id: str = DEFAULT_AGENCY
) -> DataFrame:
    """List every row of one agency's timetable with its table name, ids and a descriptive value.

    A region publishes one timetable for all its operators, while a realtime feed covers just one.
    For the four filtered tables themselves, use :func:`stopwise.operators.subset.subset_schedule`.
    """

    def build_listing(name: str, df: DataFrame) -> DataFrame:
        id_columns = [
            column if column in df.columns else lit(None).cast("string").alias(column)
            for column in ("route_id", "trip_id", "stop_id", "stop_sequence")
        ]
        detail = col(_DETAIL_COLUMNS[name]).alias("detail")
        return df.select(lit(name).alias("table_name"), *id_columns, detail)

    def maybe_materialize(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if name == "stop_times" else df

    subsets = subset.subset_schedule(
        Tables(spark, data_dir).timetable(), agency_id, keep=maybe_materialize
    )
    return reduce(
        DataFrame.union, [build_listing(name, df) for name, df in subsets.items()]
    )


SUBSET_SCHEDULE_SQL = f"""{_SUBSET_CTES}
SELECT 'routes' AS table_name, route_id, NULL::VARCHAR AS trip_id, NULL::VARCHAR AS stop_id,
    NULL::VARCHAR AS stop_sequence, route_long_name AS detail FROM kept_routes
UNION ALL SELECT 'trips', route_id, trip_id, NULL, NULL, trip_headsign FROM kept_trips
UNION ALL SELECT 'stop_times', NULL, trip_id, stop_id, stop_sequence, arrival_time
    FROM kept_stop_times
UNION ALL SELECT 'stops', NULL, NULL, stop_id, NULL, stop_name FROM kept_stops
"""


def filter_routes_by_agency(
    spark: SparkSession, data_dir: str, agency_id: str = DEFAULT_AGENCY
) -> DataFrame:
    """Return one agency's routes, with all columns."""
    return _load_agency_subset(spark, data_dir, agency_id)["routes"]


FILTER_ROUTES_BY_AGENCY_SQL = f"{_SUBSET_CTES} SELECT * FROM kept_routes"


def trips_of_routes(
    spark: SparkSession, data_dir: str, agency_id: str = DEFAULT_AGENCY
) -> DataFrame:
    """Return the trips on one agency's routes, with all columns."""
    return _load_agency_subset(spark, data_dir, agency_id)["trips"]


TRIPS_OF_ROUTES_SQL = f"{_SUBSET_CTES} SELECT * FROM kept_trips"


def distinct_trip_ids(
    spark: SparkSession, data_dir: str, agency_id: str = DEFAULT_AGENCY
) -> DataFrame:
    """Return one agency's distinct trip ids."""
    return subset.distinct_trip_ids(
        _load_agency_subset(spark, data_dir, agency_id)["trips"]
    )


DISTINCT_TRIP_IDS_SQL = f"{_SUBSET_CTES} SELECT DISTINCT trip_id FROM kept_trips"


def stop_times_of_trips(
    spark: SparkSession, data_dir: str, agency_id: str = DEFAULT_AGENCY
) -> DataFrame:
    """Return the stop times of one agency's trips, with all columns."""
    return _load_agency_subset(spark, data_dir, agency_id)["stop_times"]


STOP_TIMES_OF_TRIPS_SQL = f"{_SUBSET_CTES} SELECT * FROM kept_stop_times"


def stops_of_stop_times(
    spark: SparkSession, data_dir: str, agency_id: str = DEFAULT_AGENCY
) -> DataFrame:
    """Return the stops served by one agency, with all columns."""
    return _load_agency_subset(spark, data_dir, agency_id)["stops"]


STOPS_OF_STOP_TIMES_SQL = f"{_SUBSET_CTES} SELECT * FROM kept_stops"


def replace_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    agency_id: str = DEFAULT_AGENCY,
    publisher: str = "",
    allow_empty: bool = False,
) -> DataFrame:
    """Publish one agency's subset of the input timetable to a store, and report its size.

    If the agency has no stop times, the job fails without modifying the store, unless
    ``allow_empty`` is set.
    """
    store = ScheduleStore(spark, out_dir or scratch_path(spark, "store"))
    store.replace_publisher(
        publisher, _load_agency_subset(spark, data_dir, agency_id), allow_empty
    )
    return (
        store.sizes()
        .where(col("publisher") == publisher)
        .drop("publisher", "archive_id")
    )


REPLACE_SCHEDULE_SQL = _SUBSET_CTES + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM kept_{name}) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {name})) AS column_count"""
    for name in _DETAIL_COLUMNS
)


def split_schedule_by_agency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the four timetable tables partitioned by agency, and return row counts per agency.

    Each operator can then read ``<out_dir>/<table>/agency=<id>``. A stop served by several agencies
    is written to each of their partitions.
    """
    timetable = Tables(spark, data_dir).timetable(all_columns=True)
    return export_agency_timetables(
        timetable, out_dir or scratch_path(spark, "agencies")
    )


SPLIT_SCHEDULE_BY_AGENCY_SQL = """
WITH r AS (SELECT agency_id, route_id FROM routes WHERE agency_id IS NOT NULL),
t AS (SELECT agency_id, trip_id FROM trips JOIN (SELECT DISTINCT * FROM r) USING (route_id)),
c AS (SELECT agency_id, stop_id FROM stop_times JOIN (SELECT DISTINCT * FROM t) USING (trip_id)),
s AS (SELECT agency_id FROM stops JOIN (SELECT DISTINCT * FROM c) USING (stop_id))
SELECT agency_id, count(*) AS route_rows,
    (SELECT count(*) FROM t WHERE t.agency_id = r.agency_id) AS trip_rows,
    (SELECT count(*) FROM c WHERE c.agency_id = r.agency_id) AS stop_time_rows,
    (SELECT count(*) FROM s WHERE s.agency_id = r.agency_id) AS stop_rows
FROM r GROUP BY agency_id
"""


def validate_schedule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rows with invalid ids, foreign keys, times or coordinates, and count them by rule.

    Reports silently drop these rows, so run this on a new timetable to see how much data they will
    exclude. Every rule is listed, even if it has no violations.
    """
    invalid_df = integrity.find_invalid_rows(Tables(spark, data_dir).timetable())
    return integrity.count_violations(
        save(invalid_df, out_dir or scratch_path(spark, "offenders"))
    )


VALIDATE_SCHEDULE_SQL = f"""
WITH r AS (SELECT *, count(route_id) OVER (PARTITION BY route_id) AS copies FROM routes),
t AS (SELECT *, count(trip_id) OVER (PARTITION BY trip_id) AS copies FROM trips),
s AS (SELECT *, count(stop_id) OVER (PARTITION BY stop_id) AS copies,
    {decimal("stop_lat")} AS lat, {decimal("stop_lon")} AS lon FROM stops),
c AS (SELECT *, {clock("arrival_time")} AS arrival, {clock("departure_time")} AS departure
    FROM stop_times)
SELECT 'routes' AS table_name, 'missing_id' AS rule, count(*) AS violations
    FROM r WHERE route_id IS NULL
UNION ALL SELECT 'routes', 'repeated_id', count(*) FROM r WHERE copies > 1
UNION ALL SELECT 'trips', 'missing_id', count(*) FROM t WHERE trip_id IS NULL
UNION ALL SELECT 'trips', 'repeated_id', count(*) FROM t WHERE copies > 1
UNION ALL SELECT 'trips', 'unknown_route', count(*) FROM t ANTI JOIN routes USING (route_id)
UNION ALL SELECT 'trips', 'no_stop_times', count(*) FROM t ANTI JOIN stop_times USING (trip_id)
UNION ALL SELECT 'stops', 'missing_id', count(*) FROM s WHERE stop_id IS NULL
UNION ALL SELECT 'stops', 'repeated_id', count(*) FROM s WHERE copies > 1
UNION ALL SELECT 'stops', 'unknown_parent', count(parent_station)
    FROM s ANTI JOIN (SELECT stop_id AS parent_station FROM stops) USING (parent_station)
UNION ALL SELECT 'stops', 'bad_position', count(*) FROM s WHERE NOT {valid_position()}
UNION ALL SELECT 'stop_times', 'unknown_trip', count(*) FROM c ANTI JOIN trips USING (trip_id)
UNION ALL SELECT 'stop_times', 'unknown_stop', count(*) FROM c ANTI JOIN stops USING (stop_id)
UNION ALL SELECT 'stop_times', 'bad_sequence', count(*) FROM c
    WHERE {number("stop_sequence")} IS NULL
UNION ALL SELECT 'stop_times', 'bad_clock', count(*) FROM c
    WHERE (arrival_time IS NOT NULL AND arrival IS NULL)
        OR (departure_time IS NOT NULL AND departure IS NULL)
UNION ALL SELECT 'stop_times', 'departs_before_arrival', count(*) FROM c WHERE departure < arrival
"""


def unmatched_realtime_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip, route and stop ids in the realtime tables that have no match in the timetable.

    Each id is listed with its row count and its first and last fetch times. Many ids first seen on
    the same day indicate that the stored timetable is out of date.
    """
    tables = Tables(spark, data_dir)
    return integrity.unmatched_realtime_ids(tables.realtime(), tables.timetable())


UNMATCHED_REALTIME_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS id_column, {column} AS id_value,
        count(*) AS row_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM {table} ANTI JOIN {ref_table} USING ({column}) WHERE {column} <> '' GROUP BY {column}"""
    for table, column, ref_table in [
        ("trip_updates", "trip_id", "trips"),
        ("trip_updates", "route_id", "routes"),
        ("trip_updates", "stop_id", "stops"),
        ("vehicle_positions", "trip_id", "trips"),
        ("vehicle_positions", "route_id", "routes"),
        ("alerts", "route_id", "routes"),
    ]
)


def _load_agency_subset(
    spark: SparkSession, data_dir: str, agency_id: str
) -> dict[str, DataFrame]:
    return subset.subset_schedule(
        Tables(spark, data_dir).timetable(all_columns=True), agency_id
    )
