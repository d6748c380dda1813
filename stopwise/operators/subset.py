"""Filter a multi-agency timetable to one agency, or split it by agency."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopwise.operators.joins import join_lookup

DEFAULT_AGENCY = "SMNW"

# The key columns used to filter and join each table.
ID_COLUMNS = {
    "routes": ("route_id", "agency_id"),
    "trips": ("route_id", "trip_id"),
    "stop_times": ("trip_id", "stop_id"),
    "stops": ("stop_id",),
}

Timetable = Mapping[str, DataFrame]


def filter_routes_by_agency(
    routes: DataFrame, agency_id: str = DEFAULT_AGENCY
) -> DataFrame:
    """Return the routes of ``agency_id``. Matching is case- and whitespace-sensitive."""
    return routes.where(col("agency_id") == agency_id)


def trips_of_routes(
    trips: DataFrame, routes: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the trips that belong to any of ``routes``."""
    return _semi_join(trips, routes, [*within, "route_id"])


def distinct_trip_ids(trips: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the distinct trip ids, including null."""
    return trips.select(*within, "trip_id").distinct()


def stop_times_of_trips(
    stop_times: DataFrame, trips: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the stop times that belong to any of ``trips``."""
    return _semi_join(stop_times, trips, [*within, "trip_id"])


def stops_of_stop_times(
    stops: DataFrame, stop_times: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the stops referenced by ``stop_times``, without adding their parent stations."""
    return _semi_join(stops, stop_times, [*within, "stop_id"])


def subset_schedule(
    timetable: Timetable,
    agency_id: str = DEFAULT_AGENCY,
    within: Sequence[str] = (),
    keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> dict[str, DataFrame]:
    """Return one agency's routes, trips, stop times and stops, with all their columns.

    Joins are null-safe, and duplicate rows are preserved without causing fan-out. ``within`` lists
    extra join keys that identify a timetable, so several can be filtered at once. Intermediate
    tables pass through ``keep(df, name)``, which may materialize them to avoid recomputation.
    """
    routes = keep(filter_routes_by_agency(timetable["routes"], agency_id), "routes")
    trips = keep(trips_of_routes(timetable["trips"], routes, within), "trips")
    stop_times = keep(
        stop_times_of_trips(timetable["stop_times"], trips, within), "stop_times"
    )
    stops = stops_of_stop_times(timetable["stops"], stop_times, within)
    return {"routes": routes, "trips": trips, "stop_times": stop_times, "stops": stops}


def split_by_agency(timetable: Timetable) -> dict[str, DataFrame]:
    """Return the four tables with one copy of each row per ``agency`` that references it.

    Joins are not null-safe here, as rows with null keys would be copied to every agency.
    """
    routes = timetable["routes"].where("agency_id IS NOT NULL")
    tables = {"routes": routes.withColumn("agency", col("agency_id"))}
    upstream_df = tables["routes"]
    for name in ("trips", "stop_times", "stops"):
        join_key = ID_COLUMNS[name][0]
        df = timetable[name]
        agency_keys = upstream_df.select("agency", join_key).distinct()
        upstream_df = tables[name] = df.join(agency_keys, join_key).select(
            df["*"], "agency"
        )
    return tables


def _semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return join_lookup(df, lookup_df.select(*keys).distinct(), keys, "left_semi")
