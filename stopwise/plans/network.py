"""Jobs that analyze the timetable as a graph."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import journeys, network
from stopwise.plans.defaults import HUB, TRAVEL_DAY
from stopwise.plans.timetable import services_between
from stopwise.sources.tables import Tables


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop graph, ignoring trip direction and time.

    A small component indicates either an isolated service, such as a ferry, or a stop that was
    assigned two IDs.
    """
    return network.network_components(Tables(spark, data_dir)["stop_times"])


def stop_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute stop PageRank, with one edge per scheduled movement between consecutive stops.

    High scores mark stops where vehicles converge, and where a disruption has the widest impact.
    """
    return network.compute_stop_pagerank(
        Tables(spark, data_dir)["stop_times"], iterations
    )


def fewest_rides(spark: SparkSession, data_dir: str, origin: str = HUB) -> DataFrame:
    """Compute the minimum number of boardings needed to reach each stop from ``origin``.

    This measures how direct the network is. Times and service days are ignored, and null means that
    the stop is unreachable.
    """
    return journeys.fewest_rides(Tables(spark, data_dir)["stop_times"], origin)


def earliest_arrival(
    spark: SparkSession,
    data_dir: str,
    origin: str = HUB,
    day: date | str = TRAVEL_DAY,
    start: str = "05:00:00",
) -> DataFrame:
    """Compute the earliest arrival at each stop, starting from ``origin`` at ``start`` on ``day``.

    The result can feed a travel-time map. Transfers at a stop are assumed to be instantaneous, and
    stops that are unreachable that day are excluded.
    """
    tables = Tables(spark, data_dir)
    services = services_between(tables, day, day)
    return journeys.earliest_arrival(
        tables["trips"],
        tables["stop_times"],
        services,
        origin,
        _clock_to_seconds(start),
    )


def stop_accessibility(
    spark: SparkSession,
    data_dir: str,
    day: date | str = TRAVEL_DAY,
    start: str = "17:15:00",
    budget_seconds: int = 2700,
) -> DataFrame:
    """Count the other stops reachable from each within ``budget_seconds``, with mean travel time.

    This compares how well locations are served, by default in the evening peak. Travel time
    includes waiting.
    """
    tables = Tables(spark, data_dir)
    services = services_between(tables, day, day)
    return journeys.stop_accessibility(
        tables["trips"],
        tables["stop_times"],
        services,
        _clock_to_seconds(start),
        budget_seconds,
    )


def _clock_to_seconds(time_str: str) -> int:
    hours, minutes, seconds = map(int, time_str.split(":"))
    return hours * 3600 + minutes * 60 + seconds
