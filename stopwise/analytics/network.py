"""Graph analysis of the stop network formed by scheduled trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stopwise.analytics.timetable import trip_call_series, get_scheduled_calls
from stopwise.operators.graph import component_leaders, page_rank
from stopwise.operators.joins import join_lookup
from stopwise.operators.ordered import with_previous
from stopwise.session import materialize


def network_components(stop_times: DataFrame) -> DataFrame:
    """Return each stop's connected component, identified by its minimum stop id, and its size."""
    calls = stop_times.select("trip_id", "stop_id").dropna()
    # Linking each stop to one anchor stop per trip gives the same connectivity as all pairs would.
    anchors = calls.groupBy("trip_id").agg(F.min("stop_id").alias("a"))
    edges = join_lookup(calls, anchors, ["trip_id"], "inner").selectExpr(
        "a", "stop_id AS b"
    )
    members = component_leaders(materialize(edges.distinct(), "links"))
    components = members.groupBy("leader").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return join_lookup(members, components, ["leader"], "inner").selectExpr(
        "node AS stop_id", "component_id", "component_size"
    )


def compute_stop_pagerank(stop_times: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each stop's PageRank over edges between consecutive stops, weighted by trip count."""
    # Reverse the order so every call is an edge source. A trip's last call gets a zero-weight loop.
    reversed_calls = get_scheduled_calls(stop_times).selectExpr(
        "trip_id", "-number AS number", "stop_id"
    )
    stop_pairs = with_previous(reversed_calls, trip_call_series()).selectExpr(
        "stop_id AS source", "coalesce(previous.stop_id, stop_id) AS target"
    )
    edges = stop_pairs.groupBy("source", "target").agg(
        expr("count_if(source != target)").alias("weight")
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "stop_id")
