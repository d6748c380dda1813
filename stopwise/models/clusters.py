"""Cluster stops by their delay distribution."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    percentile,
    struct,
    var_pop,
)

from stopwise.analytics.observations import HAS_PLAUSIBLE_DELAY, get_observed_calls
from stopwise.session import materialize_and_measure

_FEATURE_COLUMNS = ("p10", "p50", "p90")
_RESTARTS = 5


def stop_delay_profiles(trip_updates: DataFrame, min_calls: int = 5) -> DataFrame:
    """Compute exact ``p10``, ``p50`` and ``p90`` delays for stops with at least ``min_calls``.

    Plausible delays have at most 7,201 distinct values, which bounds ``percentile`` state per stop.
    """
    return (
        get_observed_calls(trip_updates)
        .where(f"stop_id != '' AND {HAS_PLAUSIBLE_DELAY}")
        .groupBy("stop_id")
        .agg(
            count("*").alias("calls"),
            percentile("arrival_delay", [0.1, 0.5, 0.9]).alias("p"),
        )
        .where(col("calls") >= min_calls)
        .selectExpr("stop_id", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90")
    )


def cluster_stop_delays(
    trip_updates: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return :func:`stop_delay_profiles` with a k-means ``cluster_id`` for each stop.

    No cluster is empty if there are enough distinct profiles. If a fit doesn't halve the total sum
    of squares, k-means is restarted with other seeds and the best fit is kept.
    """
    profiles, stats = materialize_and_measure(
        stop_delay_profiles(trip_updates),
        "stop-profiles",
        stops=count("*"),
        spread=_within_cluster_sse(),
    )
    if not stats["stops"]:
        return profiles.withColumn("cluster_id", lit(0).cast("long"))
    features = profiles.select(
        array_to_vector(array(*_FEATURE_COLUMNS)).alias("features")
    )
    fits = []
    for attempt in range(_RESTARTS):
        centroids = (
            KMeans(k=num_clusters, seed=seed + attempt, tol=0.1)
            .fit(features)
            .clusterCenters()
        )
        fits.append(_fill_empty_clusters(profiles, centroids, num_clusters))
        if fits[-1][0] <= stats["spread"] / 2:
            break
    _, centroids = min(fits, key=lambda fit: fit[0])
    return profiles.withColumn(
        "cluster_id", _nearest_centroid(centroids)["cluster_id"].cast("long")
    )


def _fill_empty_clusters(
    profiles: DataFrame, centroids: list, num_clusters: int
) -> tuple[float, list]:
    """Reseed empty clusters and return the sum of squared errors (SSE) and the centroids.

    Each iteration moves the centroids to their cluster means and adds a new centroid at the stop
    that is farthest from its nearest one.
    """
    while True:
        nearest = _nearest_centroid(centroids)
        clusters = profiles.groupBy(nearest["cluster_id"]).agg(
            array(*map(avg, _FEATURE_COLUMNS)).alias("mean"),
            _within_cluster_sse().alias("spread"),
            F.max(struct(nearest["distance"], *_FEATURE_COLUMNS)).alias("farthest"),
        )
        clusters = sorted(clusters.collect())
        sse = sum(cluster.spread for cluster in clusters)
        if len(clusters) == num_clusters or not sse:
            return sse, centroids
        _, *farthest = max(cluster.farthest for cluster in clusters if cluster.spread)
        centroids = [*(cluster.mean for cluster in clusters), farthest]


def _nearest_centroid(centroids: list) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster_id``."""
    candidates = []
    for cluster_id, centroid in enumerate(np.array(centroids).tolist()):
        distance = sum(
            (col(column) - value) ** 2
            for column, value in zip(_FEATURE_COLUMNS, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("cluster_id"))
        )
    return array_min(array(*candidates))


def _within_cluster_sse() -> Column:
    """Return the sum of squared distances from a group's stops to their mean."""
    return count("*") * sum(map(var_pop, _FEATURE_COLUMNS))
