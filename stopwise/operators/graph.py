"""Connected components and PageRank as iterative joins over tables in shared storage."""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from stopwise.operators.joins import join_lookup
from stopwise.session import keeping_only_result, materialize, materialize_and_measure


@keeping_only_result
def component_leaders(edges: DataFrame, batches_at_once: int = 100) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to one ``leader`` per component.

    In each iteration, tasks find local connected components within a bounded number of Arrow
    batches. Each node is then contracted into the lowest-hash node it was found to be connected
    to, and the edges are relabelled. Contracting direct neighbours alone would remove a
    constant fraction of the nodes (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020), so even a long chain converges in O(log n) iterations.
    """
    batch_size = edges.sparkSession.conf.get(
        "spark.sql.execution.arrow.maxRecordsPerBatch"
    )
    edges_per_task = batches_at_once * max(int(batch_size), 1)
    levels, remaining = [], {"edges": edges.count()}
    while True:
        # Larger partitions let each iteration contract more nodes.
        coalesced = edges.coalesce(
            max(math.ceil(remaining["edges"] / edges_per_task), 1)
        )
        leaders = materialize(
            _assign_leaders(coalesced, len(levels), batches_at_once), "leaders"
        )
        levels.append(leaders)
        for endpoint in ("a", "b"):
            edges = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            edges = edges.withColumn(endpoint, col("leader")).drop("leader")
        contracted = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, remaining = materialize_and_measure(
            contracted.distinct(), "edges", edges=F.count("*")
        )
        if not remaining["edges"]:
            break

    components = levels.pop()
    for leaders in reversed(levels):
        leader_to_root = components.selectExpr("node AS leader", "leader AS onward")
        components = join_lookup(leaders, leader_to_root, ["leader"]).selectExpr(
            "node", "coalesce(onward, leader) AS leader"
        )
    return components


def _assign_leaders(edges: DataFrame, seed: int, batches_at_once: int) -> DataFrame:
    def find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for edges_pdf in map(pd.concat, batched(batches, batches_at_once)):
            endpoints, nodes = pd.factorize(
                np.concatenate([edges_pdf["a"], edges_pdf["b"]])
            )
            hashes = pd.util.hash_array(pd.util.hash_array(nodes) + seed).view(np.int64)
            hash_order = np.argsort(hashes)
            leader_idx = hash_order[
                min_connected_nodes(
                    np.argsort(hash_order)[endpoints].reshape(2, -1), len(nodes)
                )
            ]
            local_leaders = {
                "node": nodes[hash_order],
                "hash": hashes[leader_idx],
                "leader": nodes[leader_idx],
            }
            yield pd.DataFrame(local_leaders)

    node_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.mapInPandas(
        find_local_leaders, f"node {node_type}, hash long, leader {node_type}"
    )
    return candidates.groupBy("node").agg(
        expr("min((hash, leader)).leader").alias("leader")
    )


def min_connected_nodes(endpoints: np.ndarray, count: int) -> np.ndarray:
    """Return the lowest node index in the connected component of each of ``count`` nodes.

    ``endpoints`` is a 2 x n array of node indices, with one column per edge.
    """
    parents = np.arange(count)
    while ((roots := parents[endpoints])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents


@keeping_only_result
def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from directed edges ``(source, target, weight)``.

    Every node must be the source of at least one edge, which may have weight 0. Sink nodes (zero
    outgoing weight) distribute their score evenly across all nodes, so the scores sum to 1.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = join_lookup(
        edges.where("weight > 0"), out_weights, ["source"], "inner"
    ).selectExpr(
        "source AS node", "target", "weight / total AS share", "NULL AS is_sink"
    )
    # Zero-weight self-loops keep every node in the aggregate, avoiding an outer join.
    self_loops = out_weights.selectExpr("source", "source", "0.0D", "total = 0")
    links, counts = materialize_and_measure(
        transitions.union(self_loops),
        "links",
        nodes=F.count("is_sink"),
        sinks=count_if("is_sink"),
    )
    num_nodes = max(counts["nodes"], 1)
    scores = links.where("is_sink IS NOT NULL").select(
        "node", lit(1 / num_nodes).alias("score")
    )
    sink_mass = counts["sinks"] / num_nodes
    agg_exprs = [
        expr("sum(score * share) AS received"),
        expr("max(is_sink) AS is_sink"),
    ]
    # Cache the links partitioned and sorted by node to avoid reshuffling them in every iteration.
    num_partitions = max(
        len(links.inputFiles()), edges.sparkSession.sparkContext.defaultParallelism
    )
    links = (
        links.repartition(num_partitions, "node").sortWithinPartitions("node").persist()
    )
    try:
        for _ in range(iterations):
            # Use a sort-merge join: a broadcast would collect all scores to the driver each time.
            contributions, metrics = materialize_and_measure(
                links.join(scores.hint("merge"), "node", "left")
                .groupBy("target")
                .agg(*agg_exprs),
                "scores",
                sinks=expr("sum(if(is_sink, received, 0))"),
            )
            # Add the changing base score last so every iteration reuses the join's generated code.
            base_score = (1 - damping + damping * sink_mass) / num_nodes
            scores = contributions.selectExpr(
                "target node", f"{base_score}D + {damping}D * received AS score"
            )
            sink_mass = counts["sinks"] * base_score + damping * (
                metrics["sinks"] or 0.0
            )
    finally:
        links.unpersist()
    return scores
