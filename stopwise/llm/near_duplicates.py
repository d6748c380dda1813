"""Group near-duplicate documents using circulant MinHash LSH and exact Jaccard verification.

Only the connected components (groups) are needed, so texts that are already connected need no
comparison, and a bucket's pairs are never enumerated. Identical texts are collapsed into one node.
Three steps then connect all sufficiently similar texts that share a bucket:

1. Compare each node with the pivot (most central node) of each of its buckets. This takes linear
   time and connects nearly all duplicates, however many there are.
2. A bucket's remaining nodes may span several groups. Shingles unique to one group limit the
   similarity between groups, which prunes texts that share a passage but differ too much elsewhere.
3. Compare the remaining candidates exactly, in bounded-size tiles that return a spanning forest.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    substring,
    xxhash64,
)

from stopwise.llm.batches import annotate
from stopwise.llm.columns import text_sha256, unique_column_name, whole_text
from stopwise.llm.minhash import CirculantMinHash, build_shingle_sets
from stopwise.operators.graph import component_leaders, min_connected_nodes
from stopwise.operators.joins import join_lookup, bloom_prefilter
from stopwise.session import keeping_only_result, materialize, materialize_and_measure

_TEXTS_PER_BLOCK = 512
_COLUMNS_AT_ONCE = 4096

# Texts are compared within a pool, which is either a whole cluster of buckets or a single bucket.
_POOL = ["cluster", "by_bucket", "pool"]


@keeping_only_result
def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    minhash: CirculantMinHash = CirculantMinHash(),
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its
    distinct sequences of ``shingle_words`` words, or a single shingle if the text is shorter. Texts
    are linked if the Jaccard similarity of their full sets of 64-bit shingle hashes is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and the row with
    that id is kept.

    Null texts and texts without words are never linked. Duplicate rows are all returned. Rows with
    a null id can connect other rows but are never kept. Empty input returns no rows, and other
    columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    sketches = materialize(_compute_sketches(docs, shingle_words, minhash), "sketches")
    by_digest = sketches.where("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"))
    node_buckets = by_digest.agg(
        F.min("row").alias("node"), first("buckets").alias("buckets")
    )
    members = materialize(_find_shared_buckets(node_buckets), "members")

    candidates = materialize(
        nodes.join(members, "node", "semi").select("digest", "node"), "wanted"
    )
    sets = materialize(_build_node_shingles(docs, candidates, shingle_words), "sets")
    members = materialize(_with_pivots(members, sets), "members")
    groups = _find_components(_find_pivot_links(members, sets, min_similarity))
    unresolved, metrics = materialize_and_measure(
        _filter_multi_group_buckets(_with_group(members, groups)),
        "contested",
        members=count("*"),
    )
    node_groups = _with_group(nodes, groups)
    if metrics["members"]:
        candidate_sets = unresolved.select("node", "group").distinct()
        candidate_sets = materialize(candidate_sets.join(sets, "node"), "rivals")
        remaining = materialize(
            _filter_multi_group_buckets(
                _prune_by_overlap_bound(unresolved, candidate_sets, min_similarity)
            ),
            "hopeful",
        )
        merged_groups = _find_components(
            _links_in_tiles(
                remaining, candidate_sets.drop("group"), min_similarity, block_shingles
            )
        )
        node_groups = _with_group(
            node_groups.drop("node").withColumnRenamed("group", "node"), merged_groups
        )

    component_ids = node_groups.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    components = join_lookup(node_groups, component_ids, ["group"]).select(
        "digest", "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    is_kept = coalesce(col("doc_id") == component_id, lit(False))
    return join_lookup(sketches, components, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, with all their columns.

    If several rows share a kept id, return the one whose text sorts first.
    """
    kept_ids = (
        find_near_duplicates(docs, **options).where("kept").select("doc_id").distinct()
    )
    row_col = unique_column_name(docs, "row")
    deduplicated = docs.groupBy("doc_id").agg(
        min_by(struct("*"), whole_text()).alias(row_col)
    )
    return deduplicated.join(kept_ids, "doc_id", "semi").select(f"{row_col}.*")


def _digest() -> Column:
    return substring(text_sha256(), 1, 16).alias("digest")


def _compute_sketches(
    docs: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    """Compute each row's LSH buckets, text ``digest`` and row id (stable only once materialized)."""

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(chunk["text"], shingle_words)
        return {
            "n_shingles": list(map(len, sets)),
            "buckets": list(minhash.buckets(sets)),
        }

    sketches = annotate(docs, sketch_chunk, "n_shingles long, buckets array<long>")
    row_id = monotonically_increasing_id().alias("row")
    return sketches.select("doc_id", row_id, _digest(), "n_shingles", "buckets")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket size (``crowd``) for buckets with multiple nodes."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(count("node").alias("crowd")).where("crowd > 1")
    )
    return join_lookup(members, bucket_sizes, ["bucket"], "inner")


def _build_node_shingles(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the ``shingles`` and shingle count (``size``) of each candidate ``node``."""

    def shingle_chunk(chunk: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(chunk["text"], shingle_words)
        return {"size": list(map(len, sets)), "shingles": sets}

    texts = bloom_prefilter(docs.select(_digest(), "text"), candidates, "digest")
    texts = texts.dropDuplicates(["digest"]).join(candidates, "digest")
    return annotate(texts, shingle_chunk, "size long, shingles array<long>").drop(
        "digest", "text"
    )


def _meets_similarity_threshold(overlap, sizes, least: Fraction):
    """Check Jaccard similarity >= ``least``, given summed set ``sizes``. Takes columns or arrays."""
    return overlap * least.denominator >= (sizes - overlap) * least.numerator


def _with_pivots(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot`` to its members and drop the pivot's own row.

    The pivot is the node whose buckets have the largest total size. Among many edited copies, this
    is the least edited one, which is the most similar to the others.
    """
    centrality = F.sum("crowd").over(Window.partitionBy("node")).alias("company")
    pivots = (
        members.join(sets.drop("shingles"), "node")
        .select("*", centrality)
        .groupBy("bucket")
    )
    pivots = pivots.agg(expr("min((-company, size, node)).node AS pivot"))
    return (
        join_lookup(members, pivots, ["bucket"], "inner")
        .where("node != pivot")
        .drop("crowd")
    )


def _find_pivot_links(
    members: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    pairs = members.selectExpr("node AS a", "pivot AS b").distinct()
    # Use aliases instead of renaming columns so that both joins reuse one shuffle of the sets.
    pair_sets = pairs.join(sets.alias("own"), expr("a = own.node"))
    pair_sets = pair_sets.join(sets.alias("other"), expr("b = other.node"))
    overlap = size(array_intersect("own.shingles", "other.shingles")).cast("long")
    return pair_sets.where(
        _meets_similarity_threshold(overlap, expr("own.size + other.size"), least)
    ).select("a", "b")


def _find_components(links: DataFrame) -> DataFrame:
    return component_leaders(materialize(links, "links"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``group`` of each row's ``node``, defaulting to the node itself if it has no links."""
    joined = rows.join(groups, "node", "left")
    return joined.withColumn("group", coalesce("leader", "node")).drop("leader")


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple groups, adding each bucket's ``first_group``."""
    members = members.drop("first_group")
    group_bounds = [
        F.min("group").alias("first_group"),
        F.max("group").alias("last_group"),
    ]
    multi_group_buckets = (
        members.groupBy("bucket").agg(*group_bounds).where("first_group < last_group")
    )
    return join_lookup(
        members, multi_group_buckets.drop("last_group"), ["bucket"], "inner"
    )


def _prune_by_overlap_bound(
    contested: DataFrame, candidate_sets: DataFrame, least: Fraction
) -> DataFrame:
    """Keep bucket members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that the other node contains all of this node's shingles that occur in other
    groups, and has the bucket's minimum number of unshared shingles.
    """
    shingles = candidate_sets.select(
        "node", "group", "size", explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_shared")
    )
    shared_shingles = join_lookup(
        shingles, shingle_flags.where("is_shared"), ["shingle"], "semi"
    )
    shared_counts = contested.join(
        materialize(shared_shingles.groupBy("node", "size").count(), "shared"), "node"
    )
    min_unshared = shared_counts.groupBy("bucket").agg(
        expr("min(size - count) AS fewest")
    )
    could_link = _meets_similarity_threshold(
        col("count"), expr("size + count + fewest"), least
    )
    return (
        join_lookup(shared_counts, min_unshared, ["bucket"], "inner")
        .where(could_link)
        .drop("count", "fewest")
    )


def _build_comparison_pools(contested: DataFrame) -> DataFrame:
    """Return one row per node and candidate pool. Buckets with identical nodes share a pool."""
    group_links = contested.where("group != first_group").selectExpr(
        "group AS a", "first_group AS b"
    )
    clusters = _find_components(group_links.distinct()).selectExpr(
        "node AS group", "leader AS cluster"
    )
    membership_hashes = contested.groupBy("bucket").agg(
        bit_xor(xxhash64("node")).alias("roster")
    )
    members = join_lookup(contested, membership_hashes, ["bucket"], "inner").join(
        clusters, "group"
    )
    unpivot_expr = "stack(2, false, cluster, true, roster) AS (by_bucket, pool)"
    return members.selectExpr(
        "cluster", "node", "size", "group", unpivot_expr
    ).distinct()


def _assign_blocks(pools: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each node a ``block`` per pool, with the number of blocks to compare (``partners``).

    In a multi-block pool, the largest group (``core``) gets its own blocks. Core blocks are never
    compared with each other, so a huge group with a few outliers takes linear time.

    Each cluster uses the pooling strategy that shuffles less data. A single pool shuffles a text
    once for all its buckets. However, buckets can form arbitrarily long chains, as with overlapping
    excerpts of a long text, and using one pool per bucket keeps that case linear.
    """
    load = greatest(col("size") / block_shingles, lit(1 / _TEXTS_PER_BLOCK))
    group_loads = pools.groupBy(*_POOL, "group").agg(F.sum(load).alias("load"))
    layouts = group_loads.groupBy(*_POOL).agg(
        expr("if(sum(load) > 1, max((load, group)).group, NULL) AS core"),
        expr("if(sum(load) > 1, ceil(max(load)), 0) AS core_blocks"),
        expr("ceil(sum(load) - max(load)) AS rest_blocks"),
        expr("sum(load) AS load"),
    )
    layouts = materialize(layouts, "layouts")
    strategy_keys = ["cluster", "by_bucket"]
    shuffle_costs = layouts.groupBy(*strategy_keys).agg(
        expr("sum(load * rest_blocks) AS sent")
    )
    best_strategies = shuffle_costs.groupBy("cluster").agg(
        expr("min((sent, by_bucket)).by_bucket AS by_bucket")
    )
    return pools.join(
        layouts.join(materialize(best_strategies, "ways"), strategy_keys), _POOL
    ).selectExpr(
        *(*_POOL, "node", "group"),
        """if(group = core, rest_blocks + pmod(xxhash64(node), core_blocks),
              pmod(xxhash64(node), rest_blocks)) AS block""",
        "rest_blocks + if(group = core, 0, core_blocks) AS partners",
    )


def _links_in_tiles(
    contested: DataFrame, sets: DataFrame, least: Fraction, block_shingles: int
) -> DataFrame:
    """Return group links that connect everything an all-pairs comparison per bucket would connect.

    Each tile compares two blocks from :func:`_assign_blocks` and returns a spanning forest of the
    groups in them.
    """
    assignments = _assign_blocks(
        materialize(_build_comparison_pools(contested), "pools"), block_shingles
    )
    tiles = assignments.join(sets, "node").selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS other"
    )
    tiles = tiles.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
        )
        sizes = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
        overlaps = _compute_intersection_sizes(
            left["shingles"].combine_chunks(), right["shingles"].combine_chunks()
        )
        rows, columns = np.nonzero(_meets_similarity_threshold(overlaps, sizes, least))
        links = np.array(
            [left["group"].to_numpy()[rows], right["group"].to_numpy()[columns]]
        )
        groups = np.unique(tile["group"].to_numpy())
        roots = groups[min_connected_nodes(np.searchsorted(groups, links), len(groups))]
        return pa.table({"a": groups[groups != roots], "b": roots[groups != roots]})

    return tiles.groupBy(*_POOL, "low", "high").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by matrix multiplication."""
    common = pc.unique(left.flatten().filter(pc.is_in(left.flatten(), right.flatten())))
    sides = [
        (
            pc.list_parent_indices(sets).to_numpy(),
            pc.index_in(sets.flatten(), common),
            len(sets),
        )
        for sets in (left, right)
    ]
    sides = [
        (rows, columns.fill_null(-1).to_numpy(), num_sets)
        for rows, columns, num_sets in sides
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_AT_ONCE):
        width = min(_COLUMNS_AT_ONCE, len(common) - start)
        matrices = []
        for rows, columns, num_sets in sides:
            in_batch = (start <= columns) & (columns < start + width)
            matrices.append(np.zeros((num_sets, width), np.float32))
            matrices[-1][rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
