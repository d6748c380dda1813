import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from stopwise.llm import queries
from stopwise.llm.ball_tree import Ball, TopKSearch, SparseRows
from stopwise.llm.batches import sizes_to_offsets
from stopwise.llm.lexical_search import search_documents
from tests.compare import assert_same_rows, run_sql
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, table, write_corpus


def sparse(dense: np.ndarray) -> SparseRows:
    """Convert a dense matrix to sparse rows, always storing column 0 so that no row is empty."""
    mask = (dense > 0) | (np.arange(dense.shape[1]) == 0)
    return SparseRows(
        sizes_to_offsets(mask.sum(axis=1)), np.nonzero(mask)[1], dense[mask]
    )


def build_ball(vectors: np.ndarray) -> Ball:
    return Ball(np.arange(len(vectors))[:, None], sparse(vectors))


def assert_finds_top_k(
    vectors: np.ndarray, query_vectors: np.ndarray, k: int, leaf: int
) -> TopKSearch:
    search = TopKSearch(sparse(query_vectors), k)
    search.descend(build_ball(vectors), leaf)
    for products, scores, ids in zip(
        query_vectors @ vectors.T, search.scores, search.ids[..., 0]
    ):
        top_k = [
            row for row in np.argsort(-products, kind="stable")[:k] if products[row]
        ]
        assert list(zip(ids, scores))[: np.count_nonzero(scores)] == list(
            zip(top_k, products[top_k])
        )
    return search


@settings(max_examples=200, deadline=None, database=None)
@given(
    # 2**56 and 2**56 + 1 are equal as doubles, so distinguishing them requires conservative rounding.
    arrays(np.int64, (23, 4), elements=st.sampled_from([0, 0, 1, 2, 2**56, 2**56 + 1])),
    arrays(np.int64, (3, 4), elements=st.integers(0, 3)),
    st.integers(1, 5),
)
def test_upper_bounds_hold_and_top_k_handles_ties(vectors, query_vectors, k):
    bounds = build_ball(vectors).upper_bounds(sparse(query_vectors))
    assert all(
        int(bound) >= max_score
        for bound, max_score in zip(bounds, (query_vectors @ vectors.T).max(axis=1))
    )
    assert_finds_top_k(vectors, query_vectors, k, leaf=1)


def test_search_prunes_subtrees_of_unrelated_topics():
    rng = np.random.default_rng(0)

    def generate_topic_vectors(count: int) -> np.ndarray:
        topic_mask = np.arange(160) // 10 == rng.integers(0, 16, (count, 1))
        return rng.integers(0, 100, (count, 160)) * topic_mask

    vectors = generate_topic_vectors(4000) + rng.integers(0, 3, (4000, 160))
    query_vectors = generate_topic_vectors(30)
    assert (
        assert_finds_top_k(vectors, query_vectors, 10, leaf=16).compared < 4000 * 30 / 3
    )


def test_sample_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(queries.LEXICAL_SEARCH_SQL, larger_sample_dir)
    assert_same_rows(queries.lexical_search(spark, larger_sample_dir), expected)
    assert len(expected) > 0


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 60, "shard_bytes": 300}], ids=str
)
def test_edge_cases_and_ties_match_reference(spark, sizes):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdefG", k=rng.randint(1, 9))) for _ in range(200)]
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, *["one"] * 30, "a " * 400_000 + "finale"], -5
        )
    )
    docs += [
        (None, "one"),
        (None, "strasse"),
        (None, None),
        *[(2**63 - 1, "strasse")] * 2,
    ]
    items = [
        (1, "a b, B g"),
        (2, "ONE"),
        (3, "finale 中文 unheard"),
        (4, None),
        (5, "?!"),
    ]
    items += [(1, "a b, B g"), (1, "ha"), (None, "Strasse école")]
    conflicting_columns = dict.fromkeys(
        ["score", "rank", "size", "terms", "query"], lit("theirs")
    )
    input_dfs = (
        spark.createDataFrame(table(name, rows))
        .repartition(3)
        .withColumns(conflicting_columns)
        for name, rows in (("documents", docs), ("benchmark", items))
    )
    assert_same_rows(search_documents(*input_dfs, **sizes), plain.rankings(docs, items))


@pytest.mark.parametrize("name", ["documents", "benchmark"])
def test_returns_no_rows_when_either_table_is_empty(spark, tmp_path, name):
    assert queries.lexical_search(
        spark, write_corpus(tmp_path, **{name: [(1, "a")]})
    ).isEmpty()
