import random
from fractions import Fraction

import numpy as np
import pytest

from stopwise.llm import near_duplicates, queries
from stopwise.llm.minhash import CirculantMinHash
from stopwise.llm.near_duplicates import find_near_duplicates
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    read_texts,
)


def assert_matches_brute_force(result, texts: dict) -> None:
    expected = [
        (doc_id, *row, doc_id == row[1])
        for doc_id, row in plain.find_connected_components(texts).items()
    ]
    assert_same_rows(result, expected)


def collect_texts(docs) -> dict:
    return {doc_id: row["text"] for doc_id, row in collect_by_doc_id(docs).items()}


def test_sample_components_match_brute_force(spark, larger_sample_dir):
    result = queries.near_duplicates(spark, larger_sample_dir)
    assert_matches_brute_force(result, read_texts(larger_sample_dir))


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    rng = random.Random(0)
    at_threshold = generate_words(rng, 104)
    below_threshold = generate_words(rng, 104)
    chain = generate_words(rng, 300)
    texts = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
        *(chain[n : n + 100] for n in range(0, 200, 10)),
    ]
    docs = documents(
        spark, [*texts, "a b", "A\tb ", "a b c", "É", "é", *EDGE_CASE_TEXTS * 2]
    )
    result = find_near_duplicates(docs)
    assert_matches_brute_force(result, collect_texts(docs))
    assert [
        collect_by_doc_id(result)[doc_id]["component_id"] for doc_id in (1, 3, 23)
    ] == [0, 3, 4]


def test_single_lsh_bucket_matches_brute_force(spark):
    class SingleBucketMinHash(CirculantMinHash):
        def buckets(self, shingle_sets):
            return np.zeros((len(shingle_sets), 1), np.int64)

    rng = random.Random(1)
    passage = generate_words(rng, 60)
    texts = [generate_words(rng, 30)]
    texts += [passage + generate_words(rng, rng.randint(1, 40)) for _ in range(60)]
    for original in (generate_words(rng, 90) for _ in range(3)):
        for _ in range(40):
            texts.append(
                [rng.choice("xy") if rng.random() < 0.02 else w for w in original]
            )
    docs = documents(spark, texts)
    result = find_near_duplicates(
        docs, minhash=SingleBucketMinHash(), block_shingles=2000
    )
    assert_matches_brute_force(result, collect_texts(docs))


def test_most_edited_copies_and_filled_templates_skip_tiled_comparison(
    spark, monkeypatch
):
    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            str(rng.random()) if index in positions else word
            for index, word in enumerate(words)
        ]

    def spy_on_links_in_tiles(candidates, *args):
        tiled_node_counts.append(candidates.select("node").distinct().count())
        return links_in_tiles(candidates, *args)

    rng = random.Random(2)
    tiled_node_counts = []
    links_in_tiles = near_duplicates._links_in_tiles
    original, template, passage = (generate_words(rng, 100) for _ in range(3))
    texts = [replace_random_words(original, rng.randint(1, 4)) for _ in range(200)] + [
        original
    ]
    texts += [template + replace_random_words(template[:20], 20) for _ in range(200)]
    texts += [
        passage + replace_random_words(template[:count], count)
        for count in list(range(1, 51)) * 4
    ]
    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_on_links_in_tiles)
    docs = documents(spark, texts)
    assert_matches_brute_force(find_near_duplicates(docs), collect_texts(docs))
    assert sum(tiled_node_counts) < 250


def test_chained_buckets_take_linear_work_and_preserve_all_edges(spark):
    nodes = spark.range(600).selectExpr("id AS node", "id AS group", "10L AS size")
    bucket_expr = "explode(array(node div 4 * 2, (node + 2) div 4 * 2 - 1)) AS bucket"
    candidates = near_duplicates._filter_multi_group_buckets(
        nodes.selectExpr("*", bucket_expr)
    )
    blocks = near_duplicates._assign_blocks(
        near_duplicates._build_comparison_pools(candidates), block_shingles=100
    )
    assert blocks.selectExpr("sum(partners)").first()[0] == 2 * 600

    paired_shingles_expr = (
        "transform(sequence(0, 9), n -> (node + 1) div 2 * 10 + n) AS shingles"
    )
    shingle_sets = nodes.selectExpr("node", "size", paired_shingles_expr)
    edges = near_duplicates._links_in_tiles(
        candidates, shingle_sets, Fraction(3, 4), block_shingles=100
    )
    assert_same_rows(edges.distinct(), [(node, node - 1) for node in range(2, 600, 2)])


def test_signatures_use_circular_shifts_and_estimate_jaccard_similarity():
    minhash = CirculantMinHash(bands=128)
    shingles = np.random.default_rng(0).integers(-(2**63), 2**63, 4000)
    left, right = minhash.signatures([shingles[:3500], shingles[500:]])
    initial_permutation, hash_values = minhash.permutations
    tags, positions = np.divmod(shingles[:3500] % 2**32, len(hash_values))
    for shift in (0, 1, 511):
        expected_min = min(
            zip(np.roll(hash_values, -shift)[initial_permutation[positions]], tags)
        )
        assert divmod(left[shift], 2**32 // len(hash_values)) == expected_min
    assert (left == right).mean() == pytest.approx(0.75, abs=0.06)


def test_pairs_at_similarity_threshold_share_a_bucket():
    shingle_sets = np.random.default_rng(0).integers(-(2**63), 2**63, (3000, 40))
    minhash = CirculantMinHash()
    assert (
        (
            minhash.buckets(list(shingle_sets))
            == minhash.buckets(list(shingle_sets[:, :30]))
        )
        .any(axis=1)
        .all()
    )


def test_large_disjoint_shingle_sets_share_no_bucket():
    shingle_sets = np.random.default_rng(0).integers(-(2**63), 2**63, (12, 400_000))
    buckets = CirculantMinHash().buckets(list(shingle_sets))
    assert len(np.unique(buckets)) == buckets.size
