import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stopwise.llm import collocations, queries
from stopwise.llm.collocations import mine_collocations, top_collocations
from stopwise.llm.pair_tiles import DENSE_THRESHOLD, Entries, find_frequent_pairs
from tests.compare import assert_same_rows, run_sql
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, table, write_corpus


def generate_zipf_pairs(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple((np.random.default_rng(seed).zipf(1.15, (2, count)) - 1) % 2**38)


def test_pair_counts_are_exact_for_dense_and_sparse_tiles():
    pairs = generate_zipf_pairs(0, 60_000)
    tile_sizes = Counter(Entries.of(*pairs).tiles).values()
    assert min(tile_sizes) < DENSE_THRESHOLD <= max(tile_sizes)
    totals = Entries.of(*pairs).added_up()
    assert dict(zip(zip(*totals.pairs()), totals.counts)) == Counter(zip(*pairs))
    # The hottest tile is split into stripes to avoid skew across shuffle buckets.
    assert np.bincount(totals.lanes(512)).max() < len(totals.tiles) / 100


def test_aggregates_shuffle_bucket_across_arrow_batches(spark, settings):
    pair_batches = [generate_zipf_pairs(seed, 2000) for seed in range(6)]
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    single_row_df = spark.range(1, numPartitions=1)
    actual = find_frequent_pairs(
        single_row_df, lambda batches: list(batches) and pair_batches, 3, 12_000
    )
    counts = Counter(pair for pair_batch in pair_batches for pair in zip(*pair_batch))
    assert_same_rows(
        actual.select("key.*", "n"),
        [(*pair, n) for pair, n in counts.items() if n >= 3],
    )


def test_sample_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(queries.COLLOCATIONS_SQL, larger_sample_dir)
    assert_same_rows(queries.collocations(spark, larger_sample_dir), expected)
    assert len(expected) > 0


@pytest.mark.parametrize("head_size, absorbed_percent", [(1 << 20, 100), (3, 60)])
def test_edge_cases_match_reference_regardless_of_broadcast_size(
    spark, head_size, absorbed_percent
):
    rng = random.Random(0)
    fragments = [
        "New York City",
        "new york",
        "a a a",
        "É é",
        "b\tc",
        "😀",
        "y" * 99,
        *".,;:!?\n\x0b\r",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=30)) for _ in range(60)),
    ]
    rows = [(text, rng.choice(["en", "und", None, "", "a\nb"])) for text in texts]
    rows += [rows[-1], ("w " * 700_000 + "the very end. " * 5, "en")]
    docs = spark.createDataFrame(
        table("documents", [(None, *row) for row in rows])
    ).repartition(3)
    docs = docs.withColumns(
        dict.fromkeys(["n", "key", "rank", "tail", "phrase"], lit("theirs"))
    )
    actual = mine_collocations(
        docs, 5, absorbed_percent=absorbed_percent, head_size=head_size
    )
    assert_same_rows(actual, plain.find_collocations(rows, 5, absorbed_percent))


def test_scores_stay_exact_beyond_64_bits(spark):
    freq = 10**13 + 7
    prefix_freq = 3 * 10**13 + 1
    suffix_freq = 7 * 10**13 + 3
    n_tokens = 9 * 10**15 + 1
    counts = [([prefix_freq, freq], [freq, suffix_freq], n_tokens)]
    df = spark.createDataFrame(
        counts, "prefixes array<long>, suffixes array<long>, n long"
    )
    (min_split,) = df.select(collocations._min_split_score()).first()
    assert min_split.score == 1000 * freq * n_tokens // (prefix_freq * suffix_freq)


def test_breaks_ties_by_frequency_then_byte_order(spark):
    rows = [("😀 a", 1, 5), ("ｚ a", 1, 5), ("z z", 2, 5), ("a a", 9, 4), ("b b", 1, 6)]
    phrases = spark.createDataFrame(rows, "phrase string, a long, score long")
    top_phrases = top_collocations(phrases.withColumn("lang", lit("en")), 4).orderBy(
        "rank"
    )
    assert [row.phrase for row in top_phrases.collect()] == [
        "b b",
        "z z",
        "ｚ a",
        "😀 a",
    ]


def test_empty_table_returns_no_collocations(spark, tmp_path):
    assert queries.collocations(spark, write_corpus(tmp_path)).isEmpty()
