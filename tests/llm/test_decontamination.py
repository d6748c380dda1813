import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm import decontamination, queries
from stopwise.llm.decontamination import find_contamination
from stopwise.llm.fm_index import FMIndex, build_suffix_array
from tests.compare import assert_same_rows, get_physical_plan, records
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    table,
    read_texts,
)
from tests.made_up import read_table


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 70_000]), min_size=1, max_size=90), st.data()
)
def test_fm_index_matches_linear_scan(symbols, data):
    text = [*symbols * 2, 0]
    assert list(build_suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    phrase = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=5))
    index = FMIndex(np.array(text[:-1]), sample_every=5)
    (start,), (count,) = index.search(np.array([[*phrase, 0]]))
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


def test_sample_matches_reference_without_shuffle(spark, larger_sample_dir):
    ngram_index = plain.build_item_ngram_index(
        map(dict.values, read_table(larger_sample_dir, "benchmark"))
    )
    expected = []
    for doc_id, text in read_texts(larger_sample_dir).items():
        n_words, hit_positions, item_ids = plain.contamination(text, ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    actual = queries.decontamination(spark, larger_sample_dir)
    assert_same_rows(actual, expected)
    assert "Exchange" not in get_physical_plan(actual) and any(
        row[-1] for row in expected
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "block_bytes": 150}])
def test_spans_cover_exactly_matched_words_for_any_shard_and_block_size(spark, sizes):
    passage = generate_words(random.Random(0), 30, "abcé中")
    items = [
        (9, " ".join(passage)),
        (10, " ".join(passage[5:15])),
        (10, "Ha, ha!"),
        (None, "one"),
    ]
    items += [(3, None), (4, "?!"), (5, "split here"), (6, "école")]
    texts = [
        " ".join(passage[:9]),
        f"😀 {'_'.join(passage[3:16])} é, ha HA",
        "a split",
        "here b",
    ]
    texts += [" ".join([*passage[:10], "gap", *passage[20:]]), *EDGE_CASE_TEXTS]
    benchmark = spark.createDataFrame(table("benchmark", items * 2))
    ngram_index = plain.build_item_ngram_index(items)
    actual = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark, **sizes)
    )
    for doc_id, text in enumerate(texts):
        (n_words, hit_positions, item_ids), row = (
            plain.contamination(text, ngram_index),
            actual[doc_id],
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        original_words = plain.ALPHANUMERIC.findall(plain.lowercase_ascii(text))
        clean_words = plain.ALPHANUMERIC.findall(
            plain.lowercase_ascii(row["clean_text"])
        )
        assert clean_words == [
            word for i, word in enumerate(original_words) if i not in hit_positions
        ]
        assert hit_positions or row["clean_text"] == text
    assert actual[1]["clean_text"] == "😀  é, " and actual[1]["item_ids"] == ["10", "9"]
    word_spans = [(span["first_word"], span["n_words"]) for span in actual[1]["spans"]]
    assert word_spans == [(1, 13), (15, 2)]


def test_multi_block_benchmark_builds_each_index_once_without_shuffle(
    spark, monkeypatch
):
    rng = random.Random(1)
    build_count = spark.sparkContext.accumulator(0)
    items = [(item_id, " ".join(generate_words(rng, 12))) for item_id in range(8)]
    contaminated_text = " and ".join(text for _, text in items)
    docs = documents(
        spark,
        [*[contaminated_text] * 50, *(generate_words(rng, 30) for _ in range(50))],
    )
    benchmark = spark.createDataFrame(table("benchmark", items))

    def build_index_and_count(symbols):
        build_count.add(1)
        return FMIndex(symbols)

    monkeypatch.setattr(decontamination, "FMIndex", build_index_and_count)
    expected = collect_by_doc_id(find_contamination(docs, benchmark))
    n_shards = build_count.value
    multi_block_df = find_contamination(docs, benchmark, block_bytes=150)
    assert collect_by_doc_id(multi_block_df) == expected and len(
        expected[0]["item_ids"]
    ) == len(items)
    assert build_count.value == 2 * n_shards > 0
    assert get_physical_plan(multi_block_df).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")
    assert records(find_contamination(docs.limit(0), benchmark, block_bytes=300)) == []
