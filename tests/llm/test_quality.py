import random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from stopwise.llm import queries
from stopwise.llm.boosting import BoostingConfig, sigmoid
from stopwise.llm.quality_classifier import (
    fit_quality,
    score_quality,
    compute_text_statistics,
)
from stopwise.llm.quality_rules import STOP_WORDS, Rule, apply_rules
from stopwise.llm.samples import sample_doc_ids
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    read_texts,
)
from tests.made_up import read_table


def test_counts_match_reference(spark, sample_dir):
    rng = random.Random(0)
    repetitive = [
        "".join(rng.choices(["a ", "a ", "b ", "b\n", "#\t"], k=n)) for n in range(80)
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive, *read_texts(sample_dir).values()]
    rule_results = collect_by_doc_id(apply_rules(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert plain.quality_counts(text).items() <= rule_results[doc_id].items()
        assert rule_results[doc_id]["kept"] == plain.passes_quality_rules(
            text, STOP_WORDS
        )


def test_scores_match_reference_without_truncating_long_texts(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    forest = fit_quality(queries.read_table(spark, sample_dir), labels)
    samples = list(read_texts(sample_dir).values())
    texts = [
        *EDGE_CASE_TEXTS,
        *samples,
        "\n".join(samples),
        "\n".join(samples) + " ###!!" * 200_000,
    ]
    scored = collect_by_doc_id(score_quality(documents(spark, texts), forest))
    for doc_id, text in enumerate(texts):
        expected = plain.quality_score(text, forest, STOP_WORDS)
        assert scored[doc_id]["score"] == pytest.approx(expected)


def test_rule_thresholds_are_inclusive(spark):
    words = generate_words(random.Random(0), 50)
    cases = [
        (words[:10], True),
        (words[:9], False),
        (words[:45] + words[:5], True),
        (words[:44] + words[:5], False),
        ([*words[:9], "#"], True),
        ([*words[:9], "##"], False),
    ]
    rule_results = collect_by_doc_id(
        apply_rules(documents(spark, [text for text, _ in cases]))
    )
    assert [rule_results[doc_id]["kept"] for doc_id in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert rule_results[5]["failed_rules"] == ["symbol_ratio"]


def test_accepts_custom_rules(spark):
    docs = documents(
        spark, [generate_words(random.Random(0), count) for count in (20, 21, 5)]
    )
    strict = apply_rules(docs, [Rule("n_words", most=20)])
    lenient = apply_rules(docs, [])
    assert set(collect_by_doc_id(strict.where("kept"))) == {0} and set(
        collect_by_doc_id(lenient.where("kept"))
    ) == {0, 1}


def test_rules_run_in_scan_stage_and_reject_low_quality_documents(
    spark, larger_sample_dir
):
    result = queries.quality_rules(spark, larger_sample_dir)
    assert not any(
        node in get_physical_plan(result) for node in ("Exchange", "Python", "Generate")
    )
    rule_results = collect_by_doc_id(result)
    for label in read_table(larger_sample_dir, "labels"):
        row = rule_results[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])


def test_text_statistics_for_known_example_and_empty_text():
    stats = compute_text_statistics(
        pa.array(["", "The the cat!\nThe the cat!\n#1", "#1"])
    )
    expected = [7, 22 / 7, 4 / 7, 3 / 7, 4 / 7, 5 / 7, 2 / 7, 7 / 3, 2 / 3]
    expected += [2 / 28, 1 / 28, 1 / 28, 0, 0, 2 / 28]
    assert [values[1] for values in stats.values()] == pytest.approx(expected)
    assert not any(values[0] for values in stats.values())


def test_trees_learn_feature_interaction_and_predictions_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = ((features[:, 0] > 0.5) != (features[:, 1] > -0.5)).astype(int)
    forest = BoostingConfig(trees=40).fit(features[:2000], labels[:2000])
    assert fmean((forest.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + goes_right)

    margins = [
        forest.bias + sum(traverse_tree(row, tree) for tree in range(40))
        for row in features[:50]
    ]
    assert forest.predict(features[:50]) == pytest.approx(sigmoid(np.array(margins)))


def test_classifier_accuracy_on_held_out_documents(spark, larger_sample_dir):
    scored = collect_by_doc_id(queries.quality_classifier(spark, larger_sample_dir))
    labels = [
        row | scored[row["doc_id"]] for row in read_table(larger_sample_dir, "labels")
    ]
    assert (
        fmean(row["predicted"] == row["quality"] for row in labels if row["held_out"])
        > 0.95
    )


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    ids = spark.range(5000).toDF("doc_id")
    assert sample_doc_ids(ids, 70).count() == 70
    assert_same_rows(sample_doc_ids(ids, 70), sample_doc_ids(ids.repartition(5), 70))
