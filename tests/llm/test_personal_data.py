"""Tests for PII detection and redaction. All addresses, numbers and dates are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, inline, lit

from stopwise.llm import queries
from stopwise.llm.personal_data import (
    find_best_threshold,
    fit_platt_scaling,
    find_personal_data,
    fit_span_model,
)
from stopwise.llm.span_candidates import BASE_KINDS, find_candidate_spans, with_features
from stopwise.llm.span_examples import generate_annotated_examples
from tests.compare import assert_same_rows, get_physical_plan, records
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    table,
    read_texts,
    write_corpus,
)

REDACTIONS = {
    "Write to ann.lee@example.org today.": "Write to <EMAIL> today.",
    "😀 ann [at] example [dot] org\ufeff or zoé@example.fr": "😀 <EMAIL>\ufeff or <EMAIL>",
    "Ring (212) 555-0147, or +44 20 7946 0958.": "Ring <PHONE>, or <PHONE>.",
    "My mobile is 2125550147": "My mobile is <PHONE>",
    "Visa 4111 1111 1111 1112 was mistyped": "Visa <CARD> was mistyped",
    "from 192.0.2.7 and 2001:db8::8a2e:7": "from <IP> and <IP>",
    "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to <IBAN> soon",
    "SSN 078-05-1120, born 1984-03-12": "SSN <NATIONAL_ID>, born <BIRTH_DATE>",
    "root@192.0.2.7 is both": "<EMAIL> is both",
}

NON_PII_TEXTS = [
    "Your order 2125550147 left on 2019-11-04 at 14:35:42.",
    "Tracking no. 9400110200881234 is on its way.",
    "See ISBN 978-3-161-48410-0 for the years 1914-2018, or look at example.com",
    "Version 10.2.4471 costs 1.250.000 and pi is 3.14159265358979.",
]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_span_model(
        generate_annotated_examples(queries.read_table(spark, sample_dir))
    )


def places(spans: list[dict]) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_redacts_pii_and_preserves_similar_non_pii(spark, model):
    result = find_personal_data(documents(spark, [*REDACTIONS, *NON_PII_TEXTS]), model)
    unchanged = {text: text for text in NON_PII_TEXTS}
    assert dict(result.select("text", "redacted").collect()) == REDACTIONS | unchanged


def test_base_spans_match_reference_on_edge_cases(spark, model):
    rng = random.Random(0)
    fragments = [
        *"0259 .-+()@aé😀_%\n",
        "4111",
        "1111",
        "255.",
        "256.",
        "1.1.1.1",
        "a@b.c",
        "0" * 25,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+1 234 5678",
        "+1 234 56789 ()",
    ]
    rows = collect_by_doc_id(find_personal_data(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        base_spans = places([span for span in rows[doc_id]["spans"] if span["base"]])
        assert base_spans == plain.find_base_personal_data(text), text
    assert {
        kind for text in texts for kind, *_ in plain.find_base_personal_data(text)
    } == {*BASE_KINDS}


def test_span_precision_and_recall_on_held_out_examples(
    spark, model, larger_sample_dir
):
    held_out_docs = queries.read_table(spark, larger_sample_dir).where("doc_id >= 500")
    examples = generate_annotated_examples(held_out_docs, 2000).withColumn(
        "truth", col("spans")
    )
    rows = records(find_personal_data(examples, model))
    true_positives = sum(
        len({*places(row["spans"])} & {*places(row["truth"])}) for row in rows
    )
    assert true_positives > 0.97 * sum(len(row["truth"]) for row in rows)
    # Base spans are kept even in hard negatives, so measure precision on model-predicted spans only.
    predictions = [
        (span, row["truth"])
        for row in rows
        for span in row["spans"]
        if not span["base"]
    ]
    assert sum(
        places([span])[0] in places(truth) for span, truth in predictions
    ) > 0.97 * len(predictions)


def test_trees_compiled_to_sql_match_numpy(spark, model):
    text = col("text")
    candidates = inline(with_features(find_candidate_spans(text), text))
    candidates_df = (
        documents(spark, [*REDACTIONS, *NON_PII_TEXTS])
        .select(candidates)
        .where("NOT base")
    )
    features, probabilities = zip(
        *candidates_df.selectExpr("features", model.as_sql("features")).collect()
    )
    assert np.allclose(
        probabilities, model.probabilities(np.array(features)), rtol=0, atol=1e-12
    )


def test_platt_scaling_corrects_overconfidence_and_threshold_reflects_recall_weight():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 50_000)
    labels = rng.random(len(log_odds)) < 1 / (1 + np.exp(-log_odds))
    assert fit_platt_scaling(4 * log_odds + 2, labels) == pytest.approx(
        (0.25, -0.5), abs=0.03
    )
    probabilities, labels = np.array([0.9, 0.7, 0.5, 0.5, 0.1]), np.array(
        [1, 0, 1, 0, 0], bool
    )
    assert [
        find_best_threshold(probabilities, labels, weight) for weight in (0.5, 2)
    ] == pytest.approx([0.8, 0.3])


def test_scans_edge_case_rows_and_long_text_without_truncation(spark, model):
    long_text = (
        "é a@b.cd " * 20_000
        + "7" * 100_000
        + " x@"
        + "y." * 50_000
        + "z, tel 212-555-0147"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a@b.cd"),
        (None, "a@b.cd"),
        (99, long_text),
    ]
    conflicting_columns = dict.fromkeys(
        ["row", "spans", "Redacted", "candidates", "a.b"], lit("theirs")
    )
    docs = spark.createDataFrame(table("documents", rows)).withColumns(
        conflicting_columns
    )
    result = find_personal_data(docs, model)
    redacted = [
        *EDGE_CASE_TEXTS,
        *["<EMAIL>"] * 2,
        f"{'é <EMAIL> ' * 20_000}{'7' * 100_000} <EMAIL>",
    ]
    redacted[-1] += ", tel <PHONE>"
    assert_same_rows(
        result.select("doc_id", "text", "redacted", "row", "`a.b`"),
        [(*row, text, "theirs", "theirs") for row, text in zip(rows, redacted)],
    )


def test_sample_digests_match_reference_without_python_udfs_or_shuffle(
    spark, larger_sample_dir
):
    result = queries.personal_data(spark, larger_sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    rows = collect_by_doc_id(result)
    for doc_id, text in read_texts(larger_sample_dir).items():
        base_spans = plain.find_base_personal_data(text)
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert (
            rows[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            rows[doc_id][f"n_{kind}"] == sum(span[0] == kind for span in base_spans)
            for kind in BASE_KINDS
        )
        assert set(serialized_spans) <= set(rows[doc_id]["spans"].split(","))
        assert (
            re.search("[0-9]{12}|[@+]|[0-9][.][0-9]+[.][0-9]", text)
            or not rows[doc_id]["spans"]
        )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.personal_data(spark, write_corpus(tmp_path)).isEmpty()
