"""Test all operators and stages on null ids and texts, duplicates, column conflicts and empty tables."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, lit, when

import corpus_pipeline
from stopwise.llm import queries
from stopwise.llm.decontamination import find_contamination
from stopwise.llm.language import fit_languages, identify_languages
from stopwise.llm.line_templates import drop_template_lines
from stopwise.llm.near_duplicates import find_near_duplicates
from stopwise.llm.packing import pack_pieces
from stopwise.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from stopwise.llm.quality_classifier import fit_quality, score_quality
from stopwise.llm.quality_rules import apply_rules
from stopwise.llm.secret_scan import find_secrets
from stopwise.llm.tokens import tokenize_into_pieces
from stopwise.llm.toxicity import fit_toxicity, score_toxicity
from stopwise.session import scratch_path
from tests.compare import assert_same_rows, records
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_doc_id, write_corpus

ROWS = [
    (doc_id, text, "xx" if doc_id % 3 else None)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS)
]
ROWS += [
    ROWS[4],
    (4, "same id other text", "yy"),
    (None, "one", "yy"),
    (None, None, None),
]

CONFLICTING_COLUMNS = """row fields Score kept n_words spans item_ids clean_text findings blob_id digest node
    buckets label confirmed dropped text_hash lines line n_lines n_dropped length ids lang_pred
    n_tokens _blob_id_wanted a.b""".split()

OPERATORS = {
    "quality_rules": apply_rules,
    "near_duplicates": find_near_duplicates,
    "pseudo_likelihood": lambda docs: score_pseudo_likelihood(
        docs, fit_masked_model(docs)
    ),
    "packing": lambda docs: pack_pieces(tokenize_into_pieces(docs)).where("piece = 0"),
    "decontamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.where("doc_id < 5"), prior=0.3)
    ),
    "quality_classifier": lambda docs: score_quality(
        docs,
        fit_quality(docs, docs.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS label")),
    ),
    "line_templates": lambda docs: drop_template_lines(docs, min_documents=1),
    "secret_scan": lambda docs: find_secrets(
        docs, scratch_path(docs.sparkSession, "ledger")
    ),
    "language": lambda docs: identify_languages(docs, fit_languages(docs)),
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    labels = [
        (None, 1, 1),
        (4, None, None),
        *[(5, 1, 0)] * 2,
        (8, 0, 0),
        (10, 0, 1),
        (99, 0, 0),
    ]
    items = [(None, "ha ha"), (1, None), (1, "strasse")]
    data_dir = tmp_path_factory.mktemp("odd")
    return write_corpus(data_dir, documents=ROWS, labels=labels, benchmark=items)


@pytest.fixture
def odd_docs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    # Inject synthetic bytes that are not valid UTF-8.
    text = when(col("doc_id") == 6, expr("string(x'61ff20c3')")).otherwise(col("text"))
    return docs.withColumns(
        {"text": text, **dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_result_per_edge_case_row(odd_docs, name):
    result = OPERATORS[name](odd_docs)
    rows = records(result.drop("text", "clean_text"))
    assert_same_rows([[row["doc_id"]] for row in rows], [row[:1] for row in ROWS])
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert all(0 <= row.get("score", 0) <= 1 for row in rows)
    assert all(row.get("a.b", "theirs") == "theirs" for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_accepts_empty_table(spark, tmp_path, name):
    docs = spark.read.parquet(f"{write_corpus(tmp_path)}/documents.parquet")
    assert records(OPERATORS[name](docs)) == []


def test_long_text_is_not_truncated(spark, tmp_path):
    # The credentials are synthetic test data.
    text = "".join(
        f"the token=madeup{line:06} of line {line}\n" for line in range(100_000)
    )
    rows = [(1, f"{text}at last", "xx"), (2, text, "xx")]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, "At last!"), (2, "of line")]
    )
    expected = {
        queries.quality_rules: {"n_words": 500_002, "n_repeat_words": 0},
        queries.near_duplicates: {"n_shingles": 499_998, "component_id": 1},
        queries.decontamination: {"n_hit": 200_002, "n_items": 2},
        queries.line_dedup: {"n_lines": 100_001, "n_dropped": 0},
        queries.secret_scan: {"n_assign": 100_000},
        queries.language_id: {"lang_pred": "xx"},
        queries.pseudo_likelihood: {"n_tokens": 500_002},
    }
    for job, values in expected.items():
        assert values.items() <= collect_by_doc_id(job(spark, data_dir))[1].items()


@pytest.mark.parametrize(
    "job", [queries.packing, queries.secret_scan, queries.pseudo_likelihood]
)
def test_task_retries_are_idempotent(spark, sample_dir, monkeypatch, job):
    dataframe_class = type(spark.range(1))
    expected = records(job(spark, sample_dir))
    map_in_arrow = dataframe_class.mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("worker lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_and_fail_once)
    assert_same_rows(job(spark, sample_dir), expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_null_texts_and_extra_columns(
    spark, odd_dir, odd_docs, name, stage
):
    result = stage(spark, odd_docs, odd_dir)
    rows = records(result.drop("text"))
    assert {0, 1, 2} <= {row["doc_id"] for row in rows}
    assert sum(row["doc_id"] == 4 for row in rows) == (1 if name == "near_dedup" else 3)
    if name != "packing":
        assert result.dtypes == odd_docs.dtypes
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "theirs"
        }


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
