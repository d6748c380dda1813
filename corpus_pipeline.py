"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages but the last preserve their input columns, regardless of
name. Every stage returns empty output for empty input, and none truncates or skips a text because
of its length.

The stages share executors, so those that run Python workers limit the session's Arrow batch size.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from stopwise.llm.batches import limit_arrow_batch_size
from stopwise.llm.columns import WORD
from stopwise.llm.decontamination import find_contamination
from stopwise.llm.line_templates import drop_template_lines
from stopwise.llm.near_duplicates import drop_near_duplicates
from stopwise.llm.packing import pack_pieces
from stopwise.llm.queries import TOXICITY_THRESHOLD, train_toxicity_model, read_table
from stopwise.llm.stages import run_stages
from stopwise.llm.tokens import tokenize_into_pieces
from stopwise.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    Long texts are scored in windows, so a toxic passage counts even at the end. Null text is
    scored as empty, and duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(_wrap_rows(docs), model)
        .where(col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents reduced to a stub.

    Each template is kept in the document with the lowest id, so heavily duplicated text is not
    lost entirely. A document that shares most of its text with one such document is dropped as a
    duplicate. Long lines found in only a few documents are left for the next stage, which uses
    them to detect near-duplicates. Long texts are parsed in full. Null and empty texts pass through
    unchanged. Duplicate rows count as one document and are either all kept or all dropped.
    """
    return _drop_repeated_lines(docs, long_tokens=math.inf)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster.

    Long lines still shared by the remaining documents are then kept only in the first of them.

    Long texts are compared on all their shingles. Null texts and texts without words are never
    treated as near-duplicates. Duplicate ids are reduced to one row, and null ids are dropped.
    """
    limit_arrow_batch_size(spark)
    return _drop_repeated_lines(drop_near_duplicates(docs), only_long=True)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop fully contaminated documents.

    Long texts are searched in full, and overlapping passages are merged before removal. Null and
    empty texts pass through unchanged, and duplicate rows are processed identically.
    """
    limit_arrow_batch_size(spark)
    contamination = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(
        contamination.where("n_hit = 0 OR n_hit < n_words"), "clean_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, checksum and packed position.

    Null text is treated as empty and yields one token. Long texts are split into as many pieces as
    needed. Pieces of equal length tie, so their positions are interchangeable. Duplicate rows are
    packed separately, and input columns other than ``doc_id`` and ``text`` are ignored.
    """
    limit_arrow_batch_size(spark)
    # Use small chunks because the executors still hold memory from earlier stages.
    pieces = tokenize_into_pieces(docs, chunk_bytes=512 << 10).withColumn(
        "ids_crc32", crc32("ids")
    )
    columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )
    return pack_pieces(pieces).select(*columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_copies),
    ("decontamination", cut_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    Pass the ``work_dir`` of an interrupted run to resume it and skip completed stages.
    """
    return run_stages(spark, STAGES, sf_dir, work_dir)


def _drop_repeated_lines(docs: DataFrame, **options: float) -> DataFrame:
    cleaned = drop_template_lines(_wrap_rows(docs), keep_first=True, **options)
    is_stub = col("mostly_copied") | ~col("text").rlike(WORD)
    return _unwrap_with_text(cleaned.where((col("n_dropped") == 0) | ~is_stub), "text")


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Copy all input columns into a ``row`` struct so that operators can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_with_text(wrapped: DataFrame, text_col: str) -> DataFrame:
    """Flatten ``row`` with the updated text, recomputing ``n_chars`` where the text changed."""
    row = col("row").withField("text", col(text_col))
    row_schema = wrapped.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", length(text_col).cast(row_schema["n_chars"].dataType)
        )
    is_unchanged = col(text_col).eqNullSafe(col("row.text"))
    return wrapped.withColumn(
        "row", when(is_unchanged, col("row")).otherwise(row)
    ).select("row.*")
