"""Predefined jobs that apply each operator to the ``documents`` table of a data directory.

Some also read ``labels`` (``doc_id``, ``quality``, ``toxic``) or ``benchmark`` (``item_id``,
``text``). Jobs that train on labels exclude one fold of the documents and flag it as ``held_out``
for model evaluation. Rows with a null id are neither used for training nor held out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from stopwise.llm.collocations import mine_collocations, top_collocations
from stopwise.llm.decontamination import find_contamination
from stopwise.llm.language import fit_languages, identify_languages
from stopwise.llm.lexical_search import search_documents
from stopwise.llm.line_templates import drop_template_lines
from stopwise.llm.near_duplicates import find_near_duplicates
from stopwise.llm.packing import pack_pieces
from stopwise.llm.personal_data import find_personal_data, fit_span_model
from stopwise.llm.pseudo_likelihood import score_own_corpus
from stopwise.llm.quality_classifier import fit_quality, score_quality
from stopwise.llm.quality_rules import apply_rules
from stopwise.llm.secret_scan import BASE_RULES, find_secrets
from stopwise.llm.span_candidates import BASE_KINDS
from stopwise.llm.span_examples import generate_annotated_examples
from stopwise.llm.tokens import tokenize_into_pieces
from stopwise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from stopwise.session import scratch_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, symbols and repetitions per document, and apply the quality thresholds."""
    return apply_rules(read_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_stop_words", "n_lines"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each near-duplicate cluster with its minimum id, which is the document to keep."""
    return find_near_duplicates(read_table(spark, data_dir))


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and score each document's pseudo-likelihood."""
    return score_own_corpus(read_table(spark, data_dir))


def packing(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack tokenized document pieces into sequences, replacing token ids with a checksum."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir), tokenizer)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir), benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, training on confirmed positives with a 20% holdout."""
    docs = read_table(spark, data_dir)
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on the training split. Negative labels are only used to estimate the prior."""
    train_labels = (
        labels.where(~_is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    prior = train_labels.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    return fit_toxicity(
        docs.where(~_is_held_out()), train_labels.where("int(toxic) = 1"), prior
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on labelled documents with a 20% holdout."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    train_labels = labels.where(~_is_held_out()).selectExpr(
        "doc_id", "quality AS label"
    )
    forest = fit_quality(docs, train_labels)
    return _select_predictions(score_quality(docs, forest), QUALITY_THRESHOLD)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across documents from each document's text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return drop_template_lines(docs).drop("mostly_copied")


def secret_scan(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base-rule findings.

    Runs that share a ``ledger`` directory are incremental, covering only new texts and changed rules.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned = find_secrets(
        read_table(spark, data_dir), ledger or scratch_path(spark, "ledger")
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("findings")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on declared languages with a 25% holdout."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", _flag(held_out, "held_out"), "lang_pred", "score"
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    return search_documents(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's top 2,000 collocations of 2 to 5 words with at least 100 occurrences."""
    top_phrases = top_collocations(mine_collocations(read_table(spark, data_dir)))
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    scanned = find_personal_data(
        docs, fit_span_model(generate_annotated_examples(docs))
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return scanned.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _is_held_out() -> Column:
    return _in_fold(0, of=5)


def _flag(condition: Column, name: str) -> Column:
    return condition.eqNullSafe(True).alias(name)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _flag(_is_held_out(), "held_out"), "score", predicted
    )


_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

LEXICAL_SEARCH_SQL = f"""
WITH terms AS (SELECT doc_id, {_TERMS_SQL} AS term FROM documents),
sizes AS (SELECT doc_id, count(*) AS size FROM terms GROUP BY doc_id),
stretches AS (
    SELECT doc_id, count(*) OVER () AS documents,
        75 + 25 * size * documents // sum(size) OVER () AS stretch
    FROM sizes),
counts AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS holders
    FROM terms GROUP BY doc_id, term),
scores AS (
    SELECT item_id, doc_id,
        sum(floor(1000 * ln((2 * documents + 2) / (2 * holders + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 12 * stretch)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN counts USING (term) JOIN stretches USING (doc_id) GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
rests AS (
    SELECT lang, words[place : place + 4] AS words
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces)),
counts AS (
    SELECT lang, words[:size] AS gram, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS size FROM rests)
    GROUP BY ALL HAVING f >= 100),
cuts AS (
    SELECT whole.lang, array_to_string(whole.gram, ' ') AS phrase, whole.f AS a, head.f AS l,
        rest.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS k FROM counts) whole
    JOIN (SELECT lang, count(*) AS n FROM rests GROUP BY lang) USING (lang)
    JOIN counts head ON head.lang = whole.lang AND head.gram = whole.gram[:k]
    JOIN counts rest ON rest.lang = whole.lang AND rest.gram = whole.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts shorter
WHERE NOT EXISTS (
    FROM cuts longer
    WHERE longer.lang = shorter.lang AND longer.a >= shorter.a AND longer.phrase <> shorter.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || shorter.phrase || ' '))
QUALIFY rank <= 2000
"""
