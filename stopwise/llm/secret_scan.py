"""Find secrets in all document versions, scanning each distinct text once per rule.

A version's content is a blob, identified by its SHA-256. The ledger is an append-only Parquet table
that records which rule versions have scanned a blob and where they matched. It stores only offsets,
never the secrets. Its rows are immutable, so it stays consistent after partial failures and
concurrent runs.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    collect_list,
    collect_set,
    count,
    element_at,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.llm.batches import iter_chunks
from stopwise.llm.columns import let, text_sha256, whole_text
from stopwise.operators.joins import join_lookup, bloom_prefilter
from stopwise.session import materialize_and_measure, temporary_tables
from stopwise.storage.files import Folder

_LEDGER_SCHEMA = """blob_id binary, rule_versions array<string>,
    matches array<struct<rule_version string, start long, end long>>"""
_FINDINGS_TYPE = "array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class Rule:
    """A rule that finds leftmost non-overlapping matches of a Python ``pattern`` in ASCII mode.

    A match is dropped if its capture ``group`` is shorter than ``min_length`` or has fewer than
    ``min_entropy`` bits of entropy per character. The reported span always covers the full match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each match, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            secret = match[self.group] or ""
            if len(secret) >= self.min_length and _entropy(secret) >= self.min_entropy:
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s]*(-----END [A-Z ]+-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    Rule("url_login", r"://[^\s:/@]+:([^\s/@]+)@", group=1, min_length=4),
    Rule("bearer", r"Bearer +([\w.~+/-]+=*)", group=1, min_length=20, min_entropy=3.0),
    Rule(
        "service_token",
        r"(?:gh[oprsu]_|xox[abprs]-|sk_live_)([\w-]{20,})",
        1,
        min_entropy=3.0,
    ),
)


def find_secrets(
    docs: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Update the ledger and add ``blob_id`` and ``findings`` to every row.

    ``docs`` only requires ``text``. Other columns, such as a path or revision, are preserved unless
    they share a name with an output column. Each finding has its rule's ``kind`` and a ``start``
    and exclusive ``end`` in code points. Findings are sorted by start, then by rule order.

    Texts are scanned in full. Null text is treated as the empty blob, and text without secrets gets
    an empty array. Duplicate rows all get their blob's findings, and empty input returns no rows.
    """
    update_ledger(docs, ledger_path, rules)
    current_versions, kinds = (
        _rule_attribute_array(rules, name) for name in ("version", "kind")
    )

    def to_sort_key(match: Column) -> Column:
        rule_pos = array_position(current_versions, match["rule_version"]).cast("int")
        return struct(
            match.start.alias("start"), rule_pos.alias("rule"), match.end.alias("end")
        )

    def to_finding(match: Column) -> Column:
        return struct(element_at(kinds, match["rule"]), match["start"], match["end"])

    def deduplicate(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda match, i: ~match.eqNullSafe(get(ordered, i - 1))
        )

    matches = transform(flatten(collect_list("matches")), to_sort_key)
    matches = let(
        sort_array(F.filter(matches, lambda match: match["rule"] > 0)), deduplicate
    )
    findings = transform(matches, to_finding).cast(_FINDINGS_TYPE).alias("findings")
    matched_entries = read_ledger(docs.sparkSession, ledger_path).where(
        size("matches") > 0
    )
    findings_by_blob = matched_entries.groupBy("blob_id").agg(findings)
    hashed_docs = docs.drop("blob_id", "findings").withColumn("blob_id", text_sha256())
    joined = join_lookup(hashed_docs, findings_by_blob, ["blob_id"])
    return joined.withColumn(
        "findings", coalesce("findings", array().cast(_FINDINGS_TYPE))
    )


def update_ledger(
    docs: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> None:
    """Scan the (blob, rule version) pairs missing from the ledger and append the results."""
    rules_by_version = {rule.version: rule for rule in rules}
    arrow_schema = to_arrow_schema(StructType.fromDDL(_LEDGER_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            blobs = chunk.to_pylist()
            for blob in blobs:
                blob["matches"] = [
                    (version, *span)
                    for version in blob["rule_versions"]
                    for span in rules_by_version[version].spans(blob["text"])
                ]
            yield pa.RecordBatch.from_pylist(blobs, arrow_schema)

    with temporary_tables(docs.sparkSession):
        pending = find_pending_blobs(docs, ledger_path, rules)
        if pending is not None:
            pending.mapInArrow(scan_batches, _LEDGER_SCHEMA).write.mode(
                "append"
            ).parquet(ledger_path)


def find_pending_blobs(
    docs: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> DataFrame | None:
    """Return one row per blob that needs scanning, with its ``text`` and pending ``rule_versions``.

    Only digests are compared with the ledger, and the pending texts are then filtered on read. If
    the ledger is up to date, returns None without shuffling any text. Each task deduplicates blobs
    before the shuffle, so a heavily duplicated text doesn't become a hot key.
    """
    hashed_docs = docs.select(text_sha256().alias("blob_id"), whole_text())
    entries = read_ledger(docs.sparkSession, ledger_path)
    current_versions = array_distinct(_rule_attribute_array(rules, "version"))
    if not entries.inputFiles():
        return hashed_docs.dropDuplicates(["blob_id"]).withColumn(
            "rule_versions", current_versions
        )
    seen = entries.groupBy("blob_id").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    unseen = array_except(current_versions, coalesce("seen", array())).alias(
        "rule_versions"
    )
    blobs = hashed_docs.select("blob_id").distinct().join(seen, "blob_id", "left")
    pending = blobs.select("blob_id", unseen).where(size("rule_versions") > 0)
    pending, metrics = materialize_and_measure(pending, "pending", blobs=count("*"))
    if not metrics["blobs"]:
        return None
    texts = bloom_prefilter(hashed_docs, pending, "blob_id").dropDuplicates(["blob_id"])
    return texts.join(pending, "blob_id")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger (one row per scanned blob per run), creating an empty one if missing."""
    Folder(spark, ledger_path).create()
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def _rule_attribute_array(rules: Sequence[Rule], name: str) -> Column:
    return lit([getattr(rule, name) for rule in rules]).cast("array<string>")


def _entropy(text: str) -> float:
    return sum(n / len(text) * math.log2(len(text) / n) for n in Counter(text).values())
