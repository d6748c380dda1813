"""Deterministic, bounded-size samples for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from stopwise.llm.columns import whole_text


def sample_doc_ids(ids: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return the ``size`` rows with the lowest ``doc_id`` hash. Expects one row per id.

    Rows that are very unlikely to be selected are filtered out first, so the final top-k task
    reads about ``2 * size`` rows regardless of the number of partitions.
    """
    id_hash = xxhash64(lit(seed), "doc_id")
    fraction = (2 * size + 100) / max(ids.count(), 1)
    return (
        ids.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(size)
    )


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded ``sample``, taking the minimum text if an id has several."""
    joined = docs.select("doc_id", whole_text()).join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))
