"""Write backfill and streaming batches idempotently, storing each payload once."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, isnotnull, length, when

from stopwise.jobs.compaction import compact_small_files
from stopwise.operators.flatten import FLATTENERS
from stopwise.operators.quarantine import fail_on_malformed
from stopwise.session import run_concurrently
from stopwise.sources.protobuf import decode_feeds
from stopwise.storage.periods import get_daily_periods, read_rows_in_periods
from stopwise.storage.realtime import RealtimeStore
from stopwise.storage.table import Batch

# Columns that uniquely identify a payload.
PAYLOAD_KEY = ["snapshot_id", "publisher", "fetched_at"]

_BACKFILL = "backfill"


class BatchCounts(NamedTuple):
    """Input and output counts for a batch. Alerts are counted before they are merged."""

    snapshots: int
    rejected: int
    rows_decoded: int


def store_payloads(
    snapshots: DataFrame,
    feed: str,
    store: RealtimeStore,
    progress: Mapping[str, int] | None = None,
    strict: bool = False,
    may_redeliver: bool = False,
) -> BatchCounts | None:
    """Flatten the payloads of ``feed`` that aren't yet ingested, and append or merge them.

    Streams pass their name and batch id as ``progress``, and set ``may_redeliver`` if payloads
    from earlier batches can arrive again. A replayed batch is skipped and returns None.
    Empty payloads are ignored. Malformed ones are quarantined or, if ``strict``, fail the batch
    before anything is stored.
    """
    table = store.tables[feed]
    receipts = store.receipts(feed)
    if table.has_applied(progress):
        return None
    payloads = filter_feed_payloads(snapshots, feed)
    with table.batch(progress) as batch:
        sources = record_sources(batch, progress)
        # A single stream normally needs no deduplication: its checkpoint prevents reprocessing.
        if (
            may_redeliver or not progress or len(sources) > 1
        ) and receipts.partitions():
            existing_receipts = read_rows_in_periods(
                receipts, "fetched_at", get_daily_periods(payloads, "fetched_at")
            )
            payloads = payloads.join(existing_receipts, PAYLOAD_KEY, "left_anti")

        decoded = decode_for_storage(payloads, feed)
        decoded = (fail_on_malformed(decoded) if strict else decoded).persist()
        metrics = Observation()
        flattened = FLATTENERS[feed].rows(decoded)
        observed = decoded.observe(
            metrics, *map(expr, ["count(*) snapshots", "count(error) rejected"])
        )
        try:
            # Counting populates the cache, so the two writes don't each decode the payloads.
            rows_decoded = flattened.count()
            run_concurrently(
                store.spark,
                lambda: store.write(batch, feed, flattened),
                lambda: batch.write(receipts, observed),
            )
        finally:
            decoded.unpersist()
    compact_small_files(batch)
    return BatchCounts(**metrics.get, rows_decoded=rows_decoded)


def filter_feed_payloads(snapshots: DataFrame, feed: str) -> DataFrame:
    """Return the non-empty snapshots of ``feed``."""
    return snapshots.where((col("feed") == feed) & (length("content") > 0))


def decode_for_storage(payloads: DataFrame, feed: str) -> DataFrame:
    """Decode the fields the ``feed`` table needs, keeping content only for malformed payloads."""
    decoded = decode_feeds(payloads, FLATTENERS[feed].fields, keep_content=True)
    return decoded.withColumn("content", when(isnotnull("error"), col("content")))


def record_sources(
    batch: Batch, progress: Mapping[str, int] | None = None
) -> list[str]:
    """Record the batch's source (stream or backfill) and return all the table's sources to date."""
    sources = sorted({*batch.progress.get("sources", []), *(progress or [_BACKFILL])})
    batch.progress["sources"] = sources
    return sources
