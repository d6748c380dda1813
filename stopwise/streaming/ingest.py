"""Decode incoming payloads into the realtime store with exactly-once semantics.

Each feed has its own query and checkpoint, so feeds run concurrently and a failure in one doesn't
block the others. Rows repeated across polls are valid data and late payloads are always accepted,
so there is no deduplication or watermark. Rows are committed atomically with their batch ID, which
makes replays idempotent. Small files are compacted between batches.

Spark's file source lists its whole directory on every trigger, and its checkpoint tracks every
file. An archive directory keeps both bounded: ingested files are moved there, and the checkpoint is
rotated periodically, which is safe because the store's receipts record what has been ingested.
"""

import hashlib
import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from stopwise.jobs.batches import store_payloads
from stopwise.schemas import FEEDS
from stopwise.sources.landing import stream_feed_snapshots
from stopwise.sources.tables import Tables
from stopwise.storage.files import Folder
from stopwise.storage.realtime import RealtimeStore
from stopwise.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    await_all,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

# About a day of polls.
BATCHES_PER_CHECKPOINT = 2880

# A source's progress is encoded as checkpoint generation * _GENERATION + batch ID.
_GENERATION = 1 << 40


class Payloads(NamedTuple):
    """A payload source: its location and a stream of ``feed_snapshots`` rows for each feed.

    A store tracks progress per ``location``, so it can ingest from several sources in sequence. A
    payload that arrives at two locations is stored once. ``archived`` indicates that payloads are
    moved out of the location after ingestion.
    """

    location: str
    streams: Mapping[str, DataFrame]
    archived: bool = False

    @classmethod
    def from_landing(
        cls,
        spark: SparkSession,
        landing_dir: str,
        archive_dir: str | None = None,
        **options,
    ) -> "Payloads":
        """Stream ``.pb`` files from ``landing_dir``, archiving them to ``archive_dir`` if set."""
        read_stream = partial(
            stream_feed_snapshots, spark, landing_dir, archive_dir=archive_dir
        )
        streams = {feed: read_stream(feed, **options) for feed in FEEDS}
        return cls(Folder(spark, landing_dir).uri, streams, archive_dir is not None)

    @classmethod
    def from_table(cls, tables: Tables, **options) -> "Payloads":
        """Stream the ``feed_snapshots`` Parquet table, picking up files as they are added."""
        snapshots_df = tables.stream("feed_snapshots", **options)
        streams = {feed: snapshots_df.where(col("feed") == feed) for feed in FEEDS}
        return cls(tables.path("feed_snapshots"), streams)


class BatchReport(NamedTuple):
    """Input and output counts for one micro-batch. Alerts are counted before they are merged."""

    table_name: str
    batch_id: int
    snapshots: int
    rejected: int
    rows_decoded: int


class _FeedQuery:
    """Manages one feed's streaming query and tracks its checkpoint generation."""

    def __init__(
        self,
        name: str,
        payloads: Payloads,
        store: RealtimeStore,
        interval_seconds: int | None,
        strict: bool,
        on_batch: Callable[[BatchReport], None],
    ):
        self._name = name
        self._payloads = payloads
        self._store = store
        self._interval_seconds = interval_seconds
        self._strict = strict
        self._on_batch = on_batch
        self._source = hashlib.sha256(payloads.location.encode()).hexdigest()[:16]
        committed_progress = store.tables[name].progress().get(self._source, 0)
        self._generation, self._batch_id = divmod(committed_progress, _GENERATION)
        self.query = self._start()

    def renewed(self) -> StreamingQuery:
        """Return the query, restarting it between batches if its checkpoint is due for rotation."""
        can_restart = (
            self._interval_seconds is not None
            and not self.query.status["isTriggerActive"]
        )
        if self._is_worn() and can_restart:
            self.query.stop()
            self.query = self._start()
        return self.query

    def _is_worn(self) -> bool:
        return self._payloads.archived and self._batch_id >= BATCHES_PER_CHECKPOINT

    def _start(self) -> StreamingQuery:
        if self._is_worn():
            self._generation, self._batch_id = self._generation + 1, 0
        table_uri = self._store.tables[self._name].folder.uri
        checkpoint_dir = f"{table_uri}/checkpoints/{self._source}-{self._generation}"
        stream = self._payloads.streams[self._name]
        return start_foreach_batch(
            stream, checkpoint_dir, self._apply, self._interval_seconds
        )

    def _apply(self, rows: DataFrame, batch_id: int) -> None:
        progress = {self._source: self._generation * _GENERATION + batch_id}
        try:
            counts = store_payloads(
                rows,
                self._name,
                self._store,
                progress,
                self._strict,
                self._generation > 0,
            )
        except Exception:
            log.error(
                "batch %d of %s failed; the other feeds carry on", batch_id, self._name
            )
            raise
        self._batch_id = batch_id
        if counts:
            report = BatchReport(self._name, batch_id, *counts)
            log.info("%s", report)
            self._on_batch(report)


def start_ingestion(
    payloads: Payloads,
    store: RealtimeStore,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
    strict: bool = False,
    on_batch: Callable[[BatchReport], None] = lambda report: None,
) -> list[StreamingQuery]:
    """Create missing tables and start one query per feed, without blocking.

    Empty payloads are skipped. Malformed payloads are quarantined or, if ``strict``, fail their
    feed's query before any of the batch is committed.
    """
    return [
        feed.query
        for feed in _start(payloads, store, interval_seconds, strict, on_batch)
    ]


def ingest_once(
    payloads: Payloads, store: RealtimeStore, strict: bool = False
) -> DataFrame:
    """Ingest all unprocessed payloads and return counts for each table."""
    reports: list[BatchReport] = []
    _await_feeds(_start(payloads, store, None, strict, reports.append), store)

    def summarize_feed(feed: str) -> DataFrame:
        batches = [report._asdict() for report in reports if report.table_name == feed]
        totals = [
            lit(sum(batch[name] for batch in batches)).cast("long").alias(name)
            for name in ("snapshots", "rejected", "rows_decoded")
        ]
        rows_stored = count("*").alias("rows_stored")
        return store.read(feed).agg(lit(feed).alias("table_name"), *totals, rows_stored)

    return reduce(DataFrame.union, map(summarize_feed, FEEDS))


def ingest_stream(
    payloads: Payloads,
    store: RealtimeStore,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
    strict: bool = False,
    on_batch: Callable[[BatchReport], None] = lambda report: None,
) -> None:
    """Ingest until interrupted or, if ``interval_seconds`` is ``None``, until caught up."""
    try:
        _await_feeds(_start(payloads, store, interval_seconds, strict, on_batch), store)
    except KeyboardInterrupt:
        log.info("ingestion stopped")


def _start(payloads: Payloads, store: RealtimeStore, *options) -> list[_FeedQuery]:
    store.create_tables()
    return [_FeedQuery(name, payloads, store, *options) for name in payloads.streams]


def _await_feeds(feeds: list[_FeedQuery], store: RealtimeStore) -> None:
    def rotate_checkpoint_if_due(query: StreamingQuery) -> StreamingQuery:
        return next(feed for feed in feeds if feed.query is query).renewed()

    try:
        await_all([feed.query for feed in feeds], rotate_checkpoint_if_due)
    finally:
        store.settle()
