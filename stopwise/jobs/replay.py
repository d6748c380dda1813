"""Rebuild a log's polling cycles from their payloads, e.g. after a decoder change or bad backfill.

Stored and decoded rows are compared by row count and checksum per cycle, which avoids shuffling the
rows themselves. Only days covered by the payloads are read, and only those in which a stored cycle
differs are rewritten.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, expr, isnull, when

from stopwise.jobs.batches import (
    PAYLOAD_KEY,
    decode_for_storage,
    record_sources,
    filter_feed_payloads,
)
from stopwise.operators.flatten import FLATTENERS
from stopwise.session import (
    materialize,
    save_with_metrics,
    scratch_path,
    temporary_tables,
)
from stopwise.storage.periods import get_daily_periods, read_rows_in_periods
from stopwise.storage.realtime import LOG_TABLES, RECEIPTS_SCHEMA, RealtimeStore
from stopwise.storage.upsert import upsert

_IS_CHANGED = "action IN ('added', 'replaced')"


def replay_payloads(snapshots: DataFrame, feed: str, store: RealtimeStore) -> DataFrame:
    """Reconcile each polling cycle covered by ``snapshots`` with the rows of its payloads.

    Returns one row per cycle, with its ``snapshots``, ``rejected``, ``rows_before`` and
    ``rows_after`` counts, and an ``action``:

    - ``unchanged``: the stored rows match the decoded rows.
    - ``added``: the cycle had no stored rows.
    - ``replaced``: the stored rows differed in content or count.
    - ``skipped``: replacing would lose data. One of the cycle's original payloads is missing or no
      longer parses, or its rows were loaded from a table rather than from payloads.

    All changes are committed atomically with the payloads' receipts, so ingestion won't duplicate
    them and replay is idempotent. Payloads that now parse are removed from quarantine.
    """
    if feed not in LOG_TABLES:
        raise ValueError(
            f"only {' and '.join(LOG_TABLES)} keep their cycles, not {feed!r}"
        )
    table = store.tables[feed]
    receipts = store.receipts(feed)
    report_path = scratch_path(store.spark, "replay")
    with temporary_tables(store.spark), table.batch() as batch:
        record_sources(batch)
        decoded = materialize(
            decode_for_storage(filter_feed_payloads(snapshots, feed), feed), "decoded"
        )
        flattened = FLATTENERS[feed].rows(decoded)
        periods = get_daily_periods(decoded, "fetched_at")
        existing_rows, existing_receipts = (
            read_rows_in_periods(source, "fetched_at", periods)
            for source in (table, receipts)
        )
        cycles, metrics = save_with_metrics(
            _classify_cycles(decoded, flattened, existing_rows, existing_receipts),
            report_path,
            days=collect_set(
                when(col("action") == "replaced", table.partitioning.text)
            ),
            changed=count_if(expr(_IS_CHANGED)),
        )
        if metrics["changed"]:
            changed_cycles = cycles.where(_IS_CHANGED).select("fetched_at")
            unchanged_rows = table.read(metrics["days"]).join(
                changed_cycles, "fetched_at", "left_anti"
            )
            new_rows = flattened.join(changed_cycles, "fetched_at", "left_semi")
            batch.write(table, unchanged_rows.unionByName(new_rows), metrics["days"])
        replayed = decoded.join(
            cycles.where("action = 'skipped'"), "fetched_at", "left_anti"
        )
        upsert(
            batch,
            receipts,
            _find_new_or_changed_receipts(replayed, existing_receipts),
            _deduplicate_receipts,
        )
    return cycles


def _classify_cycles(
    decoded: DataFrame,
    flattened: DataFrame,
    existing_rows: DataFrame,
    existing_receipts: DataFrame,
) -> DataFrame:
    """Compute the counts and ``action`` for each cycle of the ``decoded`` payloads."""
    valid_receipts = existing_receipts.where("error IS NULL")
    missing_payloads = valid_receipts.join(
        decoded.where("error IS NULL"), PAYLOAD_KEY, "left_anti"
    )
    stats = [
        _aggregate_by_cycle(
            decoded, "count(*) AS snapshots", "count(error) AS rejected"
        ),
        _aggregate_by_cycle(
            flattened,
            "count(*) AS rows_decoded",
            f"{_checksum(flattened)} AS sum_decoded",
        ),
        _aggregate_by_cycle(
            existing_rows,
            "count(*) AS rows_before",
            f"{_checksum(existing_rows)} AS sum_before",
        ),
        _aggregate_by_cycle(valid_receipts, "count(*) AS sources"),
        _aggregate_by_cycle(missing_payloads, "count(*) AS lost"),
    ]
    action = """CASE
        WHEN lost > 0 THEN 'skipped'
        WHEN rows_decoded = rows_before AND sum_decoded = sum_before THEN 'unchanged'
        WHEN rows_before = 0 THEN 'added'
        WHEN sources = 0 THEN 'skipped'
        ELSE 'replaced' END"""
    cycles = reduce(
        lambda left, right: left.join(right, "fetched_at", "left"), stats
    ).fillna(0)
    return cycles.withColumn("action", expr(action)).selectExpr(
        "fetched_at",
        "snapshots",
        "rejected",
        "rows_before",
        "if(action = 'skipped', rows_before, rows_decoded) AS rows_after",
        "action",
    )


def _aggregate_by_cycle(df: DataFrame, *aggregates: str) -> DataFrame:
    return df.groupBy("fetched_at").agg(*map(expr, aggregates))


def _checksum(df: DataFrame) -> str:
    """Build a SQL checksum expression that is sensitive to duplicates but not to row order."""
    # xxhash64 skips nulls, so add null flags to detect a value shifting to an adjacent column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in sorted(df.columns))
    return f"sum(CAST(xxhash64({hash_inputs}) AS decimal(20, 0)))"


def _find_new_or_changed_receipts(
    incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return receipts for payloads that are new to the store or whose parse status has changed."""
    incoming, existing = (
        df.withColumn("sound", isnull("error")) for df in (incoming, existing)
    )
    return incoming.join(existing, [*PAYLOAD_KEY, "sound"], "left_anti").select(
        *RECEIPTS_SCHEMA.names
    )


def _deduplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Keep one receipt per payload, preferring one without an error."""
    deduplicated = receipts.groupBy(*PAYLOAD_KEY).agg(
        expr("min(struct(error, feed, content)) AS best")
    )
    return deduplicated.select(*PAYLOAD_KEY, "best.*").select(*RECEIPTS_SCHEMA.names)
