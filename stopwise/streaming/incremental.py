"""Incrementally maintain an exact result table over out-of-order and arbitrarily late data.

A watermark would drop late rows, and without one Spark's state store would grow unbounded. State is
therefore kept in time-partitioned tables. Each batch reads only the time ranges around its rows and
rewrites only the partitions that contain changed rows.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from stopwise.jobs.compaction import compact_small_files
from stopwise.session import materialize_and_measure
from stopwise.storage.periods import is_within, get_daily_periods
from stopwise.storage.table import Batch, Table, Write
from stopwise.streaming.runner import await_all, start_foreach_batch


class Monitor(NamedTuple):
    """A running streaming query and the result table it maintains."""

    query: StreamingQuery
    table: Table

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        await_all([self.query])
        self.table.settle()
        return self.table.read()


class NewRecords(NamedTuple):
    """A batch's previously unseen rows and their partitions in the history table."""

    rows: DataFrame
    days: set[str]


class ResultRevision(NamedTuple):
    """Result rows that new records may affect: existing (``stored``) and recomputed (``due``)."""

    stored: DataFrame
    due: DataFrame


def start_incremental_query(
    stream: DataFrame,
    table: Table,
    update_fn: Callable[[Batch, DataFrame], object],
    interval_seconds: int | None,
) -> Monitor:
    """Call ``update_fn(batch, df)`` once per micro-batch and commit its writes atomically."""

    def process_batch(df: DataFrame, batch_id: int) -> None:
        if not table.has_applied({"batch": batch_id}):
            with table.batch({"batch": batch_id}) as batch:
                update_fn(batch, df)
            compact_small_files(batch)

    table.create()
    checkpoint_dir = f"{table.folder.uri}/checkpoint"
    return Monitor(
        start_foreach_batch(stream, checkpoint_dir, process_batch, interval_seconds),
        table,
    )


def start_incremental_query_with_history(
    facts: DataFrame,
    history: Table,
    table: Table,
    compute_fn: Callable[[DataFrame], DataFrame],
    recompute_fn: Callable[[NewRecords], ResultRevision],
    interval_seconds: int | None,
    condense: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
    remember: Callable[[Batch, NewRecords], None] = lambda batch, new_records: None,
) -> Monitor:
    """Maintain ``table`` as ``compute_fn`` over all ``facts``, which accumulate in ``history``.

    ``condense`` reduces a batch to distinct rows that retain everything ``compute_fn`` needs.
    Once history exists, ``recompute_fn`` recomputes only the results that new records can affect.
    ``remember`` may store a summary of those records in a third table. All three tables share a
    path and are committed atomically.
    """

    def update_tables(batch: Batch, df: DataFrame) -> None:
        history_write = write_new_records(batch, history, condense(df))
        if history_write.partitions:
            new_records = NewRecords(
                history_write.rows().select(*history.schema.names),
                history_write.partitions,
            )
            if history.partitions():
                _write_revision(batch, table, recompute_fn(new_records))
            else:
                batch.write(table, compute_fn(new_records.rows))
            remember(batch, new_records)

    return start_incremental_query(facts, table, update_tables, interval_seconds)


def write_new_records(batch: Batch, table: Table, df: DataFrame) -> Write:
    """Append the rows of ``df`` that are not already in ``table``.

    ``df`` must be deduplicated, and ``table`` must be sorted by its time column only.
    """
    if not table.partitions():
        return batch.write(table, df)
    incoming_df, metrics = materialize_and_measure(
        df.select(*table.schema.names),
        "offered",
        days=collect_set(table.partitioning.text),
    )
    (time_col,) = table.sort_by
    existing_df = table.read(metrics["days"]).where(
        is_within(table, time_col, get_daily_periods(incoming_df, time_col))
    )
    existing_df = existing_df.join(incoming_df.select(time_col), time_col, "left_semi")
    return batch.write(
        table, incoming_df.subtract(existing_df.select(*incoming_df.columns))
    )


def _write_revision(batch: Batch, table: Table, revision: ResultRevision) -> None:
    """Insert new result rows and rewrite the partitions that contain obsolete ones."""
    tagged_dfs = [
        df.select(*table.schema.names, lit(is_recomputed).alias("is_due"))
        for df, is_recomputed in ((revision.stored, False), (revision.due, True))
    ]
    diff_df = (
        DataFrame.union(*tagged_dfs)
        .groupBy(*table.schema.names)
        .agg(F.max("is_due").alias("is_due"), count("*").alias("sides"))
        .where("sides = 1")
        .drop("sides")
    )
    stale_partitions = collect_set(when(~col("is_due"), table.partitioning.text))
    changes_df, metrics = materialize_and_measure(
        diff_df, "changes", stale=stale_partitions
    )
    unchanged_df = table.read(metrics["stale"]).subtract(
        changes_df.where("NOT is_due").drop("is_due")
    )
    batch.write(
        table,
        unchanged_df.union(changes_df.where("is_due").drop("is_due")),
        metrics["stale"],
    )
