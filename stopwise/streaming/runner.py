"""Start, await and stop streaming queries that apply each micro-batch to tables."""

import signal
from collections import deque
from collections.abc import Callable, Iterable
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopwise.session import temporary_tables

# Publishers refresh their feeds about every 15 seconds, so a shorter interval yields no new data.
DEFAULT_INTERVAL_SECONDS = 30
MIN_INTERVAL_SECONDS = 15


def get_trigger_options(interval_seconds: int | None) -> dict:
    """Return options for a processing-time trigger, or ``availableNow`` if the interval is None."""
    if interval_seconds is None:
        return {"availableNow": True}
    return {"processingTime": f"{max(interval_seconds, MIN_INTERVAL_SECONDS)} seconds"}


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval_seconds: int | None,
) -> StreamingQuery:
    """Call ``process_batch(df, batch_id)`` per micro-batch. An incomplete batch is replayed."""

    def run_batch(df: DataFrame, batch_id: int) -> None:
        with temporary_tables(stream.sparkSession):
            process_batch(df, batch_id)

    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**get_trigger_options(interval_seconds)).start()


def await_all(
    queries: Iterable[StreamingQuery],
    refresh_query: Callable[[StreamingQuery], StreamingQuery] = lambda query: query,
) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any.

    ``refresh_query`` is called on each running query every few seconds and may return a
    replacement. If the wait is interrupted, the queries are stopped. Batches commit atomically,
    and the next run completes any interrupted batch.
    """
    running, failures = deque(queries), []
    try:
        while running:
            try:
                if running[0].awaitTermination(1):
                    running.popleft()
                else:
                    running[0] = refresh_query(running[0])
                    running.rotate(-1)
            except StreamingQueryException as failure:
                failures.append(failure)
                running.popleft()
    finally:
        for query in running:
            query.stop()
    if failures:
        raise failures[0]


def stop_streams_on_signal(spark: SparkSession) -> None:
    """Handle SIGINT and SIGTERM by stopping the session's queries instead of the process."""

    def stop_all() -> None:
        for query in spark.streams.active:
            query.stop()

    # The signal handler interrupts a JVM call, so it can't make another on the same thread.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: Thread(target=stop_all).start())
