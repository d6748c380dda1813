"""Look up the history of a trip, route, vehicle or stop, or the rows of the latest poll."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    desc,
    expr,
    lit,
    octet_length,
    rank,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    zeroifnull,
)

from stopwise.functions.times import utc_date
from stopwise.functions.timetable import sequence_number
from stopwise.operators.joins import join_lookup, bloom_prefilter
from stopwise.session import materialize_and_measure

# Size of a hash table entry for a key and its timestamp, excluding the key's own bytes.
_ROW_OVERHEAD_BYTES = 96

# With a million keys, a Bloom filter of this size has a false positive rate of about 1 in 70.
_CYCLE_FILTER_BITS = 1 << 26


def history(df: DataFrame, key: str, value: str, *then_by: str) -> DataFrame:
    """Return rows where ``key`` equals ``value``, sorted by ``fetched_at`` and ``then_by``."""
    matches = df.where(col(key) == value).drop("fetch_date")
    # A global sort samples its input first. Shuffling beforehand avoids a second scan.
    return matches.hint("rebalance", "fetched_at").orderBy("fetched_at", *then_by)


def latest_cycle(df: DataFrame) -> DataFrame:
    """Return all rows of a realtime table with the latest ``fetched_at``.

    The maximum is a scalar subquery, so it becomes a scan filter and the rows are not shuffled.
    """
    return df.where(col("fetched_at") == df.agg(F.max("fetched_at")).scalar())


def latest_cycle_per_key(
    df: DataFrame, key: str, broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Return all rows from the latest polling cycle of each ``key`` value.

    The first scan reads two columns to find those cycles. The second filters out older rows and,
    if ``df`` is partitioned by ``fetch_date``, prunes partitions that contain none of the cycles.

    The full log is never shuffled. Keys that fit in ``broadcast_bytes`` are broadcast. Otherwise
    the log is prefiltered with a Bloom filter of the latest cycles, and each input split emits
    only its latest remaining rows per key. These are joined on both key and cycle, which spreads
    a hot key across its cycles.
    """
    latest_cycles, stats = materialize_and_measure(
        df.groupBy(key).agg(F.max("fetched_at").alias("fetched_at")),
        "newest-cycles",
        bytes=zeroifnull(F.sum(octet_length(key) + _ROW_OVERHEAD_BYTES)),
        days=collect_set(unix_date(utc_date("fetched_at"))),
        micros=zeroifnull(F.min(unix_micros("fetched_at"))),
    )
    if "fetch_date" in df.columns:
        df = df.where(unix_date("fetch_date").isin(stats["days"])).drop("fetch_date")
    df = df.where(col("fetched_at") >= timestamp_micros(lit(stats["micros"])))
    if stats["bytes"] <= broadcast_bytes:
        return join_lookup(
            df, broadcast(latest_cycles), [key, "fetched_at"], "left_semi"
        )
    cycle_key = {"_cycle": struct(key, "fetched_at")}
    prefiltered = bloom_prefilter(
        df.withColumns(cycle_key),
        latest_cycles.withColumns(cycle_key),
        "_cycle",
        _CYCLE_FILTER_BITS,
    )
    split_window = Window.partitionBy("_split", key).orderBy(desc("fetched_at"))
    candidates = (
        prefiltered.withColumn("_split", spark_partition_id())
        .withColumn("_rank", rank().over(split_window))
        .where("_rank = 1")
        .select(*df.columns)
    )
    return join_lookup(candidates, latest_cycles, [key, "fetched_at"], "left_semi")


def calls_in_travel_order(stop_times: DataFrame) -> DataFrame:
    """Add ``sequence_number`` and ``call_order``, each row's 1-based position within its trip.

    Rows are ordered by sequence number, with ties broken by the text columns and nulls last.
    Duplicates are aggregated before the shuffle, so a trip's window holds only distinct calls.
    """
    numbered = stop_times.withColumn(
        "sequence_number", sequence_number("stop_sequence")
    )
    order = map(asc_nulls_last, ["sequence_number", *stop_times.columns])
    running_count = F.sum("count").over(Window.partitionBy("trip_id").orderBy(*order))
    counted = (
        numbered.groupBy(*numbered.columns).count().withColumn("last", running_count)
    )
    call_order = expr("explode(sequence(last - count + 1, last)) AS call_order")
    return counted.select(*numbered.columns, call_order)
