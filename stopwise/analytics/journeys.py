"""Timetable routing and reachability, with same-stop transfers only (no walking)."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    expr,
    isnull,
    last,
    lit,
    try_divide,
    when,
    xxhash64,
)

from stopwise.analytics.timetable import get_scheduled_calls, get_active_trips
from stopwise.operators.joins import join_lookup, bloom_prefilter
from stopwise.session import (
    keeping_only_result,
    materialize,
    save_with_metrics,
    scratch_path,
)


def search(calls: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the earliest arrival ``time`` at every reachable ``stop_id`` for each ``traveller``.

    ``origins`` holds each traveller's start stops and times, and ``calls`` comes from
    :func:`get_scheduled_calls`. ``rides`` is the minimum number of rides that achieves the time.

    Based on RAPTOR (Delling, Pajor and Werneck, 2012). Each round adds one ride from the stops
    improved in the previous round, scanning whole trips. The number of rounds is therefore the ride
    count of the longest journey, and stop pairs within a trip are never generated. Each round
    writes only improved arrivals. Once half of the travellers have converged, their arrivals are
    excluded from the shuffle.
    """
    # Cache the calls partitioned by trip to avoid a shuffle in every round. Cached partitions
    # aren't coalesced, so scale the partition count with the table size.
    num_partitions = max(
        len(calls.inputFiles()), calls.sparkSession.sparkContext.defaultParallelism
    )
    calls = _with_sections(calls.repartition(num_partitions, "trip_id")).persist()
    spark = calls.sparkSession
    scratch_dir = scratch_path(calls.sparkSession, "arrivals")
    improved = origins.selectExpr(
        "traveller", "stop_id", "bigint(time) AS time", "0L AS rides"
    )
    metric_exprs = {
        "stops": F.count("*"),
        "travellers": approx_count_distinct("traveller"),
    }
    total_travellers = 0
    try:
        for rides in count():
            improved, metrics = save_with_metrics(
                improved, f"{scratch_dir}/{rides}", **metric_exprs
            )
            known = spark.read.schema(improved.schema).parquet(f"{scratch_dir}/*")
            if not metrics["stops"]:
                break
            total_travellers = max(total_travellers, metrics["travellers"])
            should_prefilter = 2 * metrics["travellers"] <= total_travellers
            prior_arrivals = (
                bloom_prefilter(known, improved, "traveller")
                if should_prefilter
                else known
            )
            improved = _one_more_ride(calls, improved, prior_arrivals)
    finally:
        calls.unpersist()
    agg_exprs = [F.min("time").alias("time"), F.max("rides").alias("rides")]
    return known.groupBy("traveller", "stop_id").agg(*agg_exprs)


def _with_sections(calls: DataFrame) -> DataFrame:
    """Split trips into sections wherever the departure time decreases (invalid trips only).

    Within a section, boarding at the first possible call is at least as good as at any later one.
    """
    trip_window = Window.partitionBy("trip_id").orderBy("number")
    previous_departure = last("departure", ignorenulls=True).over(
        trip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = calls.withColumn("section", col("departure") < previous_departure)
    return flagged.withColumn("section", count_if("section").over(trip_window))


def _one_more_ride(
    calls: DataFrame, improved: DataFrame, known: DataFrame
) -> DataFrame:
    """Extend ``improved`` by one ride and return the arrivals earlier than all ``known`` ones."""
    boardings = (
        calls.join(improved, "stop_id")
        .where("time <= departure")
        .groupBy("trip_id", "section", "traveller", "rides")
        .agg(expr("min(number) AS boarded"), expr("min(departure) AS departed"))
    )
    # The calls are already sorted by trip, so use a sort-merge join to avoid building a hash table.
    arrivals = (
        boardings.join(calls.hint("merge"), "trip_id")
        .where("boarded < number AND departed <= arrival")
        .selectExpr(
            "traveller", "stop_id", "arrival time", "rides + 1 rides", "NULL known"
        )
    )
    return (
        arrivals.union(known.select("traveller", "stop_id", "time", "rides", "time"))
        .groupBy("traveller", "stop_id")
        .agg(
            *map(
                expr,
                ["min(time) AS time", "max(rides) AS rides", "min(known) AS known"],
            )
        )
        .where("time IS DISTINCT FROM known")
        .drop("known")
    )


@keeping_only_result
def fewest_rides(stop_times: DataFrame, origin: str) -> DataFrame:
    """Find the fewest rides from ``origin`` to each served stop, ignoring times and service days.

    Unreachable stops are included with null ``rides``.
    """
    untimed_calls = get_scheduled_calls(stop_times).withColumns(
        {"arrival": lit(0), "departure": lit(0)}
    )
    calls = materialize(untimed_calls, "calls")
    arrivals = search(calls, _create_origin_df(calls, origin, 0))
    served_stops = calls.select("stop_id").distinct()
    return served_stops.join(arrivals, "stop_id", "left").select("stop_id", "rides")


@keeping_only_result
def earliest_arrival(
    trips: DataFrame,
    stop_times: DataFrame,
    services: DataFrame,
    origin: str,
    start_seconds: int,
) -> DataFrame:
    """Find the earliest arrival at each stop reachable from ``origin`` on the given ``services``."""
    calls = materialize(
        _filter_active_calls(get_scheduled_calls(stop_times), trips, services), "calls"
    )
    arrivals = search(calls, _create_origin_df(calls, origin, start_seconds))
    return arrivals.selectExpr("stop_id", "time AS arrival_seconds")


@keeping_only_result
def stop_accessibility(
    trips: DataFrame,
    stop_times: DataFrame,
    services: DataFrame,
    start_seconds: int,
    budget_seconds: int,
    hub_departures: int = 256,
) -> DataFrame:
    """Count the other stops reachable from each stop within the time budget, with mean travel time.

    Any origin that reaches a hub in time can reach much of the network, so a full search per origin
    would be quadratic. The per-origin search therefore doesn't board at stops with more than
    ``hub_departures`` departures. Origins that catch the same departures at the same hubs then
    share one onward search. The threshold affects performance only, not the result.
    """
    scheduled_calls = materialize(get_scheduled_calls(stop_times), "calls")
    deadline = start_seconds + budget_seconds
    relative_times = {
        time_col: when(col(time_col).between(start_seconds, deadline), col(time_col))
        - start_seconds
        for time_col in ("arrival", "departure")
    }
    calls = _filter_active_calls(scheduled_calls, trips, services).withColumns(
        relative_times
    )
    calls = materialize(calls.dropna("all", subset=list(relative_times)), "calls")
    hubs = (
        calls.groupBy("stop_id")
        .agg(F.count("departure").alias("departures"))
        .where(col("departures") > hub_departures)
    )
    origins = calls.where("departure IS NOT NULL").selectExpr(
        "stop_id AS traveller", "stop_id", "0 AS time"
    )
    if hubs.isEmpty():
        totals = _aggregate_reachability(search(calls, origins.distinct()), "traveller")
    else:
        totals = _aggregate_reachability_via_hubs(
            calls, origins.distinct(), materialize(hubs, "hubs")
        )

    # The totals include the origin itself, with zero travel time.
    reachable_count = coalesce(col("stops") - 1, lit(0))
    return (
        scheduled_calls.select("stop_id")
        .distinct()
        .join(totals.withColumnRenamed("traveller", "stop_id"), "stop_id", "left")
        .select(
            "stop_id",
            reachable_count.alias("reachable_stops"),
            try_divide("seconds", reachable_count).alias("mean_seconds"),
        )
    )


def _aggregate_reachability(arrivals: DataFrame, key: str) -> DataFrame:
    return arrivals.groupBy(key).agg(
        F.count("*").alias("stops"), F.sum("time").alias("seconds")
    )


def _aggregate_reachability_via_hubs(
    calls: DataFrame, origins: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Aggregate each origin's onward search, adjusted for stops reachable without using a hub."""
    local_calls = join_lookup(calls, hubs, ["stop_id"]).withColumn(
        "departure", when(isnull("departures"), col("departure"))
    )
    local_arrivals = search(
        materialize(local_calls.drop("departures"), "calls"), origins
    )
    local_arrivals = materialize(local_arrivals, "nearby")

    # Each hub's array is bounded: at most one entry per second of the time budget.
    hub_departure_times = (
        calls.join(hubs, "stop_id", "left_semi")
        .groupBy("stop_id")
        .agg(collect_set("departure").alias("board"))
    )
    next_departure = expr("array_min(filter(board, departure -> departure >= time))")
    hub_boardings = (
        join_lookup(local_arrivals, hub_departure_times, ["stop_id"], "inner")
        .select("traveller", "stop_id", next_departure.alias("time"))
        .dropna()
        .transform(materialize, "caught")
    )
    # Group origins by a 128-bit hash of their set of hub departures (the "party" column).
    hash_parts = [bit_xor(xxhash64(lit(salt), "stop_id", "time")) for salt in (0, 1)]
    origin_groups = hub_boardings.groupBy("traveller").agg(
        concat_ws(" ", *hash_parts).alias("party")
    )
    hub_origins = hub_boardings.join(origin_groups, "traveller").selectExpr(
        "party traveller", "stop_id", "time"
    )
    onward_arrivals = search(calls, hub_origins.distinct()).withColumnRenamed(
        "traveller", "party"
    )

    via_hub = onward_arrivals.selectExpr("party", "stop_id", "time AS via_hub")
    corrections = (
        local_arrivals.join(origin_groups, "traveller", "left")
        .join(via_hub, ["party", "stop_id"], "left")
        .groupBy("traveller", "party")
        .agg(
            count_if(isnull("via_hub")).alias("more_stops"),
            expr("sum(least(time, via_hub) - zeroifnull(via_hub))").alias(
                "more_seconds"
            ),
        )
    )
    return join_lookup(
        corrections, _aggregate_reachability(onward_arrivals, "party"), ["party"]
    ).selectExpr(
        "traveller",
        "zeroifnull(stops) + more_stops AS stops",
        "zeroifnull(seconds) + more_seconds AS seconds",
    )


def _filter_active_calls(
    calls: DataFrame, trips: DataFrame, services: DataFrame
) -> DataFrame:
    return calls.join(get_active_trips(trips, services), "trip_id", "left_semi")


def _create_origin_df(calls: DataFrame, origin: str, time: int) -> DataFrame:
    query = (
        "SELECT * FROM VALUES (0, :origin, :time) AS start (traveller, stop_id, time)"
    )
    return calls.sparkSession.sql(query, args={"origin": origin, "time": time})
