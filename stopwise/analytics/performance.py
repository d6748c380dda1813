"""Service performance metrics, based on the last prediction for each stop call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from stopwise.analytics.observations import (
    CALL_KEY,
    EARLY_SECONDS,
    IS_SERVED,
    LATE_SECONDS,
    RUN_KEY,
    run_call_series,
    last_predictions,
    get_observed_calls,
)
from stopwise.analytics.timetable import get_active_services
from stopwise.functions.times import midnight_epoch
from stopwise.functions.timetable import calendar_date, clock_seconds, whole_number
from stopwise.operators.joins import join_lookup, with_min_lookup
from stopwise.operators.ordered import Series, with_previous, with_recent, with_islands
from stopwise.operators.picks import top_per_key
from stopwise.operators.quantiles import (
    count_where,
    weighted_mean,
    quantile,
    ranked_values,
)
from stopwise.session import materialize


def route_punctuality(trip_updates: DataFrame, routes: DataFrame) -> DataFrame:
    """Count early, on-time and late calls and compute mean and p90 delay per route and day."""
    route_day_key = ["route_id", "start_date"]
    delay = col("arrival_delay")
    on_time_count = count_where(delay.between(EARLY_SECONDS, LATE_SECONDS))
    metrics = (
        ranked_values(get_observed_calls(trip_updates), route_day_key, "arrival_delay")
        .groupBy(*route_day_key)
        .agg(
            F.sum("n").alias("calls"),
            count_where(delay < EARLY_SECONDS).alias("early"),
            on_time_count.alias("on_time"),
            count_where(delay > LATE_SECONDS).alias("late"),
            (on_time_count / F.sum("n")).alias("on_time_share"),
            weighted_mean("arrival_delay").alias("mean_delay"),
            quantile("arrival_delay", 0.9).alias("p90_delay"),
        )
    )
    return with_min_lookup(metrics, routes, "route_id", "agency_id").select(
        *route_day_key, "agency_id", *metrics.drop(*route_day_key).columns
    )


def with_scheduled_times(calls: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add ``scheduled_time``, each call's scheduled arrival in epoch seconds, or null."""
    grouped = stop_times.groupBy(
        "trip_id", whole_number("stop_sequence").alias("stop_sequence")
    )
    scheduled_times = grouped.agg(
        F.min(clock_seconds("arrival_time")).alias("scheduled_time")
    )
    return join_lookup(calls, scheduled_times, ["trip_id", "stop_sequence"]).withColumn(
        "scheduled_time",
        midnight_epoch(calendar_date("start_date")) + col("scheduled_time"),
    )


def schedule_deviation(trip_updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute each arrival's deviation from schedule and whether it matches the reported delay."""
    return (
        with_scheduled_times(get_observed_calls(trip_updates), stop_times)
        .select(*CALL_KEY, "stop_id", "arrival_time", "arrival_delay", "scheduled_time")
        .withColumn("deviation", try_subtract("arrival_time", "scheduled_time"))
        .withColumn("delay_agrees", col("deviation") == col("arrival_delay"))
    )


def trip_delivery(
    trip_updates: DataFrame,
    trips: DataFrame,
    calendars: DataFrame,
    exceptions: DataFrame,
) -> DataFrame:
    """Reconcile scheduled and observed trips for each route and day in ``trip_updates``."""
    route_day_key = ["route_id", "start_date"]
    observed = materialize(
        trip_updates.select(*route_day_key, "trip_id")
        .distinct()
        .withColumn("service_date", calendar_date("start_date")),
        "logged-runs",
    ).where("service_date IS NOT NULL")
    runs_with_route = observed.where("route_id != ''")
    services = get_active_services(
        calendars, exceptions, observed.select("service_date").distinct()
    )
    scheduled = (
        trips.where("trip_id IS NOT NULL")
        .join(
            runs_with_route.select(*route_day_key, "service_date").distinct(),
            "route_id",
        )
        .join(services, ["service_id", "service_date"], "left_semi")
    )
    observed_keys = observed.select(*RUN_KEY, lit(True).alias("was_seen")).distinct()
    outcomes = join_lookup(scheduled, observed_keys, RUN_KEY).select(
        *route_day_key, "trip_id", isnotnull("was_seen").alias("delivered")
    )
    # An observed trip's outcome stays null only if no scheduled trip has the same id.
    return (
        outcomes.unionByName(
            runs_with_route.select(*route_day_key, "trip_id"), allowMissingColumns=True
        )
        .groupBy(*route_day_key, "trip_id")
        .agg(F.max("delivered").alias("outcome"))
        .groupBy(*route_day_key)
        .agg(
            count("outcome").alias("planned"),
            count_if("outcome").alias("delivered"),
            count_if(~col("outcome")).alias("unseen"),
            expr("count_if(outcome IS NULL AND trip_id != '')").alias("unplanned"),
        )
    )


def with_headways(calls: DataFrame, break_seconds: int = 3600) -> DataFrame:
    """Add ``gap``, the seconds since the route's previous call at the stop on that service day.

    It is null for the first call, and after a break in service of more than ``break_seconds``.
    """
    lagged = with_recent(
        calls.where("route_id != '' AND stop_id != ''"),
        keys=["route_id", "stop_id", "start_date"],
        order=["arrival_time"],
        reach=break_seconds,
        value=col("arrival_time"),
        name="gap",
    )
    return lagged.withColumn("gap", col("arrival_time") - col("gap"))


def observed_headways(
    trip_updates: DataFrame, bunching_threshold: int = 120
) -> DataFrame:
    """Compute headways, bunching and expected wait time per route, stop and day.

    The expected wait assumes that passengers arrive uniformly at random.
    """
    stop_key = ["route_id", "stop_id", "start_date"]
    arrivals = (
        get_observed_calls(trip_updates).groupBy(*stop_key, "arrival_time").count()
    )
    # Each additional call in the same second has a headway of 0.
    zero_gap_count = F.sum(col("count") - 1)
    gap_count = count("gap") + zero_gap_count
    gap_sum = zeroifnull(F.sum("gap"))
    return (
        with_headways(arrivals)
        .groupBy(*stop_key)
        .agg(
            gap_count.alias("gaps"),
            try_divide(gap_sum, gap_count).alias("mean_gap"),
            zeroifnull(F.max("gap")).alias("max_gap"),
            (count_if(col("gap") < bunching_threshold) + zero_gap_count).alias(
                "bunched"
            ),
            try_divide(expr("sum(gap * gap)"), gap_sum * 2).alias("expected_wait"),
        )
        .where("gaps > 0")
    )


def excess_wait_times(trip_updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute scheduled, actual and excess wait time per route and day.

    All use the same calls (those with a scheduled arrival) and pool headways across stops.
    Service breaks come from the schedule only: a scheduled headway over both one hour and three
    times the route's geometric mean for that day. All actual headways between breaks are included.
    """
    route_day_key = ["route_id", "start_date"]
    stop_key = ["route_id", "start_date", "stop_id"]
    calls = with_scheduled_times(get_observed_calls(trip_updates), stop_times)
    calls = calls.where(
        "scheduled_time IS NOT NULL AND route_id != '' AND stop_id != ''"
    )
    calls = materialize(
        calls.select(*stop_key, "scheduled_time", "arrival_time").distinct(), "calls"
    )
    scheduled_series = Series.by_number(stop_key, "scheduled_time", "arrival_time")
    max_gap = "greatest(3600, round(3 * exp(avg(ln(scheduled_time - previous.scheduled_time)))))"
    thresholds = (
        with_previous(calls, scheduled_series)
        .groupBy(*route_day_key)
        .agg(expr(f"{max_gap} longest"))
    )
    periods = with_islands(
        join_lookup(calls, materialize(thresholds, "breaks"), route_day_key),
        scheduled_series,
        lambda prev, call: call["scheduled_time"] - prev["scheduled_time"]
        <= call["longest"],
    )
    unpivot_expr = (
        "stack(2, false, arrival_time, true, scheduled_time) AS (on_time, second)"
    )
    arrivals = materialize(
        periods.selectExpr(*stop_key, "stretch_no", unpivot_expr).distinct(), "times"
    )
    arrival_series = Series.by_number([*stop_key, "stretch_no", "on_time"], "second")

    def compute_wait(condition: str) -> Column:
        gap = when(expr(condition), expr("double(second - previous.second)"))
        return try_divide(F.sum(gap * gap), F.sum(gap) * 2)

    return (
        with_previous(arrivals, arrival_series)
        .groupBy(*route_day_key)
        .agg(
            compute_wait("on_time").alias("scheduled_wait"),
            compute_wait("NOT on_time").alias("actual_wait"),
        )
        .withColumn("excess_wait", expr("actual_wait - scheduled_wait"))
        .dropna()
    )


def segment_run_times(trip_updates: DataFrame) -> DataFrame:
    """Compute running times and mean added delay between consecutive stops of each route."""
    calls = get_observed_calls(trip_updates).drop(
        "entity_id", "schedule_relationship", "fetched_at"
    )
    traversals = (
        with_previous(calls, run_call_series())
        .withColumnRenamed("previous", "before")
        .where("before.departure_time BETWEEN 1 AND arrival_time")
        .where("before.stop_id != '' AND stop_id != ''")
        .selectExpr(
            "route_id",
            "before.stop_id AS from_stop_id",
            "stop_id AS to_stop_id",
            "arrival_time - before.departure_time AS seconds",
            "double(arrival_delay) - before.arrival_delay AS gain",
        )
    )
    segment_key = ["route_id", "from_stop_id", "to_stop_id"]
    return (
        ranked_values(traversals, segment_key, "seconds", sums=["gain"])
        .groupBy(*segment_key)
        .agg(
            F.sum("n").alias("passages"),
            quantile("seconds", 0.5).alias("median_seconds"),
            quantile("seconds", 0.9).alias("p90_seconds"),
            (F.max("gain_total") / F.sum("n")).alias("mean_delay_gain"),
        )
    )


def worst_stops_by_route(
    trip_updates: DataFrame, stops: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` stops on each route that were most often skipped or served late."""
    affected_stops = (
        last_predictions(trip_updates)
        .where("route_id != '' AND stop_id != ''")
        .groupBy("route_id", "stop_id")
        .agg(
            count("*").alias("visits"),
            count_if(col("schedule_relationship") == "SKIPPED").alias("skipped"),
            count_if(expr(IS_SERVED) & (col("arrival_delay") > LATE_SECONDS)).alias(
                "late"
            ),
        )
        .where("skipped + late > 0")
    )
    order = [expr("skipped + late").desc(), "stop_id"]
    worst_stops = top_per_key(affected_stops, ["route_id"], order, top_n, "stop_rank")
    return with_min_lookup(worst_stops, stops, "stop_id", "stop_name").select(
        "route_id", "stop_rank", "stop_id", "stop_name", "visits", "skipped", "late"
    )


def knock_on_delays(
    trip_updates: DataFrame, trips: DataFrame, threshold: int = 120
) -> DataFrame:
    """Find runs that started late after the same vehicle's previous run ended late.

    A block is one vehicle's runs in a day, and late means a delay over ``threshold`` seconds.
    ``origin_trip_id`` identifies the first run in the delay chain, ``depth`` runs earlier.
    """
    runs = (
        get_observed_calls(trip_updates)
        .groupBy(*RUN_KEY)
        .agg(
            min_by("arrival_time", "stop_sequence").alias("started"),
            min_by("arrival_delay", "stop_sequence").alias("start_delay"),
            max_by("arrival_delay", "stop_sequence").alias("end_delay"),
        )
    )
    block_day_key = ["block_id", "start_date"]
    chains = with_islands(
        with_min_lookup(runs, trips, "trip_id", "block_id").where(
            "block_id IS NOT NULL"
        ),
        Series.by_number(block_day_key, "started", "trip_id"),
        lambda prev, run: (prev["end_delay"] > threshold)
        & (run["start_delay"] > threshold),
    )
    late_runs = materialize(
        chains.where(greatest("start_delay", "end_delay") > threshold), "delay-chains"
    )
    chain_key = [*block_day_key, "stretch_no"]
    origins = late_runs.groupBy(*chain_key).agg(
        F.min(struct("row_no", "trip_id")).alias("origin")
    )
    return (
        join_lookup(late_runs, origins, chain_key, "inner")
        .where("row_no > origin.row_no")
        .selectExpr(
            *RUN_KEY,
            "block_id",
            "start_delay",
            "end_delay",
            "origin.trip_id AS origin_trip_id",
            "row_no - origin.row_no AS depth",
        )
    )
