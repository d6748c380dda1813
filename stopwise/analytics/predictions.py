"""Prediction reports: departure boards, revision history, accuracy and delay statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    unix_seconds,
    when,
)

from stopwise.analytics.observations import (
    CALL_KEY,
    IS_ARRIVAL,
    IS_DATED_RUN,
    IS_SERVED,
    LATE_SECONDS,
    RUN_KEY,
    get_observed_calls,
)
from stopwise.operators.joins import join_lookup, with_min_lookup
from stopwise.operators.lookups import latest_cycle
from stopwise.operators.ordered import (
    SLICE_WIDTH,
    Series,
    aggregate_value_islands,
    with_islands,
)
from stopwise.operators.picks import first_per_key, greatest_per_key, top_per_key

_PREDICTION_COLUMNS = [
    "stop_id",
    "arrival_time",
    "arrival_delay",
    "departure_time",
    "schedule_relationship",
]


def departure_boards(
    trip_updates: DataFrame, trips: DataFrame, stops: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the next ``top_n`` departures at each stop from the latest polling cycle."""
    now = unix_seconds("fetched_at")
    upcoming = (
        latest_cycle(trip_updates)
        .where(f"trip_id != '' AND stop_id != '' AND {IS_SERVED}")
        .where(col("departure_time") >= now)
    )
    deduplicated = first_per_key(
        upcoming, ["stop_id", *RUN_KEY], ["departure_time", "route_id"]
    )
    boards = top_per_key(
        deduplicated, ["stop_id"], ["departure_time", *RUN_KEY], top_n, "slot"
    )
    boards = with_min_lookup(boards, stops, "stop_id", "stop_name")
    return with_min_lookup(boards, trips, "trip_id", "trip_headsign").select(
        "stop_id",
        "slot",
        "stop_name",
        "trip_id",
        "route_id",
        "trip_headsign",
        "departure_time",
        (col("departure_time") - now).alias("seconds_to_go"),
    )


def prediction_revisions(trip_updates: DataFrame) -> DataFrame:
    """Collapse consecutive polls with the same prediction for a call into one row per revision.

    The input is shuffled once, by call key and time bucket. Deduplicating each poll and comparing
    it with the previous one both reuse that partitioning and share a single sort.
    """
    time_bucket = coalesce(floor(unix_seconds("fetched_at") / SLICE_WIDTH), lit(0))
    partitioned = (
        trip_updates.where(
            "trip_id != '' AND start_date IS NOT NULL AND stop_sequence IS NOT NULL"
        )
        .withColumn("period", time_bucket)
        .repartition(*CALL_KEY, "period")
    )
    poll_key = [*CALL_KEY, "period", "fetched_at"]
    polls = greatest_per_key(partitioned, poll_key, [])
    revisions = aggregate_value_islands(
        polls.select(*poll_key, struct(*_PREDICTION_COLUMNS).alias("says")),
        Series(CALL_KEY, ["fetched_at"], col("period")),
        "says",
    )
    return revisions.selectExpr(
        *CALL_KEY,
        "stretch_no AS revision",
        "says.*",
        "first AS first_seen",
        "last AS last_seen",
        "rows AS polls",
    )


def prediction_accuracy(
    trip_updates: DataFrame, horizon_minutes: int = 15
) -> DataFrame:
    """Compute errors relative to the final prediction, per route and lead time in minutes."""
    final_predictions = get_observed_calls(trip_updates).selectExpr(
        *CALL_KEY, "route_id", "fetched_at AS settled_at", "arrival_time AS arrived"
    )
    predictions = (
        trip_updates.where(f"{IS_DATED_RUN} AND arrival_time > 0")
        .select(*CALL_KEY, "fetched_at", "arrival_time")
        .distinct()
    )
    lead_time = floor(
        (col("arrival_time").cast("double") - unix_seconds("fetched_at")) / 60
    )
    minutes_ahead = greatest(lit(0), least(lead_time, lit(horizon_minutes)))
    error = col("arrival_time") - col("arrived")
    return (
        join_lookup(predictions, final_predictions, CALL_KEY, "inner")
        .where("fetched_at < settled_at")
        .groupBy("route_id", minutes_ahead.alias("minutes_ahead"))
        .agg(
            count("*").alias("predictions"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            count_if(F.abs(error) <= 30).alias("within_30"),
        )
    )


def delay_readings(delays: DataFrame) -> DataFrame:
    """Return the maximum predicted ``arrival_delay`` per run and poll."""
    return delays.groupBy(*RUN_KEY, "fetched_at").agg(
        F.max("arrival_delay").alias("arrival_delay")
    )


def delay_incidents(
    delays: DataFrame, opens_above: int = LATE_SECONDS, closes_at: int = 240
) -> DataFrame:
    """Find intervals from a run's delay exceeding ``opens_above`` until it drops to ``closes_at``.

    The :func:`delay_readings`, one per poll, are split into islands after each reading at or below
    ``closes_at``, so an island contains at most one incident.
    """
    readings = delay_readings(delays).withColumnRenamed("arrival_delay", "delay")
    islands = with_islands(
        readings,
        Series.by_time(RUN_KEY, "fetched_at"),
        lambda prev, _: prev["delay"] > closes_at,
    )
    is_late = col("delay") > opens_above
    is_recovered = col("delay") <= closes_at
    row_no = col("row_no")
    fetched_at = col("fetched_at")
    return (
        islands.groupBy(*RUN_KEY, "stretch_no")
        .agg(
            F.min(when(is_late, fetched_at)).alias("opened_at"),
            F.max(when(is_recovered, fetched_at)).alias("closed_at"),
            (
                F.max(when(~is_recovered, row_no)) - F.min(when(is_late, row_no)) + 1
            ).alias("readings"),
            F.max("delay").alias("peak_delay"),
        )
        .where("opened_at IS NOT NULL")
        .drop("stretch_no")
    )


def approx_delay_quantiles(trip_updates: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate delay percentiles per route, plus an overall rollup row with a null ``route_id``.

    Each estimate is an observed delay with a relative rank error of at most ``1 / accuracy``.
    Only small sketches are shuffled, regardless of how many rows a route has.
    """
    estimates = (
        trip_updates.where(IS_ARRIVAL)
        .rollup("route_id")
        .agg(
            count("*").alias("predictions"),
            percentile_approx("arrival_delay", [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
    )
    return estimates.selectExpr(
        "route_id", "predictions", "p[0] p50", "p[1] p90", "p[2] p99"
    )
