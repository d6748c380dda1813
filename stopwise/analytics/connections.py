"""Reliability of scheduled connections between routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    sequence,
    shiftright,
    when,
)

from stopwise.analytics.observations import IS_SERVED, last_predictions
from stopwise.functions.times import midnight_epoch
from stopwise.functions.timetable import calendar_date, clock_seconds, sequence_number
from stopwise.operators.joins import join_lookup
from stopwise.operators.ordered import with_recent
from stopwise.session import materialize

# Arrivals are joined to departures in time buckets of 2^8 seconds.
_SPAN_BITS = 8


def missed_connections(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    transfer_seconds: int = 60,
    max_wait: int = 900,
) -> DataFrame:
    """Compute total connections, missed connections and mean wait per stop and route pair.

    An arrival connects to each other route's first departure scheduled between
    ``transfer_seconds`` and ``max_wait`` seconds after it. The connection is missed if the actual
    wait was under ``transfer_seconds``.

    Each departure is the first available one for a range of scheduled arrival times, and a route's
    ranges don't overlap. The range join is keyed on stop and time bucket, so even at a hub it
    returns only the connections and avoids skew by spreading rows across the day's buckets.
    """
    visits = materialize(_get_scheduled_visits(trip_updates, stop_times), "visits")
    partition_cols = ["stop_id", "to_route_id"]
    departures = (
        visits.where("departure_time > 0 AND due_out IS NOT NULL")
        .groupBy("stop_id", col("route_id").alias("to_route_id"), "due_out")
        .agg(F.min("departure_time").alias("departure_time"))
        .transform(
            with_recent,
            partition_cols,
            ["due_out"],
            max_wait,
            col("due_out"),
            "due_before",
        )
    )
    range_start = greatest(
        col("due_out") - max_wait, col("due_before") - transfer_seconds + 1
    )
    range_end = col("due_out") - transfer_seconds
    buckets = explode(
        sequence(shiftright(range_start, _SPAN_BITS), shiftright(range_end, _SPAN_BITS))
    )
    arrivals = (
        visits.where("arrival_time > 0")
        .groupBy(
            "stop_id", col("route_id").alias("from_route_id"), "due_in", "arrival_time"
        )
        .agg(count("*").alias("visits"))
        .withColumn("span", shiftright("due_in", _SPAN_BITS))
    )
    wait = expr("departure_time - arrival_time")
    visit_count = col("visits")
    return (
        arrivals.join(departures.withColumn("span", buckets), ["stop_id", "span"])
        .where(
            col("due_in").between(range_start, range_end)
            & expr("from_route_id != to_route_id")
        )
        .groupBy("stop_id", "from_route_id", "to_route_id")
        .agg(
            F.sum(visit_count).alias("connections"),
            F.sum(when(wait < transfer_seconds, visit_count).otherwise(0)).alias(
                "missed"
            ),
            (F.sum(wait.cast("double") * visit_count) / F.sum(visit_count)).alias(
                "mean_wait"
            ),
        )
    )


def _get_scheduled_visits(trip_updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return each served call's latest prediction, with ``due_in``/``due_out`` in epoch seconds."""
    schedule = stop_times.groupBy(
        "trip_id", sequence_number("stop_sequence").alias("stop_sequence")
    )
    schedule = schedule.agg(
        F.min(clock_seconds("arrival_time")).alias("due_in"),
        F.min(clock_seconds("departure_time")).alias("due_out"),
    )
    served_calls = last_predictions(trip_updates).where(IS_SERVED)
    served_calls = served_calls.where("route_id != '' AND stop_id != ''")
    midnight = midnight_epoch(calendar_date("start_date"))
    return join_lookup(
        served_calls, schedule, ["trip_id", "stop_sequence"], "inner"
    ).select(
        *("stop_id", "route_id", "arrival_time", "departure_time"),
        *(
            (midnight + col(time_col)).alias(time_col)
            for time_col in ("due_in", "due_out")
        ),
    )
