"""Detect periods when a route performed far below its baseline without an active alert.

Every route gets a row for every hour in which the log was polled, whether or not it ran, so an
early finish, a late start or a missing day appears as hours with zero calls. Each hour is compared
with the same hour on the route's other days of the same type, so overnight breaks and regular
non-service days are not anomalies. Collector outages produce no rows.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from stopwise.analytics.observations import get_observed_calls
from stopwise.functions.times import SECONDS_PER_HOUR, epoch_date
from stopwise.models.scoring import ScoredPredictions
from stopwise.operators.ordered import Series, with_islands
from stopwise.operators.quantiles import quantile, ranked_values
from stopwise.session import materialize, materialize_and_measure

_ROUTE_KEY = ["table_name", "route_id"]
_ROUTE_HOUR_KEY = [*_ROUTE_KEY, "hour"]
_BASELINE_KEY = [*_ROUTE_KEY, "day_type", "hour_of_day"]

# Unambiguous cases used to evaluate the flags.
_CLEAR_CASE_CONDITIONS = {
    "late": "NOT covered AND usual_calls >= 8 AND median_delay > usual_delay + 600",
    "sparse": "NOT covered AND usual_calls >= 8 AND calls < usual_calls / 4 AND fully_polled",
    "normal": """abs(calls - usual_calls) <= usual_calls / 4
        AND (median_delay IS NULL OR abs(median_delay - usual_delay) <= 120)""",
}


class Disruptions(NamedTuple):
    """Classified route ``hours``, their baselines (``norms``) and flagged periods (``spells``)."""

    hours: ScoredPredictions
    norms: DataFrame
    spells: DataFrame


def detect_unannounced_disruptions(
    logs: dict[str, DataFrame],
    alerts: DataFrame,
    alert_spans: DataFrame | None = None,
    late_seconds: int = 600,
    reduction_factor: float = 3.0,
) -> Disruptions:
    """Flag anomalous route-hours, separately for each of the named prediction ``logs``.

    An hour is ``delayed`` if its median delay (uncapped) exceeds the baseline by more than
    ``late_seconds``, unless both its actual and baseline call counts are at most two. It is
    ``thinned`` if it was fully polled and calls fell below the baseline divided by
    ``reduction_factor``, with a statistically significant drop. It is ``flagged`` if either holds
    and it isn't ``covered``, meaning that an alert span for the route overlaps it or an alert was
    last seen in it. Alerts without a route are ignored.
    """
    hourly_dfs = [_aggregate_route_hours(name, log) for name, log in logs.items()]
    hours, hour_range = materialize_and_measure(
        reduce(DataFrame.union, hourly_dfs),
        "route-hours",
        first=F.min("hour"),
        last=F.max("hour"),
    )
    hours = hours.join(
        _alerted_hours(alerts, alert_spans, **hour_range), ["route_id", "hour"], "left"
    )
    hours = _with_leave_one_out_median(
        _with_leave_one_out_median(hours, "calls", "usual_calls"),
        "median_delay",
        "usual_delay",
    )

    calls = col("calls")
    baseline = col("usual_calls")
    is_late = col("median_delay") > col("usual_delay") + late_seconds
    # The standard deviation of a count is roughly its square root (Poisson).
    is_reduced = (reduction_factor * calls < baseline) & (
        baseline - calls > 2 * sqrt(baseline)
    )
    flags = {
        "covered": col("covered"),
        "delayed": is_late & (greatest(calls, baseline) > 2),
        "thinned": is_reduced & col("fully_polled"),
    }
    classified = hours.withColumns(
        {name: flag.eqNullSafe(True) for name, flag in flags.items()}
    )
    classified = classified.withColumn(
        "flagged", expr("(delayed OR thinned) AND NOT covered")
    )
    classified = materialize(
        classified.withColumn("hour_start", _hour_to_timestamp(col("hour"))),
        "judged-hours",
    )
    flag_rates = {
        f"{name}_flagged": avg(when(expr(condition), col("flagged").cast("int")))
        for name, condition in _CLEAR_CASE_CONDITIONS.items()
    }
    return Disruptions(
        ScoredPredictions(classified, flag_rates),
        _compute_baselines(classified),
        _merge_flagged_hours(classified.where("flagged")),
    )


def _aggregate_route_hours(table_name: str, log: DataFrame) -> DataFrame:
    """Compute ``calls``, ``median_delay`` and mean ``headway`` per route for every polled hour."""
    quarter = floor(unix_seconds("fetched_at") / (SECONDS_PER_HOUR // 4)).alias(
        "quarter"
    )
    route_quarters = log.select("route_id", quarter).distinct()
    days_sql = "collect_set(floor(quarter / 96))"
    route_quarters, stats = materialize_and_measure(
        route_quarters, "polled-quarters", days=expr(days_sql)
    )
    polled = route_quarters.groupBy(floor(col("quarter") / 4).alias("hour"))
    polled = polled.agg((count_distinct("quarter") == 4).alias("fully_polled"))
    routes = route_quarters.where("route_id != ''").select("route_id").distinct()
    route_days = routes.withColumn(
        "day", explode(lit(stats["days"]).cast("array<long>"))
    )
    hour_spine = route_days.join(
        polled.withColumn("day", floor(col("hour") / 24)), "day"
    )

    hour = floor(col("arrival_time") / SECONDS_PER_HOUR).alias("hour")
    keys = _ROUTE_HOUR_KEY[1:]
    calls = get_observed_calls(log).select("route_id", hour, "stop_id", "arrival_delay")
    calls = materialize(calls, "calls")
    median = quantile("arrival_delay", 0.5).alias("median_delay")
    delays = ranked_values(calls, keys, "arrival_delay").groupBy(keys).agg(median)
    headway = SECONDS_PER_HOUR * count_distinct("stop_id") / count("*")
    counts = calls.groupBy(keys).agg(
        count("*").alias("calls"), headway.alias("headway")
    )
    weekday = F.weekday(epoch_date(col("hour") * SECONDS_PER_HOUR))
    return (
        hour_spine.join(counts, keys, "left")
        .join(delays, keys, "left")
        .select(
            lit(table_name).alias("table_name"),
            *keys,
            lit(["weekday"] * 5 + ["saturday", "sunday"])[weekday].alias("day_type"),
            pmod("hour", 24).alias("hour_of_day"),
            "fully_polled",
            zeroifnull("calls").alias("calls"),
            "median_delay",
            "headway",
        )
    )


def _with_leave_one_out_median(
    hours: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the median of ``value_col`` over the baseline group's other rows, if it has at least two.

    Excluding a value shifts the median by at most one rank, so the three middle values are enough.
    """
    window = Window.partitionBy(_BASELINE_KEY)
    row_number = col("_place")
    non_null_count = col("_known")
    ranked = hours.withColumns(
        {
            "_place": F.row_number().over(window.orderBy(asc_nulls_last(value_col))),
            "_known": count(value_col).over(window),
        }
    )
    mid_rank = floor(non_null_count / 2)
    other_count = non_null_count - isnotnull(value_col).cast("int")
    mid_values = [
        F.max(when(row_number == mid_rank + k, col(value_col))).over(window)
        for k in range(3)
    ]

    def get_nth_other(rank: Column) -> Column:
        return get(
            array(*mid_values),
            (rank + (row_number <= rank).cast("int") - mid_rank).cast("int"),
        )

    median = (
        get_nth_other(floor((other_count + 1) / 2))
        + get_nth_other(floor(other_count / 2) + 1)
    ) / 2
    baseline = when(count("*").over(window) > 2, when(other_count > 0, median))
    return ranked.withColumn(output_col, baseline).drop("_place", "_known")


def _alerted_hours(
    alerts: DataFrame, spans: DataFrame | None, first: int | None, last: int | None
) -> DataFrame:
    """Return each ``route_id`` and ``hour`` from ``first`` to ``last`` that had an active alert."""
    intervals = alerts.selectExpr(
        "route_id", "fetched_at AS first_seen", "fetched_at AS last_seen"
    )
    if spans is not None:
        intervals = intervals.union(
            spans.select(*intervals.columns).where("first_seen <= last_seen")
        )
    start, end = (
        floor(unix_seconds(column) / SECONDS_PER_HOUR)
        for column in intervals.columns[1:]
    )
    start = greatest(start, lit(first))
    end = least(end, lit(last))
    active_hour = explode(when(start <= end, sequence(start, end))).alias("hour")
    return (
        intervals.select("route_id", active_hour)
        .distinct()
        .withColumn("covered", lit(True))
    )


def _compute_baselines(hours: DataFrame) -> DataFrame:
    """Compute median calls, delay and headway in seconds by route, day type and hour of day."""
    metrics = {"calls": "calls", "delay": "median_delay", "headway": "headway"}
    medians = [
        F.median(column).alias(f"usual_{name}") for name, column in metrics.items()
    ]
    return hours.groupBy(_BASELINE_KEY).agg(count("*").alias("days"), *medians)


def _merge_flagged_hours(flagged: DataFrame) -> DataFrame:
    """Merge consecutive flagged hours into periods, each with a ``symptom`` and summary metrics."""
    islands = with_islands(
        flagged,
        Series.by_number(_ROUTE_KEY, "hour"),
        lambda prev, curr: curr["hour"] == prev["hour"] + 1,
    )
    symptoms = when(bool_or("delayed"), "delay"), when(bool_or("thinned"), "headway")
    periods = islands.groupBy(*_ROUTE_KEY, "stretch_no").agg(
        _hour_to_timestamp(F.min("hour")).alias("started_at"),
        _hour_to_timestamp(F.max("hour") + 1).alias("ended_at"),
        concat_ws(" and ", *symptoms).alias("symptom"),
        F.sum("calls").alias("calls"),
        F.sum("usual_calls").alias("usual_calls"),
        F.max(col("median_delay") - col("usual_delay")).alias("worst_excess_delay"),
    )
    return periods.drop("stretch_no")


def _hour_to_timestamp(hour: Column) -> Column:
    return timestamp_seconds(hour * SECONDS_PER_HOUR)
