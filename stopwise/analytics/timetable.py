"""Scheduled calls, platforms, service dates and reports derived from the static timetable."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    weekday,
    when,
    year,
)

from stopwise.functions.geo import is_valid_position
from stopwise.functions.times import as_utc
from stopwise.functions.timetable import (
    calendar_date,
    clock_seconds,
    decimal_number,
    sequence_number,
)
from stopwise.operators.joins import join_lookup
from stopwise.operators.ordered import Series, with_nearest, with_row_numbers
from stopwise.operators.picks import first_per_key, min_row_per_key
from stopwise.operators.spatial import pairs_within
from stopwise.schemas import WEEKDAYS
from stopwise.session import materialize_and_measure

_RUNS_PER_TASK = 500_000


def trip_call_series() -> Series:
    """Return the series that orders each trip's :func:`get_scheduled_calls` by sequence number."""
    return Series.by_number(["trip_id"], "number")


def get_scheduled_calls(stop_times: DataFrame) -> DataFrame:
    """Return one call per trip and sequence ``number``, with ``arrival`` and ``departure`` seconds.

    Rows missing a trip, stop or sequence number are dropped. Duplicates are resolved by keeping
    the first row ordered by arrival time, departure time and stop id, with nulls last.
    """
    numbered = stop_times.withColumn("number", sequence_number("stop_sequence"))
    valid_calls = numbered.dropna(subset=["trip_id", "stop_id", "number"])
    order = [
        asc_nulls_last(name) for name in ("arrival_time", "departure_time", "stop_id")
    ]
    return first_per_key(valid_calls, ["trip_id", "number"], order).select(
        "trip_id",
        "number",
        "stop_id",
        clock_seconds("arrival_time").alias("arrival"),
        clock_seconds("departure_time").alias("departure"),
    )


def interpolate_stop_times(stop_times: DataFrame) -> DataFrame:
    """Fill missing times in :func:`get_scheduled_calls`, in seconds, and add ``time_source``.

    Times are ``given``, ``copied`` from the call's only valid time, linearly ``interpolated``
    between the nearest timed calls on either side (rounded down), or ``unknown``.
    """
    calls = with_nearest(
        get_scheduled_calls(stop_times),
        trip_call_series(),
        lambda call: coalesce(call["arrival"], call["departure"]).isNotNull(),
    )
    prev_time = coalesce("before.row.departure", "before.row.arrival")
    next_time = coalesce("after.row.arrival", "after.row.departure")
    offset = expr("row_no - before.row_no")
    total_steps = expr("after.row_no - before.row_no")
    estimate = prev_time + floor(
        try_divide((next_time - prev_time) * offset, total_steps)
    )
    return calls.withColumn("estimate", estimate).selectExpr(
        "trip_id",
        "number AS sequence_number",
        "stop_id",
        "coalesce(arrival, departure, estimate) AS arrival_seconds",
        "coalesce(departure, arrival, estimate) AS departure_seconds",
        """CASE WHEN arrival + departure IS NOT NULL THEN 'given'
            WHEN coalesce(arrival, departure) IS NOT NULL THEN 'copied'
            WHEN estimate IS NOT NULL THEN 'interpolated' ELSE 'unknown' END AS time_source""",
    )


def platforms(stops: DataFrame) -> DataFrame:
    """Return ``stop_id``, ``lat`` and ``lon`` for each platform with valid coordinates."""
    locations = stops.where(
        "stop_id IS NOT NULL AND coalesce(location_type, '0') = '0'"
    ).select(
        "stop_id",
        decimal_number("stop_lat").alias("lat"),
        decimal_number("stop_lon").alias("lon"),
    )
    return min_row_per_key(
        locations.where(is_valid_position()), ["stop_id"], ["lat", "lon"]
    )


def date_range(
    spark: SparkSession, first_day: date | str, last_day: date | str
) -> DataFrame:
    """Generate one ``service_date`` row per day from ``first_day`` to ``last_day``, inclusive."""
    first_day = as_utc(first_day).date()
    last_day = as_utc(last_day).date()
    offsets = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    day = date_add(lit(first_day), col("id").cast("int"))
    return offsets.select(day.alias("service_date"))


def get_active_services(
    calendars: DataFrame, exceptions: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return the distinct ``service_id`` and ``service_date`` pairs active on ``dates``.

    An exception that adds a date takes precedence. One that removes it only overrides the calendar.
    """
    key = ["service_id", "service_date"]
    periods = calendars.select(
        "service_id",
        calendar_date("start_date").alias("first_day"),
        calendar_date("end_date").alias("last_day"),
        array(*WEEKDAYS).alias("weekdays"),
    ).where("service_id IS NOT NULL AND first_day <= last_day")
    # Join on year to avoid exploding a calendar that runs until 9999 into one row per day.
    regular_dates = (
        periods.withColumn(
            "year", explode(sequence(year("first_day"), year("last_day")))
        )
        .join(dates.withColumn("year", year("service_date")), "year")
        .where("service_date BETWEEN first_day AND last_day")
        .where(get("weekdays", weekday("service_date")) == "1")
        .select(*key, lit("calendar").alias("exception_type"))
    )
    exception_dates = (
        exceptions.where("service_id IS NOT NULL AND exception_type IN ('1', '2')")
        .withColumn("service_date", calendar_date("service_date"))
        .join(dates, "service_date", "left_semi")
        .select(*regular_dates.columns)
    )
    is_active = expr("bool_or(exception_type = '1') OR bool_and(exception_type != '2')")
    services = (
        regular_dates.union(exception_dates)
        .groupBy(*key)
        .agg(is_active.alias("is_active"))
    )
    return services.where("is_active").select(*key)


def get_active_trips(trips: DataFrame, services: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``trip_id``, active ``service_date`` and ``columns``.

    Trips are repartitioned before the join fans them out by date. Without size statistics for
    ``services``, the planner would broadcast all trips to the single task holding the services.
    """
    day_count = approx_count_distinct("service_date")
    services, stats = materialize_and_measure(services, "services", days=day_count)
    valid_trips = trips.select("service_id", "trip_id", *columns).dropna()
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(valid_trips.count() * stats["days"] / _RUNS_PER_TASK), parallelism
    )
    partitioned = valid_trips.repartition(num_partitions, "trip_id")
    return partitioned.join(services, "service_id").drop("service_id").distinct()


def trip_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the ordered ``stop_ids`` for each distinct ``route_id`` and ``trip_id``."""
    stop_ids = sort_array(collect_list(struct("number", "stop_id")))["stop_id"]
    patterns = (
        get_scheduled_calls(stop_times)
        .groupBy("trip_id")
        .agg(stop_ids.alias("stop_ids"))
    )
    route_trips = trips.select("route_id", "trip_id").dropna().distinct()
    return join_lookup(route_trips, patterns, ["trip_id"], "inner")


def route_patterns(patterns: DataFrame) -> DataFrame:
    """Rank each route's distinct :func:`trip_patterns` by descending trip count."""
    pattern_counts = patterns.groupBy("route_id", "stop_ids").agg(
        count("*").alias("trip_count"), F.min("trip_id").alias("first_trip_id")
    )
    with_sort_key = pattern_counts.withColumn("rarity", -col("trip_count"))
    ranked = with_row_numbers(
        with_sort_key, ["route_id"], ["rarity", "first_trip_id"], "pattern_rank"
    )
    return ranked.select(
        "route_id", "pattern_rank", "stop_ids", "trip_count", "first_trip_id"
    )


def stop_frequency(
    trips: DataFrame, stop_times: DataFrame, services: DataFrame
) -> DataFrame:
    """Compute departure count, service span and longest headway per stop and date in ``services``.

    Departures are pre-aggregated per second before sorting, so even the busiest stop's window
    partition has at most one row per second of the service day.
    """
    departures = (
        stop_times.where("pickup_type IS DISTINCT FROM '1'")
        .select("trip_id", "stop_id", clock_seconds("departure_time").alias("second"))
        .dropna()
        .distinct()
    )
    stop_day_key = ["stop_id", "service_date"]
    by_second = departures.join(get_active_trips(trips, services), "trip_id").groupBy(
        *stop_day_key, "second"
    )
    prev_departure = lag("second").over(
        Window.partitionBy(*stop_day_key).orderBy("second")
    )
    gap = coalesce(col("second") - prev_departure, when(col("count") > 1, 0))
    return (
        by_second.count()
        .withColumn("gap", gap)
        .groupBy(*stop_day_key)
        .agg(
            F.sum("count").alias("departures"),
            F.min("second").alias("first_departure"),
            F.max("second").alias("last_departure"),
            F.max("gap").alias("longest_gap"),
        )
    )


def compute_peak_vehicles(
    trips: DataFrame, stop_times: DataFrame, services: DataFrame
) -> DataFrame:
    """Compute scheduled service time and peak concurrent trips per route and date.

    A running sum of net starts and ends per second avoids comparing trips pairwise and limits
    each window partition to one row per second of the service day.
    """
    times = [clock_seconds("arrival_time"), clock_seconds("departure_time")]
    trip_spans = (
        stop_times.groupBy("trip_id")
        .agg(
            F.min(least(*times)).alias("begins"), F.max(greatest(*times)).alias("ends")
        )
        .where("begins < ends")
    )
    route_day_key = ["route_id", "service_date"]
    deltas = (
        join_lookup(
            get_active_trips(trips, services, "route_id"),
            trip_spans,
            ["trip_id"],
            "inner",
        )
        .selectExpr(*route_day_key, "stack(2, begins, 1, ends, -1) AS (second, step)")
        .groupBy(*route_day_key, "second")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("starts"))
    )
    concurrent_trips = F.sum("net").over(
        Window.partitionBy(*route_day_key).orderBy("second")
    )
    return (
        deltas.withColumn("under_way", concurrent_trips)
        .groupBy(*route_day_key)
        .agg(
            F.sum("starts").alias("trip_count"),
            expr("-sum(net * second)").alias("service_seconds"),
            F.max("under_way").alias("peak_trips"),
            expr("max_by(second, (under_way, -second))").alias("peak_at"),
        )
    )


def find_walking_transfers(stops: DataFrame, max_metres: float = 250) -> DataFrame:
    """Find pairs of platforms within ``max_metres`` of each other for walking transfers."""
    return pairs_within(platforms(stops), "stop_id", max_metres)
