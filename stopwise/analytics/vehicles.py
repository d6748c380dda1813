"""Reports on vehicle positions, movement and occupancy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    nullif,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from stopwise.analytics.observations import (
    REPORT_KEY,
    get_valid_vehicle_fixes,
    deduplicate_vehicle_reports,
)
from stopwise.analytics.timetable import platforms
from stopwise.functions.feed import OCCUPANCY
from stopwise.functions.geo import metres_between
from stopwise.functions.times import MICROS_PER_SECOND, epoch_date, epoch_hour, utc_date
from stopwise.functions.timetable import whole_number
from stopwise.operators.joins import join_lookup
from stopwise.operators.ordered import Series, with_previous, with_recent, with_islands
from stopwise.operators.picks import first_per_key
from stopwise.operators.spatial import nearest_within

# Maximum plausible vehicle speed, in metres per second.
MAX_SPEED = 60

# Maximum gap between consecutive reports. Movement can't be inferred across longer gaps.
CONTACT_SECONDS = 300

# An inactivity gap of at least this length ends a session.
SESSION_GAP_SECONDS = 600

# The feeds of one poll are fetched within the shortest polling interval of each other.
POLL_SECONDS = 15

SEATED = OCCUPANCY.names[:3]
CROWDED = OCCUPANCY.names[3:6]


def vehicle_freshness(positions: DataFrame, stale_seconds: int = 90) -> DataFrame:
    """Summarize report age at fetch time per vehicle and day."""
    timestamp = when(col("timestamp") > 0, col("timestamp"))
    age = unix_seconds("fetched_at") - timestamp
    return positions.groupBy(
        "vehicle_id", utc_date("fetched_at").alias("fetch_date")
    ).agg(
        count("*").alias("row_count"),
        count_if(timestamp.isNull()).alias("untimed"),
        count_distinct(timestamp).alias("reports"),
        count_if(age > stale_seconds).alias("stale"),
        count_if(age < 0).alias("ahead"),
        avg(age).alias("mean_age"),
        F.max(age).alias("max_age"),
    )


def position_jumps(positions: DataFrame) -> DataFrame:
    """Find GPS fixes whose implied speed from the vehicle's previous fix exceeds ``MAX_SPEED``."""
    fixes = get_valid_vehicle_fixes(positions).select(*REPORT_KEY, "lat", "lon")
    return (
        with_previous(fixes, Series.by_number(["vehicle_id"], "timestamp"))
        .select(
            *fixes.columns,
            col("previous.timestamp").alias("previous_timestamp"),
            _metres_from_previous().alias("metres"),
        )
        .where(expr("metres / (timestamp - previous_timestamp)") > MAX_SPEED)
    )


def vehicle_daily_distance(positions: DataFrame) -> DataFrame:
    """Sum distance and time per vehicle and day, excluding reporting gaps and position jumps."""
    legs = with_recent(
        get_valid_vehicle_fixes(positions),
        keys=["vehicle_id"],
        order=["timestamp"],
        reach=CONTACT_SECONDS,
        value=struct("timestamp", "lat", "lon"),
        name="previous",
    ).select(
        "vehicle_id",
        epoch_date("timestamp").alias("travel_date"),
        _metres_from_previous().alias("metres"),
        expr("timestamp - previous.timestamp").alias("seconds"),
    )
    return (
        legs.where(expr("metres / seconds") <= MAX_SPEED)
        .groupBy("vehicle_id", "travel_date")
        .agg(
            count("*").alias("legs"),
            F.sum("metres").alias("metres"),
            F.sum("seconds").alias("seconds"),
        )
    )


def vehicle_stop_visits(positions: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Group a vehicle's consecutive ``STOPPED_AT`` reports for the same call into stop visits."""
    call_key = ["trip_id", "current_stop_sequence"]
    stopped_at = when(
        expr("current_status = 'STOPPED_AT' AND trip_id != ''"), struct(*call_key)
    )
    islands = with_islands(
        deduplicate_vehicle_reports(positions).select(
            *REPORT_KEY, stopped_at.alias("call")
        ),
        Series.by_number(["vehicle_id"], "timestamp"),
        lambda prev, report: (prev["call"] == report["call"])
        & (report["timestamp"] - prev["timestamp"] <= CONTACT_SECONDS),
    )
    visits = (
        islands.where("call IS NOT NULL")
        .select(*REPORT_KEY, "stretch_no", "call.*")
        .groupBy("vehicle_id", "stretch_no", *call_key)
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            (F.max("timestamp") - F.min("timestamp")).alias("dwell_seconds"),
            count("*").alias("reports"),
        )
    )
    numbered = stop_times.withColumn(
        "current_stop_sequence", whole_number("stop_sequence")
    )
    stops = numbered.groupBy(*call_key).agg(F.min("stop_id").alias("stop_id"))
    return join_lookup(visits, stops, call_key).select(
        "vehicle_id",
        "first_timestamp",
        *call_key,
        "stop_id",
        "dwell_seconds",
        "reports",
    )


def with_nearest_stop(
    positions: DataFrame, stops: DataFrame, max_metres: float = 100
) -> DataFrame:
    """Add the nearest platform within ``max_metres`` to each GPS fix, or nulls if there is none."""
    fixes = get_valid_vehicle_fixes(positions)
    return nearest_within(fixes, REPORT_KEY, platforms(stops), "stop_id", max_metres)


def speed_grid(positions: DataFrame, slow_speed: float = 8) -> DataFrame:
    """Aggregate speeds between stops by 0.01-degree grid cell and hour of day."""
    moving = get_valid_vehicle_fixes(positions).where(
        (col("current_status") != "STOPPED_AT") & col("speed").between(0, MAX_SPEED)
    )
    return moving.groupBy(
        floor(col("lat") * 100).alias("cell_lat"),
        floor(col("lon") * 100).alias("cell_lon"),
        epoch_hour("timestamp").alias("hour_of_day"),
    ).agg(
        count("*").alias("fixes"),
        count_distinct("vehicle_id").alias("vehicles"),
        avg("speed").alias("mean_speed"),
        avg((col("speed") < slow_speed).cast("double")).alias("slow_share"),
    )


def route_crowding(positions: DataFrame) -> DataFrame:
    """Count vehicle reports by occupancy level per route and hour of day."""
    status = col("occupancy_status")
    seated = count_if(status.isin(*SEATED))
    crowded = count_if(status.isin(*CROWDED))
    return (
        deduplicate_vehicle_reports(positions)
        .groupBy("route_id", epoch_hour("timestamp").alias("hour_of_day"))
        .agg(
            count("*").alias("reports"),
            seated.alias("seated"),
            crowded.alias("crowded"),
            count_if(status.isNull()).alias("unreported"),
            (count(status) - seated - crowded).alias("other_status"),
            try_divide(crowded, seated + crowded).alias("crowded_share"),
        )
    )


def join_positions_to_delays(
    positions: DataFrame, trip_updates: DataFrame, max_age_seconds: int = 120
) -> DataFrame:
    """Join each report to its trip's latest delay and next stop, up to ``max_age_seconds`` old.

    This as-of join unions and sorts both inputs into one timeline to avoid a many-to-many join.
    """
    next_stops = first_per_key(
        trip_updates.where("trip_id != '' AND arrival_time > 0"),
        ["trip_id", "fetched_at"],
        ["stop_sequence", desc("arrival_delay"), "stop_id"],
    ).selectExpr(
        "trip_id", "fetched_at", "struct(fetched_at, stop_id, arrival_delay) AS news"
    )
    reports = deduplicate_vehicle_reports(positions).select(
        *REPORT_KEY, "trip_id", "fetched_at"
    )
    timeline = reports.unionByName(next_stops, allowMissingColumns=True).withColumns(
        {
            "second": unix_seconds("fetched_at"),
            "is_report": isnull("news"),
            # Reports without a trip never match, so salt them by vehicle id to avoid skew.
            "spread": when(col("trip_id") == "", col("vehicle_id")),
        }
    )
    enriched = with_recent(
        timeline,
        keys=["trip_id", "spread"],
        order=["second", "fetched_at", "is_report"],
        reach=max_age_seconds,
        value=col("news"),
        name="known",
    )
    age = unix_micros("fetched_at") - unix_micros("known.fetched_at")
    latest_update = when(age <= max_age_seconds * MICROS_PER_SECOND, col("known"))
    return enriched.where("is_report").select(
        *reports.columns,
        latest_update["fetched_at"].alias("update_fetched_at"),
        latest_update["stop_id"].alias("next_stop_id"),
        latest_update["arrival_delay"].alias("arrival_delay"),
    )


def vehicle_sessions(reports: DataFrame) -> DataFrame:
    """Sessionize each vehicle's reports, given distinct rows of vehicle, timestamp and trip."""
    sessionized = with_islands(
        reports,
        Series.by_number(["vehicle_id"], "timestamp", "trip_id"),
        lambda prev, report: report["timestamp"] - prev["timestamp"]
        < SESSION_GAP_SECONDS,
    )
    return (
        sessionized.groupBy("vehicle_id", "stretch_no")
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            count_distinct("timestamp").alias("reports"),
            count_distinct(nullif("trip_id", lit(""))).alias("trips"),
        )
        .drop("stretch_no")
    )


def join_trips_to_vehicles(polls: DataFrame, positions: DataFrame) -> DataFrame:
    """Left join each trip's polls to the vehicles reported on it within the next ``POLL_SECONDS``.

    Both inputs are distinct rows of ``trip_id`` and ``fetched_at``, the second with ``vehicle_id``.
    The join key includes a time bucket to avoid a Cartesian product within each trip.
    """
    tolerance = POLL_SECONDS * MICROS_PER_SECOND
    time_bucket = floor(unix_seconds("fetched_at") / POLL_SECONDS)
    trip_polls = polls.select(
        "trip_id",
        col("fetched_at").alias("update_fetched_at"),
        time_bucket.alias("span"),
    )
    vehicles = positions.select(
        col("trip_id").alias("vehicle_trip"),
        "vehicle_id",
        col("fetched_at").alias("position_fetched_at"),
        explode(array(time_bucket - 1, time_bucket)).alias("vehicle_span"),
    )
    lag = unix_micros("position_fetched_at") - unix_micros("update_fetched_at")
    same_poll = expr("trip_id = vehicle_trip AND span = vehicle_span") & lag.between(
        0, tolerance - 1
    )
    return trip_polls.join(vehicles, same_poll, "left").select(
        "trip_id", "update_fetched_at", "vehicle_id", "position_fetched_at"
    )


def _metres_from_previous() -> Column:
    return metres_between("previous.lat", "previous.lon", "lat", "lon")
