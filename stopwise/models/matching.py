"""Match vehicles to scheduled trips based on their GPS fixes.

Each fix is equi-joined to nearby stop-to-stop segments on spatial grid cells, then to the trip legs
that use those segments on time-of-day slots. Its position along a leg implies a delay for that run.
A candidate run's evidence score is higher when the fix is close to the segment, matches its heading
and implies a plausible delay, with a bonus if the vehicle has served the trip or route before. Each
fix is then assigned the run with the best score over a sliding time window, since only the correct
run implies a consistent delay.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    date_sub,
    desc,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    least,
    lit,
    log,
    nanvl,
    pmod,
    radians,
    sequence,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from stopwise.analytics.observations import REPORT_KEY, get_valid_vehicle_fixes
from stopwise.analytics.timetable import (
    get_active_services,
    interpolate_stop_times,
    platforms,
)
from stopwise.functions.geo import metres_between, nearest_on_segment
from stopwise.functions.times import SECONDS_PER_DAY, as_utc, epoch_date
from stopwise.functions.timetable import clock_seconds
from stopwise.models.scoring import ScoredPredictions
from stopwise.operators.ordered import Series, with_previous
from stopwise.operators.picks import first_per_key
from stopwise.operators.spatial import near_segments
from stopwise.session import materialize

_RUN = ["trip_id", "service_date"]
_WAY = ["from_stop_id", "stop_id"]

# The number of time slots per day must fit in a 64-bit mask.
_SLOT_SECONDS = 3600
_CONTEXT_SECONDS = 240

# Upper bound on vehicle speed, in metres per second.
_TOP_SPEED = 120

# Maximum number of days a scheduled time can extend past its service date.
_LONGEST_CLOCK_DAYS = 42

# Evidence is on a natural log scale: the score of a perfect fix, then the deviations that cost 1.
_FULL_EVIDENCE = 8.0
_OFF_LINE_METRES = 60
_EARLY_SECONDS = 100
_LATE_SECONDS = 400
_UNSTEADY_SECONDS = 60

# Penalty for an opposite heading, and bonus for each of a previously served trip and route.
_WRONG_WAY = 6.0
_HABIT = 2.0


def match_vehicles_to_trips(
    positions: DataFrame,
    timetable: Mapping[str, DataFrame],
    calendars: DataFrame,
    exceptions: DataFrame,
    first_day: date | str,
    radius_metres: float = 250,
    delay_range: tuple[int, int] = (-600, 2400),
) -> ScoredPredictions:
    """Return each fix from ``first_day`` on with its reported ``trip_id`` and ``matched_trip_id``.

    The match is null if no active trip passes within ``radius_metres`` with a delay in
    ``delay_range``. Matching uses only the timestamps, positions, bearings and speeds of these
    fixes. Ties are broken by lowest trip id. The metrics count the fixes whose missing trip was
    filled in, and measure accuracy on fixes within 200 metres and ten minutes of a scheduled call
    of their reported trip on ``first_day``.
    """
    start = as_utc(first_day)
    fixes = materialize(get_valid_vehicle_fixes(positions), "fixes")
    in_period = col("timestamp") >= start.timestamp()
    target_fixes = fixes.where(in_period).select(
        *REPORT_KEY, "lat", "lon", "bearing", "speed"
    )
    stop_locations = materialize(platforms(timetable["stops"]), "platforms")
    trips = timetable["trips"].select("trip_id", "route_id", "service_id").distinct()
    services = materialize(
        get_active_services(
            calendars, exceptions, _candidate_service_dates(target_fixes)
        ),
        "services",
    )

    legs = materialize(
        _build_scheduled_legs(timetable["stop_times"], stop_locations).join(
            trips, "trip_id"
        ),
        "legs",
    )
    candidates = _find_candidate_matches(target_fixes, legs, radius_metres, delay_range)
    candidates = candidates.join(services, ["service_id", "service_date"], "semi")
    # Prune candidates that can't reach a positive score even with both history bonuses.
    candidates = candidates.where(col("evidence") + _HABIT + _HABIT > 0)
    # Join on trip_id last so the windows over each vehicle's runs can reuse the partitioning.
    for join_key in ("route_id", "trip_id"):
        history = fixes.where(~in_period).select(
            "vehicle_id", join_key, lit(_HABIT).alias("habit")
        )
        candidates = candidates.join(
            history.distinct(), ["vehicle_id", join_key], "left"
        )
        candidates = candidates.withColumn(
            "evidence", expr("evidence + nvl(habit, 0)")
        ).drop("habit")
    matches = _select_best_runs(candidates).select(
        *REPORT_KEY, col("trip_id").alias("matched_trip_id")
    )

    active_trips = trips.join(
        services.where(col("service_date") == start.date()), "service_id"
    )
    scheduled_arrival = clock_seconds("arrival_time") + int(start.timestamp())
    calls = (
        timetable["stop_times"]
        .join(active_trips, "trip_id", "left_semi")
        .join(stop_locations, "stop_id")
    )
    calls = calls.select(
        "trip_id", scheduled_arrival.alias("due"), struct("lat", "lon").alias("stop")
    )
    is_near_stop = metres_between("lat", "lon", "stop.lat", "stop.lon") <= 200
    eval_fixes = fixes.where(in_period).join(calls, "trip_id")
    eval_fixes = eval_fixes.where("timestamp BETWEEN due - 600 AND due + 600").where(
        is_near_stop
    )
    eval_fixes = eval_fixes.select(*REPORT_KEY, lit(True).alias("is_scored")).distinct()

    reported_trips = fixes.where(in_period).select(*REPORT_KEY, "trip_id")
    predictions = reported_trips.join(matches, REPORT_KEY, "left").join(
        eval_fixes, REPORT_KEY, "left"
    )
    metrics = {
        "scored_fixes": "count(is_scored)",
        "accuracy": "avg(if(is_scored, int(matched_trip_id <=> trip_id), NULL))",
        "fixes_without_trip": "count_if(trip_id = '')",
        "trips_filled_in": "count_if(trip_id = '' AND matched_trip_id IS NOT NULL)",
    }
    return ScoredPredictions(
        predictions, {name: expr(metric) for name, metric in metrics.items()}
    )


def _candidate_service_dates(fixes: DataFrame) -> DataFrame:
    """Return every ``service_date`` that a run observed in ``fixes`` could belong to."""
    days = fixes.select(epoch_date("timestamp").alias("day")).dropna().distinct()
    lookback_days = explode(sequence(lit(-1), lit(_LONGEST_CLOCK_DAYS)))
    dates = days.withColumn("back", lookback_days).select(
        date_sub("day", "back").alias("service_date")
    )
    return dates.distinct()


def _build_scheduled_legs(
    stop_times: DataFrame, stop_locations: DataFrame
) -> DataFrame:
    """Build each trip's legs between consecutive calls that have a location and a time.

    Each leg runs from ``leaves`` to ``arrives``. Legs that imply an impossible speed even with ten
    extra minutes indicate bad stop coordinates and are dropped.
    """
    timed_calls = interpolate_stop_times(stop_times).where(
        "arrival_seconds IS NOT NULL"
    )
    calls = materialize(
        timed_calls.join(stop_locations, "stop_id").drop("time_source"), "calls"
    )
    call_pairs = with_previous(calls, Series.by_number(["trip_id"], "sequence_number"))
    seconds = expr("arrival_seconds - previous.departure_seconds")
    metres = metres_between("previous.lat", "previous.lon", "lat", "lon")
    return call_pairs.where(
        (seconds >= 0) & (metres <= _TOP_SPEED * (seconds + 600))
    ).selectExpr(
        "trip_id",
        "previous.stop_id AS from_stop_id",
        "stop_id",
        "struct(previous.lat, previous.lon) AS start",
        "struct(lat, lon) AS end",
        "previous.departure_seconds AS leaves",
        "arrival_seconds AS arrives",
    )


def _find_candidate_matches(
    fixes: DataFrame, legs: DataFrame, reach: float, delay_range: tuple[int, int]
) -> DataFrame:
    """Pair each fix with its candidate legs and compute the implied ``delay`` and ``evidence``.

    Each segment is spatially indexed once, however many trips use it, with a bitmask of its active
    time slots.
    """
    slots_per_day = SECONDS_PER_DAY // _SLOT_SECONDS
    time_bounds = zip(("leaves", "arrives"), delay_range)
    first_slot, last_slot = (
        floor((col(column) + delay) / _SLOT_SECONDS) for column, delay in time_bounds
    )
    active_slots = explode(
        sequence(first_slot, least(last_slot, first_slot + slots_per_day - 1))
    )
    legs = legs.withColumn("slot", active_slots).withColumn(
        "slot", pmod("slot", slots_per_day).cast("int")
    )
    segments = legs.groupBy(*_WAY, "start", "end").agg(
        expr("bit_or(shiftleft(1L, slot)) AS in_use")
    )

    slot = floor(col("timestamp") % SECONDS_PER_DAY / _SLOT_SECONDS).cast("int")
    nearest = nearest_on_segment(struct("lat", "lon"), col("start"), col("end"))
    projection = struct(*map(Column.alias, nearest, ("metres", "share", "course")))
    heading_error = (1 - cos(radians(nanvl("bearing", "course") - col("course")))) / 2
    heading_penalty = when(
        col("speed") > 1, _WRONG_WAY * nanvl(heading_error, lit(0.0))
    )
    nearby_pairs = (
        near_segments(fixes.withColumn("slot", slot), segments, reach)
        .where(getbit("in_use", "slot") == 1)
        .withColumn("measures", projection)
        # The generator blocks pushdown into the join, which would recompute the distance terms.
        .select("*", inline(array("measures")))
        .where(col("metres") <= reach)
        .select(
            *(*REPORT_KEY, *_WAY, "slot", "share"),
            (col("metres") / _OFF_LINE_METRES).alias("off_line"),
            zeroifnull(heading_penalty).alias("wrong_way"),
        )
    )

    schedule_offset = expr("timestamp - leaves") - expr("share * (arrives - leaves)")
    delay, min_delay = col("delay"), delay_range[0]
    delay_penalty = greatest(-delay / _EARLY_SECONDS, delay / _LATE_SECONDS)
    total_penalty = col("off_line") + delay_penalty + col("wrong_way")
    return (
        nearby_pairs.join(legs, [*_WAY, "slot"])
        .withColumn(
            "delay", pmod(schedule_offset - min_delay, SECONDS_PER_DAY) + min_delay
        )
        .where(delay <= delay_range[1])
        .select(
            *(*REPORT_KEY, "trip_id", "route_id", "service_id"),
            epoch_date(schedule_offset - min_delay).alias("service_date"),
            "delay",
            (_FULL_EVIDENCE - total_penalty).alias("evidence"),
        )
    )


def _select_best_runs(candidates: DataFrame) -> DataFrame:
    """Select the highest-scoring run for each fix.

    Each window partition holds one vehicle's fixes near one run, at most one per second.
    """
    best_legs = first_per_key(
        candidates, [*REPORT_KEY, *_RUN], [desc("evidence"), "delay"]
    )
    window = Window.partitionBy("vehicle_id", *_RUN).orderBy("timestamp")
    window = window.rangeBetween(-_CONTEXT_SECONDS, _CONTEXT_SECONDS)
    jitter_penalty = stddev_pop("delay").over(window) / _UNSTEADY_SECONDS
    # Weight the current fix equally with the window average to resolve trip changes at a terminus.
    smoothed_score = (
        col("evidence") + avg("evidence").over(window)
    ) / 2 - jitter_penalty
    support = F.round(smoothed_score + 2 * log(count("*").over(window)), 6)
    scored_runs = best_legs.where("evidence > 0").withColumn("support", support)
    return first_per_key(scored_runs, REPORT_KEY, [desc("support"), *_RUN])
