"""Reconstruct the path of each route pattern from vehicle positions.

Vehicles report their next stop, which assigns each fix to a leg between two stops. The fixes of a
leg, across all trips and days, are binned by progress along it, and the median of each bin becomes
a point of the path. Medians are robust to noise and occasional outliers.

Progress is measured in two ways: as the fraction of the vehicle's total distance travelled on the
leg, which handles U-shapes and loops, or by projection onto the straight line between the stops,
which needs no timestamps. Each leg uses the method with the lower spread within its bins.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    cos,
    count,
    count_if,
    expr,
    get,
    greatest,
    hypot,
    lag,
    last,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    radians,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stopwise.analytics.observations import REPORT_KEY, get_valid_vehicle_fixes
from stopwise.analytics.timetable import (
    trip_call_series,
    get_scheduled_calls,
    platforms,
    route_patterns,
    trip_patterns,
)
from stopwise.analytics.vehicles import SESSION_GAP_SECONDS
from stopwise.functions.geo import (
    EARTH_RADIUS_METRES,
    metres_between,
    is_valid_position,
)
from stopwise.operators.joins import join_lookup, bloom_prefilter
from stopwise.operators.ordered import with_previous
from stopwise.operators.picks import top_per_key
from stopwise.session import materialize

_LEG = ["from_stop_id", "stop_id"]
_CALL = ["trip_id", "current_stop_sequence"]
_APPROACH = ["vehicle_id", *_CALL]

# Each task sorts its fixes several times, so partitions are smaller than shuffle size suggests.
_FIXES_PER_TASK = 500_000

# Minimum number of fixes for a median to be robust to one outlier.
_FIXES_PER_POINT = 3

# Upper bound on vehicle speed, in metres per second.
_TOP_SPEED = 60

_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_METRES)


def fixes_on_trips(positions: DataFrame) -> DataFrame:
    """Materialize the rows of :func:`get_valid_vehicle_fixes` with only the columns shapes need.

    Only those columns are shuffled. The others are just tie-breakers for rows with the same
    ``fetched_at``, so they are read only for reports that have such a tie.
    """
    columns = [*_APPROACH, "timestamp", "lat", "lon", "is_standing"]
    stopped_flag = {"is_standing": col("current_status") == "STOPPED_AT"}
    valid_positions = positions.where(is_valid_position()).where("timestamp > 0")
    projected = valid_positions.withColumns(stopped_flag).select(*columns, "fetched_at")
    running_count = count("*").over(
        Window.partitionBy(*REPORT_KEY).orderBy("fetched_at")
    )
    ranked = top_per_key(projected, REPORT_KEY, ["fetched_at"], 2, "turn")
    earliest = ranked.withColumn("is_tied", running_count > 1).where("turn = 1")
    earliest = materialize(earliest.select(*columns, "is_tied"), "fixes-on-trips")
    untied = earliest.where("NOT is_tied").select(columns)
    tied = earliest.where("is_tied")
    report_hash = {"report": xxhash64(*REPORT_KEY)}
    candidates = bloom_prefilter(
        valid_positions.withColumns(report_hash),
        tied.withColumns(report_hash),
        "report",
    )
    resolved = join_lookup(
        get_valid_vehicle_fixes(candidates),
        tied.select(REPORT_KEY),
        REPORT_KEY,
        "left_semi",
    )
    return untied.union(
        materialize(resolved.withColumns(stopped_flag).select(columns), "tied-fixes")
    )


def infer_route_shapes(
    positions: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    spacing_metres: float = 100,
    *,
    fixes: DataFrame | None = None,
    patterns: DataFrame | None = None,
) -> DataFrame:
    """Infer each route pattern's ordered points, about ``spacing_metres`` apart where observed.

    A point is either a stop, with its ``stop_id``, or the median of a bin, with its size in the
    ``fixes`` column. ``metres`` is the cumulative distance along the path. Precomputed results of
    :func:`fixes_on_trips` and :func:`route_patterns` for these tables can be passed as ``fixes``
    and ``patterns``.
    """
    fixes = fixes_on_trips(positions) if fixes is None else fixes
    patterns = (
        route_patterns(trip_patterns(trips, stop_times))
        if patterns is None
        else patterns
    )
    scheduled_calls = get_scheduled_calls(
        bloom_prefilter(stop_times, fixes, "trip_id")
    ).drop("arrival", "departure")
    trip_legs = with_previous(scheduled_calls, trip_call_series()).selectExpr(
        "trip_id",
        "bigint(number) AS current_stop_sequence",
        "previous.stop_id AS from_stop_id",
        "stop_id",
    )
    trip_legs = materialize(trip_legs, "approaches")
    stop_locations = materialize(
        _resolve_stop_locations(stops, trip_legs, fixes.where("is_standing")),
        "stop-places",
    )
    parallelism = fixes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(fixes.count() / _FIXES_PER_TASK), parallelism)
    # Fixes without a trip match no leg and would all land in one skewed partition.
    moving_fixes = bloom_prefilter(fixes.where("NOT is_standing"), trip_legs, "trip_id")
    leg_fixes = moving_fixes.repartition(num_partitions, *_CALL).join(
        _with_leg_endpoints(trip_legs, stop_locations), _CALL
    )
    traces = _leg_traces(
        _with_progress(leg_fixes).repartition(num_partitions, *_LEG), spacing_metres
    )

    pattern_key = ["route_id", "pattern_rank"]
    # Repartition first: the patterns fit in one task, but their exploded points don't.
    calls = (
        patterns.repartition(num_partitions, *pattern_key)
        .select(
            *pattern_key, "stop_ids", posexplode("stop_ids").alias("leg_no", "stop_id")
        )
        .withColumn("from_stop_id", get("stop_ids", col("leg_no") - 1))
        .drop("stop_ids")
    )
    leg_points = join_lookup(calls, traces, _LEG, "inner").drop("stop_id")
    points = calls.join(stop_locations, "stop_id").unionByName(
        leg_points, allowMissingColumns=True
    )

    # Each window partition holds one pattern's stops and the spaced points between them.
    path_window = Window.partitionBy(*pattern_key).orderBy(
        "leg_no", asc_nulls_last("bin")
    )
    step_metres = metres_between("before.lat", "before.lon", "lat", "lon")
    return points.withColumn(
        "before", lag(struct("lat", "lon")).over(path_window)
    ).select(
        *pattern_key,
        row_number().over(path_window).cast("long").alias("point_no"),
        "lat",
        "lon",
        zeroifnull(F.sum(step_metres).over(path_window)).alias("metres"),
        "stop_id",
        zeroifnull("fixes").alias("fixes"),
    )


def _resolve_stop_locations(
    stops: DataFrame, trip_legs: DataFrame, stopped_fixes: DataFrame
) -> DataFrame:
    """Locate each stop from the timetable, falling back to the median fix of stopped vehicles."""
    known_locations = platforms(stops)
    unlocated_calls = materialize(
        trip_legs.join(known_locations, "stop_id", "left_anti"), "unlisted-calls"
    )
    fallback_fixes = bloom_prefilter(stopped_fixes, unlocated_calls, "trip_id").join(
        unlocated_calls, _CALL
    )
    medians = [_quantile(axis, 0.5).alias(axis) for axis in ("lat", "lon")]
    return known_locations.unionByName(fallback_fixes.groupBy("stop_id").agg(*medians))


def _with_leg_endpoints(trip_legs: DataFrame, stop_locations: DataFrame) -> DataFrame:
    """Add origin and destination coordinates to each leg, dropping legs that lack either."""
    origins = stop_locations.selectExpr(
        "stop_id AS from_stop_id", "lat AS from_lat", "lon AS from_lon"
    )
    destinations = stop_locations.selectExpr(
        "stop_id", "lat AS to_lat", "lon AS to_lon"
    )
    return trip_legs.join(origins, "from_stop_id").join(destinations, "stop_id")


def _with_progress(leg_fixes: DataFrame) -> DataFrame:
    """Compute each fix's local coordinates and distance travelled along its leg.

    The fix (``x``, ``y``) and the leg's end (``to_x``, ``to_y``) are in metres from the leg's
    start. ``covered`` is the cumulative distance out of the session's ``total`` metres, where a
    session is one vehicle's uninterrupted approach to a stop. A fix that implies an impossible
    speed both to and from it counts as the midpoint of its neighbours in these distances, so that
    one outlier doesn't distort the whole session.
    """
    for prefix in ("", "to_"):
        east = (
            _wrap_longitude(col(f"{prefix}lon") - col("from_lon"))
            * _metres_per_degree_east()
        )
        north = (col(f"{prefix}lat") - col("from_lat")) * _METRES_PER_DEGREE
        leg_fixes = leg_fixes.withColumns({f"{prefix}x": east, f"{prefix}y": north})
    # Each window partition holds one vehicle's fixes for one call of a trip, at most one per second.
    approach_window = Window.partitionBy(*_APPROACH).orderBy("timestamp")
    gap_seconds = col("timestamp") - lag("timestamp").over(approach_window)
    sessions = leg_fixes.withColumn(
        "resumes", gap_seconds >= SESSION_GAP_SECONDS
    ).withColumn("stretch_no", count_if("resumes").over(approach_window))
    session_window = Window.partitionBy(*_APPROACH, "stretch_no").orderBy("timestamp")
    unbounded_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def lag_diff(column: str, offset: int = 1, default: int | None = None) -> Column:
        return col(column) - lag(column, offset, default).over(session_window)

    def exceeds_max_speed(offset: int) -> Column:
        metres = hypot(lag_diff("x", offset), lag_diff("y", offset))
        return metres > _TOP_SPEED * F.abs(lag_diff("timestamp", offset))

    def smooth_outlier(axis: str) -> Column:
        deviation = (lag_diff(axis, 1) + lag_diff(axis, -1)) / 2
        return col(axis) - when(
            exceeds_max_speed(1) & exceeds_max_speed(-1), deviation
        ).otherwise(0)

    step_metres = hypot(lag_diff("calm_x", default=0), lag_diff("calm_y", default=0))
    return (
        sessions.withColumns(
            {"calm_x": smooth_outlier("x"), "calm_y": smooth_outlier("y")}
        )
        .withColumn("step", step_metres)
        .withColumn("covered", F.sum("step").over(session_window))
        .withColumn("total", expr("covered + hypot(to_x - calm_x, to_y - calm_y)"))
        .withColumn("total", last("total").over(unbounded_window))
        .select(
            *_LEG, "from_lat", "from_lon", "to_x", "to_y", "x", "y", "covered", "total"
        )
    )


def _leg_traces(fixes: DataFrame, spacing_metres: float) -> DataFrame:
    """Compute the median ``lat`` and ``lon`` of each ``bin`` with enough fixes along each leg.

    Each fix is unpivoted to one row per progress method (``way``), with its progress as a fraction
    (``share``) of a ``length``. Input already partitioned by leg isn't shuffled again.
    """
    unpivoted = fixes.withColumn("chord", hypot("to_x", "to_y")).selectExpr(
        *(*_LEG, "from_lat", "from_lon", "x", "y"),
        """stack(2, 'passage', try_divide(covered, total), total,
            'line', try_divide(x * to_x + y * to_y, chord * chord), chord
        ) AS (way, share, length)""",
    )
    leg_method_key = [*_LEG, "way"]
    # Each window partition holds the fixes between one pair of consecutive stops.
    leg_window = Window.partitionBy(*leg_method_key)
    max_bins = ceil(count("*").over(leg_window) / (2 * _FIXES_PER_POINT))
    target_bins = greatest(
        ceil(_quantile("length", 0.5, leg_window) / spacing_metres), lit(1)
    )
    with_bin_count = unpivoted.where("share IS NOT NULL").withColumn(
        "bins", least(target_bins, max_bins)
    )
    bin_index = expr("least(greatest(floor(share * bins), 0), bins - 1) AS bin")
    spread = hypot(*(_quantile(axis, 0.75) - _quantile(axis, 0.25) for axis in "xy"))
    bins = with_bin_count.groupBy(*leg_method_key, "from_lat", "from_lon", bin_index)
    bins = bins.agg(
        (col("from_lat") + _quantile("y", 0.5) / _METRES_PER_DEGREE).alias("lat"),
        _wrap_longitude(
            col("from_lon") + _quantile("x", 0.5) / _metres_per_degree_east()
        ).alias("lon"),
        count("*").alias("fixes"),
        spread.alias("scatter"),
    )
    bins = materialize(bins.where(col("fixes") >= _FIXES_PER_POINT), "bins")
    method_spreads = bins.groupBy(*leg_method_key).agg(
        expr("sum(scatter * fixes) / sum(fixes) AS scatter")
    )
    best_methods = method_spreads.groupBy(*_LEG).agg(
        expr("min((scatter, way)).way AS way")
    )
    return bins.join(best_methods, leg_method_key).select(
        *_LEG, "bin", "lat", "lon", "fixes"
    )


def _metres_per_degree_east() -> Column:
    return cos(radians("from_lat")) * _METRES_PER_DEGREE


def _quantile(values: str, fraction: float, window: WindowSpec | None = None) -> Column:
    """Return an approximate quartile (0.25, 0.5 or 0.75). All three share one sketch."""
    quartiles = percentile_approx(values, [0.25, 0.5, 0.75], 1000)
    return (quartiles.over(window) if window else quartiles)[int(4 * fraction) - 1]


def _wrap_longitude(degrees: Column) -> Column:
    return pmod(degrees + 180, 360) - 180
