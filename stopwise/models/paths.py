"""Build one inferred path row per route pattern and evaluate it on held-out fixes."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    exists,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    radians,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from stopwise.analytics.timetable import platforms, route_patterns, trip_patterns
from stopwise.functions.geo import (
    EARTH_RADIUS_METRES,
    nearest_on_segment,
    is_valid_position,
)
from stopwise.functions.times import as_utc
from stopwise.models.scoring import ScoredPredictions
from stopwise.models.shapes import fixes_on_trips, infer_route_shapes
from stopwise.operators.joins import join_lookup
from stopwise.session import materialize

NEAR_METRES = 25

# NEAR_METRES in degrees of latitude, plus a 1 mm tolerance for floating-point error.
_NEAR_DEGREES = math.degrees((NEAR_METRES + 0.001) / EARTH_RADIUS_METRES)

_PATTERN_KEY = ["route_id", "pattern_rank"]


def route_paths(
    positions: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    cutoff: datetime | str | None = None,
    spacing_metres: float = 50,
) -> ScoredPredictions:
    """Infer ``path_lat`` and ``path_lon`` for every route pattern with an observed vehicle.

    Fixes from ``cutoff`` on are held out; without a cutoff, all fixes are used for training. The
    metrics are the fractions of held-out fixes within :data:`NEAR_METRES` of the inferred path and
    of a straight-line baseline between platforms. A pattern with no inferred points falls back to
    one of its fixes as its path.
    """
    is_training = (
        lit(True) if cutoff is None else col("timestamp") < as_utc(cutoff).timestamp()
    )
    fixes = fixes_on_trips(positions)
    patterns_by_trip = materialize(trip_patterns(trips, stop_times), "trip-patterns")
    patterns = materialize(route_patterns(patterns_by_trip), "patterns")
    precomputed = {"fixes": fixes.where(is_training), "patterns": patterns}
    points = infer_route_shapes(
        positions.where(is_training),
        trips,
        stop_times,
        stops,
        spacing_metres,
        **precomputed,
    )
    calls = patterns.select(
        *_PATTERN_KEY, posexplode("stop_ids").alias("point_no", "stop_id")
    )
    polylines = _collect_polyline(points.where(is_valid_position()), "path").join(
        _collect_polyline(calls.join(platforms(stops), "stop_id"), "straight"),
        _PATTERN_KEY,
        "left",
    )
    polylines = materialize(polylines, "paths")

    trip_to_pattern = join_lookup(
        patterns_by_trip, patterns, ["route_id", "stop_ids"]
    ).select("trip_id", *_PATTERN_KEY)
    training_stats = (
        fixes.where(is_training)
        .groupBy("trip_id")
        .agg(
            count("*").alias("training_fixes"),
            F.min(struct("lat", "lon")).alias("some_fix"),
        )
    )
    held_out = fixes.where(~is_training).join(trip_to_pattern, "trip_id")
    segments = polylines.withColumns(
        {name: _segments_with_bounds(name) for name in ("path", "straight")}
    )
    evaluated = join_lookup(held_out, segments, _PATTERN_KEY).select(
        *_PATTERN_KEY,
        lit(True).alias("held_out"),
        _is_near("path").alias("near_path"),
        _is_near("straight").alias("near_straight"),
    )
    observations = training_stats.join(trip_to_pattern, "trip_id").unionByName(
        evaluated, allowMissingColumns=True
    )
    pattern_stats = observations.groupBy(_PATTERN_KEY).agg(
        zeroifnull(F.sum("training_fixes")).alias("training_fixes"),
        count("held_out").alias("heldout_fixes"),
        count_if("near_path").alias("near_path"),
        count_if("near_straight").alias("near_straight"),
        F.min("some_fix").alias("some_fix"),
    )
    path = coalesce("path", array_compact(array("some_fix")))
    paths = pattern_stats.join(polylines, _PATTERN_KEY, "left").select(
        *(*_PATTERN_KEY, "training_fixes", "heldout_fixes"),
        *(path[axis].alias(f"path_{axis}") for axis in ("lat", "lon")),
        *("near_path", "near_straight"),
    )
    metric_names = ("near_path", "near_straight")
    return ScoredPredictions(
        paths,
        {
            name: try_divide(F.sum(name), F.sum("heldout_fixes"))
            for name in metric_names
        },
    )


def _collect_polyline(points: DataFrame, output_column: str) -> DataFrame:
    sorted_points = sort_array(collect_list(struct("point_no", "lat", "lon")))
    polyline = transform(sorted_points, lambda point: point.dropFields("point_no"))
    return points.groupBy(_PATTERN_KEY).agg(polyline.alias(output_column))


def _segments_with_bounds(polyline_column: str) -> Column:
    """Split a polyline into segments with padded latitude bounds and a ``width`` in degrees."""
    polyline = col(polyline_column)

    def build_segment(end: Column, index: Column) -> Column:
        start = polyline[greatest(index - 1, lit(0))]
        return struct(
            (least(start["lat"], end["lat"]) - _NEAR_DEGREES).alias("south"),
            (greatest(start["lat"], end["lat"]) + _NEAR_DEGREES).alias("north"),
            _longitude_distance(start["lon"], end["lon"]).alias("width"),
            start.alias("start"),
            end.alias("end"),
        )

    return transform(polyline, build_segment)


def _is_near(segments_column: str) -> Column:
    """Check whether a fix is near any segment from :func:`_segments_with_bounds`.

    A bounding-box check skips the distance calculation for distant segments.
    """
    lat, fix = col("lat"), struct("lat", "lon")

    def is_near_segment(segment: Column) -> Column:
        lon_gap = (
            _longitude_distance(segment["start"]["lon"], col("lon")) - segment["width"]
        )
        in_lat_bounds = (lat >= segment["south"]) & (lat <= segment["north"])
        in_lon_bounds = lon_gap * cos(radians(lat)) <= _NEAR_DEGREES
        metres = nearest_on_segment(fix, segment["start"], segment["end"]).metres
        return in_lat_bounds & in_lon_bounds & (metres <= NEAR_METRES)

    return exists(segments_column, is_near_segment)


def _longitude_distance(lon: Column, other_lon: Column) -> Column:
    return F.abs(pmod(other_lon - lon + 180, 360) - 180)
