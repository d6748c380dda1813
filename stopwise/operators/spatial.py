"""Exact geospatial distance joins, implemented as equi-joins on a 3D grid.

The grid uses Earth-centred (ECEF) coordinates, so it needs no special case at the poles or the
antimeridian. A chord is never longer than its arc, so no match within range is missed.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    hypot,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stopwise.functions.geo import to_ecef, metres_between
from stopwise.operators.joins import join_lookup, bloom_prefilter
from stopwise.operators.picks import first_per_key
from stopwise.session import materialize

_AXES = ("x", "y", "z")
_CELL = [f"cell_{axis}" for axis in _AXES]

# Allows for floating-point error in Earth-scale coordinates.
_TOLERANCE_METRES = 0.001

# Dense cells are split in four along each axis, down to a size below the precision of a position.
_CELL_SPLIT_FACTOR = 4
_MIN_CELL_METRES = 0.05


def pairs_within(
    sites: DataFrame, site_id: str, radius: float, sites_per_task: int = 1000
) -> DataFrame:
    """Return every pair of sites at most ``radius`` metres apart, with the smaller id first.

    ``sites`` has one row per ``site_id`` with ``lat`` and ``lon``. Returns ``from_<site_id>``,
    ``to_<site_id>`` and ``metres``. Only sites in neighbouring cells are compared, so the cost is
    proportional to the output size. Dense cells are salted across several tasks.
    """
    cell_size = 2 * (radius + _TOLERANCE_METRES)
    ecef_sites = sites.select(site_id, "lat", "lon").withColumns(to_ecef())
    indexed_sites = materialize(ecef_sites.withColumns(_cell(cell_size)), "sites")
    salt_counts = indexed_sites.groupBy(*_CELL).agg(
        ceil(count("*") / sites_per_task).alias("salts")
    )
    salted_sites = join_lookup(indexed_sites, salt_counts, _CELL, "inner").withColumn(
        "salt", pmod(xxhash64(site_id), "salts")
    )
    neighbours = join_lookup(
        _explode_sites_to_cells(indexed_sites, site_id, radius, cell_size),
        salt_counts,
        _CELL,
        "inner",
    )
    neighbours = neighbours.withColumn("salt", expr("explode(sequence(0, salts - 1))"))
    # A small input can produce many pairs, so the partitions must not be coalesced.
    num_partitions = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted_sites.repartition(num_partitions, *_CELL, "salt")
        .join(neighbours, [*_CELL, "salt"])
        .where(col(site_id) < col("site.id"))
        .select(
            col(site_id).alias(f"from_{site_id}"),
            col("site.id").alias(f"to_{site_id}"),
            metres_between("lat", "lon", "site.lat", "site.lon").alias("metres"),
        )
        .where(col("metres") <= radius)
    )


def nearest_within(
    points: DataFrame,
    point_keys: Sequence[str],
    sites: DataFrame,
    site_id: str,
    radius: float,
    crowded_above: int = 64,
) -> DataFrame:
    """Find each point's nearest site within ``radius`` metres, breaking ties by smallest id.

    Returns ``point_keys``, ``site_id`` and ``metres``, the last two null if no site is in range.
    A cell with more than ``crowded_above`` candidate sites is subdivided, and each subcell keeps
    only the sites that could be nearest to a point inside it. This avoids comparing points at a
    large interchange with all of its platforms while keeping the result exact.
    """
    cell_size = 2 * (radius + _TOLERANCE_METRES)
    unique_sites = sites.groupBy("lat", "lon").agg(F.min(site_id).alias(site_id))
    candidates = _explode_sites_to_cells(
        unique_sites.withColumns(to_ecef()), site_id, radius, cell_size
    )
    pending = points.select(*point_keys, "lat", "lon").withColumns(to_ecef())
    joined_dfs = []
    while True:
        candidates = materialize(candidates, "candidate-sites")
        pending = pending.withColumns(_cell(cell_size))
        dense_cells = (
            candidates.groupBy(*_CELL).count().where(col("count") > crowded_above)
        )
        if cell_size < _MIN_CELL_METRES or dense_cells.isEmpty():
            joined_dfs.append(pending.join(candidates, _CELL, "left"))
            break
        pending = materialize(
            join_lookup(pending, dense_cells, _CELL), "pending-points"
        )
        joined_dfs.append(
            pending.where("count IS NULL").drop("count").join(candidates, _CELL, "left")
        )
        pending = pending.where("count IS NOT NULL").drop("count")
        cell_size /= _CELL_SPLIT_FACTOR
        candidates = _refine_candidates(candidates, pending, radius, cell_size)

    distances = reduce(DataFrame.unionByName, joined_dfs).select(
        *point_keys,
        col("site.id").alias(site_id),
        metres_between("lat", "lon", "site.lat", "site.lon").alias("metres"),
    )
    in_range = col("metres") <= radius
    return first_per_key(distances, point_keys, ["metres", site_id]).withColumns(
        {name: when(in_range, col(name)) for name in (site_id, "metres")}
    )


def near_segments(
    points: DataFrame, segments: DataFrame, radius: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each point once to every segment within ``radius`` metres, allowing false positives.

    Points have ``lat`` and ``lon``; segments have ``start`` and ``end`` structs with those fields.
    ``keys`` are additional join keys. A segment is indexed in the cells along its line, so its cost
    scales with its length rather than its bounding box area. Each index entry is generated once,
    and a Bloom filter drops most entries for cells without points before the shuffle.
    """
    cell_size = 3 * radius
    padded_radius = 1.5 * radius + _TOLERANCE_METRES
    endpoint_cols = {
        f"_{endpoint}_{axis}": coordinate
        for endpoint in ("start", "end")
        for axis, coordinate in to_ecef(f"{endpoint}.lat", f"{endpoint}.lon").items()
    }

    def cell_bounds(axis: str, step: Column) -> tuple[Column, Column]:
        start = col(f"_start_{axis}")
        end = col(f"_end_{axis}")
        centre = start + (end - start) * (step / col("_steps"))
        return floor((centre - padded_radius) / cell_size), floor(
            (centre + padded_radius) / cell_size
        )

    num_steps = (
        floor(metres_between("start.lat", "start.lon", "end.lat", "end.lon") / radius)
        + 1
    )
    segment_cells = segments.distinct().withColumns(
        {"_steps": num_steps, **endpoint_cols}
    )
    segment_cells = segment_cells.withColumn(
        "_step", explode(sequence(lit(0), "_steps"))
    )
    step = col("_step")
    # A straight line never re-enters a cell, so a cell is new unless the previous step covered it.
    is_new = step == 0
    for axis, cell in zip(_AXES, _CELL):
        segment_cells = segment_cells.withColumn(
            cell, explode(sequence(*cell_bounds(axis, step)))
        )
        is_new |= ~col(cell).between(*cell_bounds(axis, step - 1))
    cell_hash = {"_cell": xxhash64(*_CELL)}
    segment_cells = (
        segment_cells.where(is_new)
        .select(*segments.columns, *_CELL)
        .withColumns(cell_hash)
    )
    indexed_points = (
        points.withColumns(to_ecef()).withColumns(_cell(cell_size)).drop(*_AXES)
    )
    segment_cells = bloom_prefilter(
        segment_cells, indexed_points.withColumns(cell_hash), "_cell"
    ).drop("_cell")
    # Force a sort-merge join: the planner underestimates the exploded rows and would broadcast.
    return indexed_points.join(segment_cells.hint("merge"), [*_CELL, *keys]).drop(
        *_CELL
    )


def _cell(cell_size: float, prefix: str = "cell") -> dict[str, Column]:
    return {f"{prefix}_{axis}": floor(col(axis) / cell_size) for axis in _AXES}


def _explode_sites_to_cells(
    sites: DataFrame, site_id: str, radius: float, cell_size: float
) -> DataFrame:
    """Replicate each site, as a ``site`` struct, to the roughly eight cells within ``radius``."""
    padded_radius = radius + _TOLERANCE_METRES
    df = sites.select(
        struct(col(site_id).alias("id"), "lat", "lon", *_AXES).alias("site")
    )
    for axis, cell in zip(_AXES, _CELL):
        centre = col(f"site.{axis}")
        cell_range = sequence(
            floor((centre - padded_radius) / cell_size),
            floor((centre + padded_radius) / cell_size),
        )
        df = df.withColumn(cell, explode(cell_range))
    return df


def _refine_candidates(
    candidates: DataFrame, points: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Return the candidate sites for each subcell of ``cell_size`` that contains a point.

    A point lies within half a diagonal of its cell's centre. A site can therefore be pruned if its
    distance to the centre exceeds that of the centre's nearest site by more than a full diagonal.
    """
    subcells = points.withColumns(_cell(cell_size, "part"))
    subcells = subcells.select(*_CELL, *(f"part_{axis}" for axis in _AXES)).distinct()
    offsets = [
        col(f"site.{axis}") - (col(f"part_{axis}") + 0.5) * cell_size for axis in _AXES
    ]
    subcell_sites = candidates.join(subcells, _CELL).select(
        *(col(f"part_{axis}").alias(cell) for axis, cell in zip(_AXES, _CELL)),
        "site",
        reduce(hypot, offsets).alias("to_centre"),
    )
    min_distances = subcell_sites.groupBy(*_CELL).agg(
        F.min("to_centre").alias("closest")
    )
    diagonal = cell_size * math.sqrt(3) + _TOLERANCE_METRES
    max_distance = least(col("closest") + diagonal, lit(radius + diagonal))
    refined = join_lookup(subcell_sites, min_distances, _CELL, "inner").where(
        col("to_centre") <= max_distance
    )
    return refined.select("site", *_CELL)
