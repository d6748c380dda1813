"""Skew-resistant window operators for ordered data.

A window partitioned by a key sends all of that key's rows to one task. These operators split each
key's rows into contiguous slices, usually time ranges. Slices are processed independently, and
only their summaries are combined across the key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from stopwise.functions import ColumnOrName
from stopwise.session import materialize

# A slice spans 2^14 integers, but only 2^9 seconds, since one second can hold many timestamps.
_NUMBER_BITS = 14
_TIME_BITS = 9
SLICE_WIDTH = 1 << _NUMBER_BITS

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Series:
    """Partition keys, sort order and slice expression for an ordered series of rows.

    ``keys`` must be non-null, ``order`` must have no ties within a key, and ``slice`` must be
    non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice: Column

    @classmethod
    def by_number(
        cls, keys: Sequence[str], number_col: str, *tiebreakers: str
    ) -> "Series":
        """Create a series ordered by an integer, such as epoch seconds, then ``tiebreakers``."""
        return cls(
            keys, [number_col, *tiebreakers], _slice_id(number_col, _NUMBER_BITS)
        )

    @classmethod
    def by_time(cls, keys: Sequence[str], time_col: str, *tiebreakers: str) -> "Series":
        """Create a series ordered by a timestamp, then ``tiebreakers``."""
        return cls(
            keys,
            [time_col, *tiebreakers],
            _slice_id(unix_seconds(time_col), _TIME_BITS),
        )

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, "_slice"]

    @property
    def within_slice(self) -> WindowSpec:
        """The window over one slice's rows."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """The window over one key's per-slice summaries."""
        return Window.partitionBy(*self.keys).orderBy("_slice")


def with_previous(rows: DataFrame, series: Series, back: int = 1) -> DataFrame:
    """Add ``previous``: a struct of the non-key columns lagged by ``back`` rows, or null."""
    lagged = _with_lagged_row(rows, series, back)
    is_first = col("_place") <= back
    key_window = Window.partitionBy(*series.keys).orderBy(*series.order)
    first_rows = (
        lagged.where(is_first | col("_is_last"))
        .withColumn("previous", lag("_row", back).over(key_window))
        .where(is_first)
    )
    return _unpack_rows(
        lagged.where(~is_first).union(first_rows), rows, series, "previous"
    )


def with_nearest(
    rows: DataFrame, series: Series, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Add a per-key ``row_no`` and the nearest row matching ``predicate`` in each direction.

    ``predicate`` receives a row as a struct. ``before`` and ``after`` hold the matching ``row`` and
    its ``row_no``, at any distance, or null if there is none. A matching row is its own nearest.
    """

    def match_struct(row_no: Column, row: Column) -> Column:
        return when(row.isNotNull(), struct(row_no.alias("row_no"), row.alias("row")))

    def apply_offset(name: str) -> Column:
        return match_struct(col("_rows_before") + col(name)["row_no"], col(name)["row"])

    self_match = match_struct(col("_place"), when(predicate(col("_row")), col("_row")))
    lagged = _with_lagged_row(rows, series).withColumn("_own", self_match)
    preceding_window = series.across_slices.rowsBetween(Window.unboundedPreceding, -1)
    slice_summaries = (
        lagged.groupBy(*series.slice_keys)
        .agg(
            *map(
                expr, ["count(*) AS _size", "min(_own) AS _first", "max(_own) AS _last"]
            )
        )
        .withColumn("_rows_before", zeroifnull(F.sum("_size").over(preceding_window)))
        .select(
            *series.slice_keys,
            "_rows_before",
            F.max(apply_offset("_last")).over(preceding_window).alias("_earlier"),
            F.min(apply_offset("_first"))
            .over(preceding_window.orderBy(desc("_slice")))
            .alias("_later"),
        )
    )
    running_window = series.within_slice.rowsBetween(*_CUMULATIVE_FRAME)
    nearest = (
        lagged.withColumn("before", F.max("_own").over(running_window))
        .withColumn("after", F.min("_own").over(running_window.orderBy(desc("_place"))))
        .join(slice_summaries, series.slice_keys)
        .withColumn("row_no", expr("_rows_before + _place"))
        .withColumn("before", coalesce(apply_offset("before"), "_earlier"))
        .withColumn("after", coalesce(apply_offset("after"), "_later"))
    )
    return _unpack_rows(nearest, rows, series, "row_no", "before", "after")


def with_islands(
    rows: DataFrame, series: Series, same_island: Callable[[Column, Column], Column]
) -> DataFrame:
    """Number each key's rows as ``row_no`` and its islands as ``stretch_no``, both from 1.

    An island is a run of consecutive rows. A row belongs to the previous row's island if
    ``same_island(previous, current)`` is true, with both rows passed as structs.
    """

    def island_start_flag(previous: Column, current: Column) -> Column:
        return (
            previous.isNull() | ~same_island(previous, current).eqNullSafe(True)
        ).cast("long")

    lagged = _with_lagged_row(rows, series).withColumn(
        "_piece",
        F.sum(island_start_flag(col("previous"), col("_row"))).over(
            series.within_slice.rowsBetween(*_CUMULATIVE_FRAME)
        ),
    )
    slice_summaries = (
        lagged.where("_place = 1 OR _is_last")
        .withColumn("_head", coalesce(lag("_row").over(series.within_slice), "_row"))
        .where("_is_last")
    )
    # A slice's first island is new only if it doesn't continue from the previous slice.
    starts_island = island_start_flag(
        lag("_row").over(series.across_slices), col("_head")
    )
    running_window = series.across_slices.rowsBetween(*_CUMULATIVE_FRAME)
    offsets = slice_summaries.withColumn(
        "_new", col("_piece") - 1 + starts_island
    ).select(
        *series.slice_keys,
        (F.sum("_place").over(running_window) - col("_place")).alias("_rows_before"),
        (F.sum("_new").over(running_window) - col("_piece")).alias("_stretches_before"),
    )
    numbered = lagged.join(offsets, series.slice_keys).withColumns(
        {
            "row_no": expr("_rows_before + _place"),
            "stretch_no": expr("_stretches_before + _piece"),
        }
    )
    return _unpack_rows(numbered, rows, series, "row_no", "stretch_no")


def aggregate_value_islands(rows: DataFrame, series: Series, value: str) -> DataFrame:
    """Return one row per island of equal ``value``, numbered from 1 per key as ``stretch_no``.

    ``rows`` is the island's row count, and ``first`` and ``last`` are its bounds in the leading
    sort column. Only islands at slice boundaries, which may span slices, are shuffled again.
    """
    window = series.within_slice
    order_col = col(series.order[0])
    running_window = window.rowsBetween(*_CUMULATIVE_FRAME)
    position = col("_place")
    local_island = col("_piece")
    is_start = col("_starts")
    flagged = _with_slice(rows, series).withColumns(
        {
            "_place": row_number().over(window).cast("long"),
            "_is_last": lead("_slice").over(window).isNull(),
            "_repeats": lag(value).over(window).eqNullSafe(col(value)),
            "_is_repeated": lead(value).over(window).eqNullSafe(col(value)),
        }
    )
    summary = struct(
        value,
        F.max(when(is_start, order_col)).over(running_window).alias("first"),
        order_col.alias("last"),
        (position - F.max(when(is_start, position)).over(running_window) + 1).alias(
            "rows"
        ),
    )
    slice_islands = (
        flagged.withColumn("_starts", expr("_place = 1 OR NOT _repeats"))
        .withColumns(
            {"_piece": count_if(is_start).over(running_window), "_summary": summary}
        )
        .where("_is_last OR NOT _is_repeated")
    )

    is_boundary = (local_island == 1) | col("_is_last")
    key_window = Window.partitionBy(*series.keys).orderBy("_slice", "_piece")
    previous = lag("_summary").over(key_window)
    same_island = previous.isNotNull() & previous[value].eqNullSafe(
        col("_summary")[value]
    )
    boundary_islands = (
        slice_islands.where(is_boundary)
        .withColumn(
            "_new",
            when(local_island > 1, local_island - 1).when(same_island, 0).otherwise(1),
        )
        .withColumn(
            "stretch_no", F.sum("_new").over(key_window.rowsBetween(*_CUMULATIVE_FRAME))
        )
    )
    merged = (
        boundary_islands.select(*series.keys, "stretch_no", "_summary.*")
        .groupBy(*series.keys, "stretch_no", value)
        .agg(
            *map(
                expr, ["min(first) AS first", "max(last) AS last", "sum(rows) AS rows"]
            )
        )
    )
    offsets = boundary_islands.where(local_island == 1).select(
        *series.slice_keys, "stretch_no"
    )
    interior = slice_islands.where(~is_boundary).join(offsets, series.slice_keys)
    return merged.union(
        interior.select(
            *series.keys, col("stretch_no") + local_island - 1, "_summary.*"
        )
    )


def with_running_totals(
    rows: DataFrame, series: Series, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far`` (inclusive running sum) and ``<column>_total`` for ``sum_cols``."""
    sliced = _with_slice(rows, series).repartition(*series.slice_keys)
    slice_sums = sliced.groupBy(*series.slice_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    preceding_window = series.across_slices.rowsBetween(Window.unboundedPreceding, -1)
    full_window = series.across_slices.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_sums.select(
        *series.slice_keys,
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_cols),
    )
    running_window = series.within_slice.rowsBetween(*_CUMULATIVE_FRAME)
    return sliced.join(offsets, series.slice_keys).withColumns(
        {
            f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(running_window)
            for name in sum_cols
        }
    )


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number each key's rows from 1 when the sort columns have no natural slices, such as text.

    Range partitions serve as slices. They are materialized because a retry would sample
    different range boundaries.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumns(
        {"_range": spark_partition_id(), "_one": lit(1)}
    )
    series = Series(keys, order, col("_range"))
    numbered = with_running_totals(materialize(partitioned, "ranges"), series, ["_one"])
    return numbered.select(*rows.columns, col("_one_so_far").alias(output_col))


def with_recent(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``: the last non-null ``value`` in a key's preceding rows within ``reach``.

    Both ``reach`` and the first column of ``order`` are in whole seconds. Because the lookback is
    bounded, the end of each slice is replicated into the next, and only one shuffle is needed.
    """
    seconds = col(order[0])
    slice_bits = (8 * reach).bit_length()
    slice_id = shiftright(seconds, slice_bits)
    in_overlap = pmod(seconds, 1 << slice_bits) >= (1 << slice_bits) - reach
    target_slices = explode(
        when(in_overlap, array(slice_id, slice_id + 1)).otherwise(array(slice_id))
    )
    preceding_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_value = last(value, ignorenulls=True).over(preceding_window)
    last_value_at = F.max(when(value.isNotNull(), seconds)).over(preceding_window)
    return (
        rows.withColumn("_slice", target_slices)
        .withColumn(name, when(seconds - last_value_at <= reach, last_value))
        .where(col("_slice") == slice_id)
        .drop("_slice")
    )


def _slice_id(column: ColumnOrName, bits: int) -> Column:
    # Keep this non-nullable, or a join on it would add a null filter to only one of a shuffle's
    # two consumers and prevent exchange reuse.
    return coalesce(shiftright(column, bits), lit(0))


def _with_slice(rows: DataFrame, series: Series) -> DataFrame:
    return rows.withColumn("_slice", series.slice)


def _with_lagged_row(rows: DataFrame, series: Series, back: int = 1) -> DataFrame:
    """Add each row's position and the row lagged by ``back``, both within its slice.

    ``_is_last`` flags the last ``back`` rows of a slice. Packing the columns into one struct makes
    every consumer read the same shuffle, so Spark can reuse the exchange.
    """
    value_cols = [name for name in rows.columns if name not in series.keys]
    packed = _with_slice(rows, series).select(
        *series.keys, *series.order, "_slice", struct(*value_cols).alias("_row")
    )
    window = series.within_slice
    return packed.withColumns(
        {
            "previous": lag("_row", back).over(window),
            "_place": row_number().over(window).cast("long"),
            "_is_last": lead("_slice", back).over(window).isNull(),
        }
    )


def _unpack_rows(
    packed: DataFrame, rows: DataFrame, series: Series, *extra_cols: str
) -> DataFrame:
    columns = [name if name in series.keys else f"_row.{name}" for name in rows.columns]
    return packed.select(*columns, *extra_cols)
