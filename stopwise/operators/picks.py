"""Select the top row or top N rows per key.

Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle. Each map
task emits at most N rows per key, so a hot key doesn't overload its reduce task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, pmod, row_number, xxhash64

from stopwise.functions import ColumnOrName

_SALT_BUCKETS = 256


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``."""
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def salted_top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Apply :func:`top_per_key` with salting, for a large ``limit`` or keys in every map task.

    The top rows of each salt bucket are selected first, which bounds the final input per key.
    """
    salted = rows.withColumn("_lot", pmod(xxhash64(*rows.columns), _SALT_BUCKETS))
    candidates = top_per_key(salted, [*keys, "_lot"], order, limit, rank_col).drop(
        "_lot", rank_col
    )
    return top_per_key(candidates, keys, order, limit, rank_col)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order``, with all its columns."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``by`` then the other columns; nulls lowest."""
    return first_per_key(
        rows, keys, [desc(name) for name in _total_order(rows, keys, by)]
    )


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, comparing ``by`` then the other columns; nulls lowest."""
    return first_per_key(rows, keys, _total_order(rows, keys, by))


def _total_order(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> list[str]:
    return [*by, *(name for name in rows.columns if name not in (*keys, *by))]
