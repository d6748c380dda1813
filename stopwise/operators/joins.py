"""Joins against lookup tables with one row per key."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to an aggregated ``lookup_df`` on null-safe equality.

    Adaptive query execution only splits a skewed partition when both sides come directly from a
    shuffle, but a regular join reuses the aggregate's partitioning instead. Null-safe keys force
    a separate shuffle of ``lookup_df``. Spark still broadcasts it if it is small.
    """
    key_aliases = {key: f"{key}_{uuid.uuid4().hex[:8]}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, num_bits: int = 1 << 24
) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose ``key`` may be in ``keys_df``.

    Keys are hashed into a Bloom filter of ``num_bits`` bits, which bounds the broadcast size
    regardless of the key count. There are no false negatives, but callers must tolerate false
    positives, which increase as the filter fills up.
    """
    bit_position = pmod(xxhash64(key), num_bits)
    word_index = shiftright(bit_position, 6)
    bit_offset = (bit_position % 64).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_offset))
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bitmask.alias("_ones"))
    is_bit_set = (word_index == col("_word")) & (getbit("_ones", bit_offset) == 1)
    return df.join(broadcast(bitmap), is_bit_set, "left_semi")


def with_min_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, column: str
) -> DataFrame:
    """Add the minimum non-null ``column`` in ``lookup_df`` for each row's ``key``, or null if none.

    Timetables contain duplicate ids, so a direct join would duplicate rows.
    """
    keyed_df = lookup_df.where(col(key).isNotNull())
    return join_lookup(
        df, keyed_df.groupBy(key).agg(F.min(column).alias(column)), [key]
    )
