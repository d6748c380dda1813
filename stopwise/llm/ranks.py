"""Rank keys by descending count, in a distributed table that grows with the corpus.

The most frequent keys (the head) make up most of any text and are broadcast. Each row is joined
with the ranks of its few remaining keys (the tail). Results don't depend on the head/tail cutoff.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    xxhash64,
)

from stopwise.llm.batches import sizes_to_offsets, iter_chunks
from stopwise.llm.columns import unique_column_name
from stopwise.operators.joins import join_lookup
from stopwise.session import materialize

HEAD_SIZE = 1 << 20

# Longer string keys are never broadcast, however frequent, to also bound the head's size in bytes.
_HEAD_KEY_BYTES = 64


class BroadcastHead:
    """The broadcast part of a :class:`Ranking`, and the only part that tasks may reference."""

    def __init__(self, rows: Broadcast):
        self._rows = rows

    def ranks(self, keys: pa.Array, tails: pa.ListArray | None = None) -> np.ndarray:
        """Return each key's rank, or -1 if it is in neither the head nor the per-row ``tails``."""
        lookup_keys = _to_hashable(keys)
        key_ranks = _look_up(self._commonest, lookup_keys)
        if tails is not None and len(tail := tails.flatten()):
            tail_ranks = _index_by_key(
                tail.field("key"), tail.field("rank")
            ).drop_duplicates()
            key_ranks[key_ranks < 0] = _look_up(tail_ranks, lookup_keys[key_ranks < 0])
        return key_ranks

    @cached_property
    def _commonest(self) -> pd.Series:
        return _index_by_key(
            *(column.combine_chunks() for column in self._rows.value.columns)
        )


@dataclass(frozen=True)
class Ranking:
    """A ``table`` of ``size`` keys with 0-based ``rank`` and counts ``n`` that sum to ``total``."""

    table: DataFrame
    size: int
    total: int
    head: BroadcastHead
    tail: DataFrame | None

    def with_tails(
        self,
        rows: DataFrame,
        input_cols: Sequence[str],
        extract_keys: Callable[
            [pa.RecordBatch], tuple[pa.Array, np.ndarray, np.ndarray]
        ],
    ) -> DataFrame:
        """Add the ``tail`` column that :meth:`BroadcastHead.ranks` needs for each row's keys.

        ``extract_keys`` receives chunks of ``input_cols``, which must list the largest column first.
        It returns an array of keys, plus the row index and key index of each occurrence.
        """
        key_type = self.table.schema["key"].dataType.simpleString()
        if self.tail is None:
            empty_tail = array().cast(f"array<struct<key: {key_type}, rank: long>>")
            return rows.withColumn("tail", empty_tail)
        head = self.head
        hash_col = unique_column_name(rows, "owner")

        def emit_tail_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, column=input_cols[0]):
                keys, row_idx, key_idx = extract_keys(chunk)
                in_tail = (head.ranks(keys) < 0)[key_idx]
                arrays = [
                    chunk[hash_col].take(row_idx[in_tail]),
                    keys.take(key_idx[in_tail]),
                ]
                yield pa.record_batch(arrays, [hash_col, "key"])

        # Hash collisions are harmless: colliding rows just receive each other's ranks as well.
        hashed = rows.withColumn(hash_col, xxhash64(*input_cols))
        tail_keys = hashed.select(hash_col, *input_cols).mapInArrow(
            emit_tail_keys, f"{hash_col} long, key {key_type}"
        )
        ranks_by_row = join_lookup(tail_keys, self.tail, ["key"], "inner").groupBy(
            hash_col
        )
        tails = ranks_by_row.agg(collect_set(struct("key", "rank")).alias("tail"))
        return join_lookup(hashed, tails, [hash_col]).drop(hash_col)


def rank_by_count(counts: DataFrame, head_size: int = HEAD_SIZE) -> Ranking:
    """Rank distinct keys (strings, integers or structs of two ranks) by descending count ``n``.

    Ties are broken by key. At most ``head_size`` keys are collected and broadcast.
    """
    ordered = materialize(counts, "counts").orderBy(desc("n"), "key")
    # The low 33 bits hold the row index within a sorted partition, and the rest the partition id.
    with_ids = materialize(
        ordered.withColumn("id", monotonically_increasing_id()), "ranks"
    )
    partition_id = shiftright("id", 33).cast("int")
    stats = with_ids.groupBy(partition_id).agg(count("*"), F.sum("n")).collect()
    sizes = {pid: size for pid, size, _ in stats}
    total = sum(n for *_, n in stats)
    offsets = sizes_to_offsets(
        [sizes.get(pid, 0) for pid in range(max(sizes, default=0) + 1)]
    )
    rank = lit(offsets.tolist())[partition_id] + col("id") % (1 << 33)
    table = with_ids.select("key", "n", rank.alias("rank"))

    in_head = col("rank") < head_size
    if table.schema["key"].dataType.typeName() == "string":
        in_head &= octet_length("key") <= _HEAD_KEY_BYTES
    head = table.where(in_head).drop("n").toArrow()
    size = int(offsets[-1])
    tail = table.where(~in_head).drop("n") if len(head) < size else None
    broadcast_head = BroadcastHead(counts.sparkSession.sparkContext.broadcast(head))
    return Ranking(table, size, total, broadcast_head, tail)


def _to_hashable(keys: pa.Array) -> np.ndarray:
    if not pa.types.is_struct(keys.type):
        return keys.to_numpy(zero_copy_only=False)
    first, second = (field.to_numpy() for field in keys.flatten())
    # A complex number holds two ranks exactly. Without the 0.5, all (x, x) pairs would share a hash.
    return first + (second + 0.5) * 1j


def _index_by_key(keys: pa.Array, ranks: pa.Array) -> pd.Series:
    return pd.Series(ranks.to_numpy(), _to_hashable(keys))


def _look_up(ranks: pd.Series, keys: np.ndarray) -> np.ndarray:
    result = ranks.index.get_indexer(keys)
    result[result >= 0] = ranks.to_numpy()[result[result >= 0]]
    return result
