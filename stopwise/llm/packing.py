"""Pack document pieces into sequences using exact-fit bin packing with a best-fit fallback.

Pieces of equal length are interchangeable, so packing is planned on the length histogram. Its size
is bounded by the sequence capacity regardless of corpus size, so a single plan covers all pieces.
Spark then ranks the pieces within each length and assigns them to the plan's slots.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from stopwise.session import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, num_salts: int | None = None
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. To avoid skew on common lengths, each length is ranked in
    ``num_salts`` salt buckets, chosen by :func:`compute_salt_counts` by default. Ties are broken
    by a hash of ``doc_id`` and ``piece``, so the result doesn't depend on partitioning.

    Duplicate rows and null ids are packed like any other row, and empty input returns no rows.
    Other columns are preserved unless an output column has the same name.
    """
    materialized_df = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        materialized_df.groupBy("length").count().limit(capacity + 1).collect()
    ):
        if length not in range(1, capacity + 1):
            raise ValueError(
                f"a piece of length {length} can't go into {capacity} tokens"
            )
        counts[length] = count
    slots = np.array(list(_iter_slots(plan_sequences(counts))), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(slots.T), names=_SLOT_COLUMNS)
    )

    default_num_salts = expr(
        f"array({', '.join(map(str, compute_salt_counts(counts)))})[length]"
    )
    salt = pmod(xxhash64("doc_id", "piece"), num_salts or default_num_salts).alias(
        "salt"
    )
    salted_df = materialized_df.select("length", salt, struct("*").alias("row"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    bucket_offsets_df = (
        salted_df.groupBy("length", "salt").count().withColumn("before", rank_offset)
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked_df = salted_df.join(bucket_offsets_df, ["length", "salt"])
    ranked_df = ranked_df.withColumn(
        "rank", col("before") + row_number().over(bucket_window) - 1
    )
    assigned_df = ranked_df.join(broadcast(slots), "length")
    assigned_df = assigned_df.where("first_rank <= rank AND rank < end_rank")
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def compute_salt_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of salt buckets for each length, given its piece count.

    One task sorts a bucket's pieces and one sums a length's buckets, so both workloads are scaled
    with the square root of the count: four billion pieces give 250,000 buckets of 16,000.
    """
    return (4 * np.sqrt(counts)).astype(np.int64) + 1


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", concatenated_ids.alias("ids"), expr("parts.offset AS offsets")
    )


def plan_sequences(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, num_sequences)`` pairs that pack all pieces in the histogram ``counts``.

    Each sequence holds ``len(counts) - 1`` tokens and starts with the longest remaining piece. It
    is completed by up to three pieces that fill the gap exactly. If there are none, the best-fit
    piece is added and the search repeats. Each pattern is reused as often as the inventory allows,
    which at least halves the count of some length, so plan size barely depends on the counts.
    """
    inventory = _PieceInventory(counts)
    while longest := inventory.best_fit(len(counts) - 1):
        pattern, gap, selected = Counter(), len(counts) - 1, longest
        while selected:
            inventory.take(Counter(selected))
            pattern.update(selected)
            gap -= sum(selected)
            selected = inventory.complement(gap) or inventory.best_fit(gap)
        repeats = min(
            int(inventory.counts[length]) // count for length, count in pattern.items()
        )
        inventory.take(
            Counter({length: count * repeats for length, count in pattern.items()})
        )
        yield pattern, 1 + repeats


class _PieceInventory:
    """Remaining piece counts, plus the number of ordered length pairs and triples for each sum."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._singles = (counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: len(counts)]
        self._triples = np.convolve(self._pairs, self._singles)[: len(counts)]

    def best_fit(self, gap: int) -> list[int]:
        """Return a list with the longest available length that fits, or an empty list."""
        return np.flatnonzero(self.counts[: gap + 1])[-1:].tolist()

    def complement(self, gap: int) -> list[int]:
        """Return the fewest piece lengths, up to three, that sum to ``gap``, or an empty list.

        Ties are broken by maximizing the shortest piece, which saves short pieces for small gaps.
        """
        if self._singles[gap]:
            return [gap]
        if self._pairs[gap] and (pair := self._pair(gap)):
            return pair
        if self._triples[gap]:
            candidates = np.arange(gap // 3, 0, -1)
            for length in candidates[
                self._singles[candidates] * self._pairs[gap - candidates] > 0
            ].tolist():
                if pair := self._pair(gap - length, without=length):
                    return [*pair, length]
        return []

    def take(self, requested: Counter) -> None:
        """Remove pieces, updating the pair and triple indexes when a length is exhausted."""
        for length, count in requested.items():
            self.counts[length] -= count
            if self._singles[length] and not self.counts[length]:
                self._singles[length] = 0
                removed_pairs = 2 * self._shifted(self._singles, length)
                removed_pairs[2 * length : 2 * length + 1] += 1
                self._pairs -= removed_pairs
                self._triples -= 3 * self._shifted(self._pairs, length)
                self._triples -= 3 * self._shifted(self._singles, 2 * length)
                self._triples[3 * length : 3 * length + 1] -= 1

    def _pair(self, gap: int, without: int = 0) -> list[int]:
        available = self.counts[: gap + 1] - (np.arange(gap + 1) == without)
        candidates = np.arange(gap // 2, 0, -1)
        matches = candidates[
            (available[candidates] > (2 * candidates == gap))
            & (available[gap - candidates] > 0)
        ]
        return [gap - int(matches[0]), int(matches[0])] if len(matches) else []

    @staticmethod
    def _shifted(values: np.ndarray, shift: int) -> np.ndarray:
        return np.concatenate([np.zeros(shift, np.int64), values])[: len(values)]


def _iter_slots(plan: Iterator[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping a rank range to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, sequence_id, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
