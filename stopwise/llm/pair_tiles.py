"""Compute exact counts of rank pairs by direct addressing into square tiles of the pair matrix.

Ranks are in descending order of frequency, so pairs concentrate in a few tiles near the origin.
Those tiles are counted in a dense array, without sorting or hashing pairs. The many sparse tiles
are stored as sorted lists of nonzero cells. In both cases, only nonzero cells are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopwise.llm.batches import iter_chunks, from_blobs, run_starts, to_blobs

SIDE_BITS = 8
CELL_BITS = 2 * SIDE_BITS

# For tiles with at least this many entries, counting in a dense array is faster than sorting.
DENSE_THRESHOLD = (1 << CELL_BITS) // 8

_SIDE_MASK = (1 << SIDE_BITS) - 1
_CELL_MASK = (1 << CELL_BITS) - 1
_PACKED_DTYPES = {
    "tiles": np.dtype("<i8"),
    "cells": np.dtype("<u2"),
    "counts": np.dtype("<u4"),
}

_MIN_LANES = 512
_PAIRS_PER_LANE = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


class Entries(NamedTuple):
    """Pair ``counts`` keyed by ``tiles`` and ``cells``. A tile id encodes its row and column."""

    tiles: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray) -> "Entries":
        """Create an entry with a count of 1 for each pair."""
        left = left.astype(np.int64)
        right = right.astype(np.int64)
        cells = (left & _SIDE_MASK) << SIDE_BITS | right & _SIDE_MASK
        return cls(
            left >> SIDE_BITS << 32 | right >> SIDE_BITS, cells, np.ones_like(cells)
        )

    def pairs(self) -> Pairs:
        """Decode the left and right ranks of each entry."""
        left = self.tiles >> 32 << SIDE_BITS | self.cells >> SIDE_BITS
        return left, (self.tiles & 0xFFFFFFFF) << SIDE_BITS | self.cells & _SIDE_MASK

    def where(self, mask: np.ndarray) -> "Entries":
        """Return the entries selected by ``mask``."""
        return Entries(*(column[mask] for column in self))

    def stripes(self) -> np.ndarray:
        """Return each entry's stripe, a range of rows within its tile that is never split.

        By Zipf's law, a tile's share of the pairs decreases with the product of its row and column.
        The first tile therefore has one stripe per row, while distant tiles have a single stripe.
        """
        _, exponent = np.frexp(
            ((self.tiles >> 32) + 1.0) * ((self.tiles & 0xFFFFFFFF) + 1.0)
        )
        return self.cells >> np.minimum(SIDE_BITS + exponent - 1, CELL_BITS)

    def lanes(self, num_lanes: int) -> np.ndarray:
        """Hash each entry's stripe to one of ``num_lanes`` lanes (shuffle buckets)."""
        stripe_keys = (self.tiles << SIDE_BITS ^ self.stripes()).view(np.uint64)
        return (stripe_keys * 0x9E3779B97F4A7C15 >> 32).view(np.int64) * num_lanes >> 32

    def added_up(self) -> "Entries":
        """Sum the counts into one entry per nonzero cell, grouped by tile and sorted by cell."""
        encoded_tiles = pa.array(self.tiles).dictionary_encode()
        tile_indices = encoded_tiles.indices.to_numpy().astype(np.int64)
        is_dense_tile = np.bincount(tile_indices) >= DENSE_THRESHOLD
        dense_mask = is_dense_tile[tile_indices]
        dense_slots = np.cumsum(is_dense_tile) - 1

        addresses = (
            dense_slots[tile_indices[dense_mask]] << CELL_BITS | self.cells[dense_mask]
        )
        dense_counts = np.bincount(addresses, self.counts[dense_mask])
        nonzero = np.flatnonzero(dense_counts)
        dense_keys = (
            np.flatnonzero(is_dense_tile)[nonzero >> CELL_BITS] << CELL_BITS
            | nonzero & _CELL_MASK
        )

        sparse_keys = tile_indices[~dense_mask] << CELL_BITS | self.cells[~dense_mask]
        order = np.argsort(sparse_keys)
        group_starts = run_starts(sparse_keys[order])
        sparse_counts = np.add.reduceat(self.counts[~dense_mask][order], group_starts)

        keys = np.append(dense_keys, sparse_keys[order[group_starts]])
        counts = np.append(dense_counts[nonzero].astype(np.int64), sparse_counts)
        tile_ids = encoded_tiles.dictionary.to_numpy()
        return Entries(tile_ids[keys >> CELL_BITS], keys & _CELL_MASK, counts)


def find_frequent_pairs(
    df: DataFrame,
    extract_pairs: Callable[[Iterator[pa.RecordBatch]], Iterable[Pairs]],
    min_count: int,
    max_pairs: int,
) -> DataFrame:
    """Return pairs that occur at least ``min_count`` times, as a struct ``key`` and count ``n``.

    ``extract_pairs`` yields a partition's pairs in batches that fit in memory. Each batch is
    pre-aggregated before the shuffle, so even the most frequent pair costs one cell per batch.
    Stripes are hashed into enough lanes to keep each lane small for up to ``max_pairs`` pairs.
    Each task merges its lanes sequentially and holds only one full lane in memory at a time.
    """
    num_lanes = max(_MIN_LANES, max_pairs // _PAIRS_PER_LANE)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in extract_pairs(batches):
            entries = Entries.of(*pairs).added_up()
            lanes = entries.lanes(num_lanes)
            order = np.argsort(lanes, kind="stable")
            offsets = np.append(run_starts(lanes[order]), len(order))
            packed = {
                name: to_blobs(column[order].astype(dtype), offsets)
                for column, (name, dtype) in zip(entries, _PACKED_DTYPES.items())
            }
            yield pa.record_batch({"lane": lanes[order[offsets[:-1]]], **packed})

    def filter_frequent(entries: Entries) -> pa.RecordBatch:
        entries = entries.where(entries.counts >= min_count)
        return pa.record_batch(
            {"key": pair_keys(*entries.pairs()), "n": entries.counts}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = Entries(*np.zeros((3, 0), np.int64))
        for chunk in iter_chunks(batches, column="tiles"):
            incoming = (
                from_blobs(chunk[name], dtype)[0]
                for name, dtype in _PACKED_DTYPES.items()
            )
            totals = Entries(*map(np.append, pending, incoming)).added_up()
            in_last_lane = totals.lanes(num_lanes) == chunk["lane"][-1].as_py()
            pending = totals.where(in_last_lane)
            yield filter_frequent(totals.where(~in_last_lane))
        yield filter_frequent(pending)

    partial_counts_df = df.mapInArrow(
        compute_partial_counts, "lane long, tiles binary, cells binary, counts binary"
    )
    sorted_df = partial_counts_df.repartition("lane").sortWithinPartitions("lane")
    return sorted_df.mapInArrow(
        merge_counts, "key struct<left: long, right: long>, n long"
    )


def pair_keys(left: np.ndarray, right: np.ndarray) -> pa.StructArray:
    """Convert rank pairs to the ``key`` struct used by :func:`find_frequent_pairs`."""
    arrays = [pa.array(ranks, pa.int64()) for ranks in (left, right)]
    return pa.StructArray.from_arrays(arrays, ["left", "right"])
