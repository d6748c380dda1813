"""Compute shingle sets and circulant MinHash LSH bands for one chunk of texts at a time.

See Li and Li, "C-MinHash: improving minwise hashing with circulant permutation" (2022).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stopwise.llm.batches import sizes_to_offsets, ranges, run_starts
from stopwise.llm.words import hash_strings, split_words

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_UNIVERSE_BITS = 20
_TAG_BITS = 32 - _UNIVERSE_BITS
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Compute MinHash signatures of length ``bands * rows`` using only two permutations.

    The first permutation maps shingles to positions in the universe. Signature element ``k`` is the
    minimum value at those positions in the second permutation, circularly shifted by ``k``. Sets
    with Jaccard similarity ``s`` share no band with probability about ``(1 - s**rows)**bands``.
    With the defaults, that is 5e-6 at 0.75 and 5e-8 at 0.8.
    """

    bands: int = 32
    rows: int = 4
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial and circulant permutations, generated from the seed in each task."""
        rng = np.random.default_rng(self.seed)
        universe_size = 1 << _UNIVERSE_BITS
        return tuple(rng.permutation(universe_size).astype(np.uint32) for _ in range(2))

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set of 64-bit shingle hashes.

        Many shingles map to the same position in the universe, so each value is suffixed with a tag
        taken from other bits of the shingle. Otherwise, long texts in a large corpus would collide
        by chance.
        """
        (initial_perm, circulant_perm), num_hashes = (
            self.permutations,
            self.bands * self.rows,
        )
        # All shifts of a position are adjacent in memory, so each shingle takes one contiguous read.
        shifts = sliding_window_view(
            np.append(circulant_perm, circulant_perm[: num_hashes - 1]) << _TAG_BITS,
            num_hashes,
        )
        signatures = np.full((len(shingle_sets), num_hashes), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, shingle_sets):
            positions = initial_perm[shingles & (len(circulant_perm) - 1)]
            tags = shingles.astype(np.uint32)[:, None] >> _UNIVERSE_BITS
            for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
                tagged = shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
                tagged |= tags[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, tagged.min(axis=0), out=signature)
        return signatures

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's LSH bucket keys by hashing each band's index and signature values."""
        bands = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self.bands, self.rows
        )
        keys = _mix_hashes(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = _mix_hashes(keys + bands[:, :, row])
        return keys.view(np.int64)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_words`` words.

    A shorter text produces a single shingle, or an empty set if it has no words.
    """
    words = split_words(texts)
    # Append zeros to each text to pad short texts and stop shingles from crossing text boundaries.
    hashes = np.insert(
        hash_strings(words.vocabulary)[words.ids],
        np.repeat(words.bounds[1:], shingle_words),
        0,
    )
    shingles = np.zeros(len(hashes) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        shingles = _mix_hashes(shingles + hashes[offset : offset + len(shingles)])
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    shingles = shingles[ranges(starts, counts)].view(np.int64)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(sizes_to_offsets(counts))
    )
    return [
        text_shingles[run_starts(text_shingles)] for text_shingles in sorted_shingles
    ]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return values ^ values >> 32
