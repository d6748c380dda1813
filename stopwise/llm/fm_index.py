"""A word-level FM-index over a single shard, with batched phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The wavelet
tree is laid out level by level, as in Claude and Navarro, "The wavelet matrix" (2012).
"""

import numpy as np


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        self.zeros = len(bits) - int(self._ones_through[-1])

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        shifted = self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        return shifted & 1 == 1, self._ones_through[positions >> 6] - np.bitwise_count(
            shifted
        )


class WaveletTree:
    """Supports rank queries over a symbol sequence, using one bit vector per symbol bit.

    Each level stably partitions the symbols by one bit, zeros first. Levels start at the least
    significant bit, so the leaves are sorted by symbol and a rank includes all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols in the sequence, plus equal symbols before each position.

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            stored_bits, ones_before = bits.read(positions)
            goes_right = stored_bits if symbols is None else symbols >> level & 1
            positions = np.where(
                goes_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """Finds phrases in a sequence of positive ``symbols`` without storing the original sequence."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_every == 0
        self._rows = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        ``phrases`` has one zero-padded phrase per row, made of symbols from the indexed sequence.
        """
        bounds = np.tile([[0], [self._rows]], len(phrases))
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (symbols > 0))
            bounds[:, active] = self._preceding.rank(bounds[:, active], symbols[active])
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Convert suffix array rows to text positions by LF-mapping back to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            rows = self._preceding.rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel.

    Uses prefix doubling. The first pass sorts by as many symbols as fit in an int64. Each later
    pass doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 8)
    prefix_len = 63 // symbol_bits
    keys = np.zeros(size, np.int64)
    for offset in range(min(prefix_len, size)):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]
    suffix_array, ranks = np.empty((2, size), np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array
