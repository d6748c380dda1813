"""Split a chunk of texts into words without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables marking the UTF-8 bytes that belong to a word. Both include all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in order, dictionary-encoded as ``ids`` into ``vocabulary``.

    Text ``i`` has the words ``ids[bounds[i]:bounds[i + 1]]``. ``edges`` holds each word's start and
    end byte offsets in the output of :func:`concat_utf8`.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    edges: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> TokenizedTexts:
    """Split into maximal runs of ``word_bytes`` (which must exclude newline), lowercasing ASCII."""
    data, offsets = concat_utf8(texts)
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    words_and_gaps = slice_strings(data.lower(), np.append(edges, len(data)))
    words = words_and_gaps.take(np.arange(0, len(edges), 2)).dictionary_encode()
    bounds = np.searchsorted(edges, offsets) // 2
    return TokenizedTexts(
        words.indices.to_numpy(), words.dictionary, bounds, edges.reshape(-1, 2)
    )


def concat_utf8(texts: pa.Array, ending: str = "\n") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, appending ``ending`` to each. Return the UTF-8 bytes and text offsets."""
    empty, ending = pa.array(["", ending], pa.large_string())
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_string()), ending, empty
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def slice_strings(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy string array of the UTF-8 ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
