"""Tokenize documents and cut them into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from stopwise.llm.batches import CHUNK_BYTES, sizes_to_offsets, iter_chunks, ranges
from stopwise.llm.columns import whole_text
from stopwise.llm.words import concat_utf8, slice_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes that can't begin white space: beyond ASCII, that begins with C2, E1, E2 or E3.
_IS_WORD_START = bytes(
    bytes([b]).isalnum() or 0xC3 <= b <= 0xE0 or b >= 0xE4 for b in range(256)
)
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_WORD_TERMINATOR = bytes(byte in b".,;:!?*#$%&\n" for byte in range(256))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    separator: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Each whole text's token ids and a closing ``separator``, in pieces of at most ``capacity``.

    ``tokenizer`` is a file of the ``tokenizers`` library, by default ``DEFAULT_TOKENIZER`` in the
    folder that ``TOKENIZER_DIR`` names. It is read here and broadcast. Workers encode about
    ``chunk_bytes`` of texts at a time. Less saves memory, costs time, and gives the same ids.

    A row has ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids``, as little-endian 32-bit integers. Only longer documents are cut, and all their
    pieces but the first are full. A null text is empty, and gives the separator alone. Every row is
    cut on its own, repeated rows and null ids too, so an empty table gives no rows. Other columns
    are ignored.
    """
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    encoder_class = (
        FragmentEncoder if FragmentEncoder.suits(definition.value) else Encoder
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_class(definition.value)
        for chunk in iter_chunks(batches, chunk_bytes):
            ids, bounds = encoder.encode(chunk["text"])
            closed = np.insert(ids, bounds[1:], separator).astype("<u4")
            yield _build_piece_batch(
                chunk["doc_id"], closed, np.diff(bounds) + 1, capacity
            )

    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), whole_text())
    return texts.mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


class Encoder:
    """Encodes whole texts, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        # A task has one core, so the library shouldn't start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text among them."""
        return self._encode(texts.to_numpy(zero_copy_only=False))

    def _encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(encoding.ids, np.int32)
            for some in batched(texts, 32)
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
        ]
        return np.concatenate([np.zeros(0, np.int32), *ids]), sizes_to_offsets(
            list(map(len, ids))
        )


class FragmentEncoder(Encoder):
    """Gives the same ids many times faster, by encoding each distinct word only once.

    Byte-level BPE never merges across the space before a word, nor between a letter and the
    punctuation after it. So texts are cut there, and the ids of recent fragments are remembered.
    """

    def __init__(self, definition: str, memory_bytes: int = 32 << 20):
        super().__init__(definition)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token) for token in tokens])
        self._memory_bytes = memory_bytes
        self._fragments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    @staticmethod
    def suits(definition: str) -> bool:
        """Whether this is a plain byte-level BPE, whose special tokens the cuts leave whole."""
        parts = json.loads(definition)
        splitter = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        extras = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            not parts["normalizer"]
            and splitter.items() <= (parts["pre_tokenizer"] or {}).items()
            and parts["model"].get("type") == "BPE"
            and not any(map(parts["model"].get, extras))
            and all(
                re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in parts["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = concat_utf8(texts, ending="")
        opens, letter, closes = (
            np.frombuffer(data.translate(table), bool)
            for table in (_IS_WORD_START, _IS_LETTER, _IS_WORD_TERMINATOR)
        )
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & opens[1:]
        is_cut[1:-1] |= letter[:-1] & closes[1:]
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        fragments = slice_strings(data, cuts).dictionary_encode()
        ids = self._recall(fragments.dictionary).take(fragments.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)],
        )

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """The list of ids of each of some distinct fragments."""
        if self._fragments.nbytes + self._ids.nbytes > self._memory_bytes:
            self._fragments, self._ids = self._fragments[:0], self._ids[:0]
        wanted = (
            pc.index_in(self._fragments, fragments).fill_null(len(fragments)).to_numpy()
        )
        places = np.full(len(fragments) + 1, -1)
        places[wanted] = np.arange(len(wanted))
        missing = np.flatnonzero(places[:-1] < 0)
        spaced = pc.match_substring_regex(fragments.take(missing), r"^ [\pL\pN]")
        spaced = spaced.to_numpy(zero_copy_only=False)
        words = fragments.take(missing[spaced])
        others = fragments.take(missing[~spaced])
        new_places = len(self._fragments) + np.arange(len(missing))
        places[np.concatenate([missing[spaced], missing[~spaced]])] = new_places
        encoded = [self._encode_words(words), super().encode(others)]
        new_ids = [
            pa.LargeListArray.from_arrays(bounds, ids) for ids, bounds in encoded
        ]
        self._fragments = pa.concat_arrays([self._fragments, words, others])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(places[:-1])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words that follow a space can be encoded as running text, and told apart by length."""
        ids, _ = self._encode(
            map("".join, batched(words.to_numpy(zero_copy_only=False), 128))
        )
        word_bounds = sizes_to_offsets(pc.binary_length(words).to_numpy())
        return ids, np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_bounds
        )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    rows = np.repeat(np.arange(len(sizes)), counts)
    piece = ranges(np.zeros_like(counts), counts)
    ends = sizes[rows] - (counts[rows] - 1 - piece) * capacity
    lengths = np.minimum(ends, capacity)
    offsets = (sizes_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
        }
    )
