"""Detect and remove benchmark passages in training documents, using one FM-index per shard."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, octet_length, pmod, xxhash64

from stopwise.llm.batches import (
    CHUNK_BYTES,
    annotate,
    sizes_to_offsets,
    iter_chunks,
    to_list_array,
    ranges,
    count_unique,
)
from stopwise.llm.columns import whole_text
from stopwise.llm.fm_index import FMIndex
from stopwise.llm.words import ALPHANUMERIC, TokenizedTexts, concat_utf8, split_words
from stopwise.session import scratch_path
from stopwise.storage.files import Folder, open_task_input, task_output

_SPANS = "array<struct<start long, end long, first_word long, n_words long>>"
_FOUND = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS}, clean_text string"

# When benchmark blocks are read from storage, amortize each read over this many shards.
_SHARDS_AT_ONCE = 8

# Symbol that terminates each document in a shard. Word ids start at the next value.
_SEPARATOR = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag every word covered by a match of ``window_size`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A shorter item forms a single window, unless
    it has no words. Words are runs of ASCII letters, digits and non-ASCII characters, and matching
    is case-insensitive for A-Z. Adds the following columns, replacing any with the same names:

    - ``n_words`` and ``n_hit``: the total and flagged word counts;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``spans``: the runs of flagged words, with ``start`` and exclusive ``end`` in code points,
      ``first_word`` and ``n_words``;
    - ``clean_text``: the text with the spans removed.

    Each task indexes its own partition in shards of about ``shard_bytes``, keeping documents whole.
    Documents are read once and never shuffled, and each index is built once regardless of benchmark
    size. A benchmark of up to ``block_bytes`` is serialized with the tasks. A larger one is written
    to the shared scratch directory in blocks of about that size, which tasks search one at a time.
    Tasks must be able to access that directory through Arrow.

    A null text has no words and a null ``clean_text``. An item with a null id flags words but is
    not listed, and a window shared by several items lists them all. Each row is searched
    independently, including duplicates and rows with null ids. An empty benchmark flags nothing,
    and empty ``docs`` returns no rows.
    """
    items = benchmark.select(col("item_id").cast("string"), whole_text()).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 0) / block_bytes)
    if num_blocks > 1:
        blocks = _store_blocks(items, window_size, num_blocks)
        chunk_bytes = shard_bytes * _SHARDS_AT_ONCE
    else:
        blocks = [_Windows.of(items.toArrow(), window_size)]
        chunk_bytes = shard_bytes
    search = partial(_search_shards, blocks=blocks, shard_bytes=shard_bytes)
    annotated = annotate(docs, search, _FOUND, chunk_bytes=chunk_bytes)
    return annotated.withColumn("clean_text", coalesce("clean_text", "text"))


class _Windows(NamedTuple):
    """The deduplicated word windows (n-grams) of a set of benchmark items.

    ``ids`` holds the items' concatenated words as indices into ``vocabulary``. Each window is a
    slice of ``ids`` defined by ``starts`` and ``sizes``. ``holders`` lists the items that contain
    each window, as indices into ``item_ids``.
    """

    vocabulary: pa.Array
    ids: pa.Array
    starts: pa.Array
    sizes: pa.Array
    holders: pa.ListArray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "_Windows":
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        window_counts = np.maximum(words.counts - window_size + 1, words.counts > 0)
        item_indices = np.repeat(np.arange(len(items), dtype=np.int32), window_counts)
        starts = ranges(words.bounds[:-1], window_counts)
        sizes = words.counts.clip(max=window_size)[item_indices]
        phrases = _build_padded_phrases(words.ids + 1, starts, sizes)
        _, unique_indices, window_ids = np.unique(
            phrases, axis=0, return_index=True, return_inverse=True
        )
        order = np.argsort(window_ids)
        return cls(
            words.vocabulary,
            *(
                pa.array(x, pa.int32())
                for x in (words.ids, starts[unique_indices], sizes[unique_indices])
            ),
            to_list_array(window_ids[order], item_indices[order], len(unique_indices)),
            items["item_id"].combine_chunks().cast(pa.string()),
        )


@dataclass(frozen=True)
class _StoredBlocks:
    """Lazily reads each benchmark block's :class:`_Windows` from its Arrow file."""

    files: list[str]

    def __iter__(self) -> Iterator[_Windows]:
        for uri in self.files:
            with open_task_input(uri) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            yield _Windows(*(column.flatten() for column in batch.columns))


def _store_blocks(items: DataFrame, window_size: int, count: int) -> _StoredBlocks:
    """Hash-partition the items into ``count`` blocks, each built and written by a single task."""
    output_dir = Folder(
        items.sparkSession, scratch_path(items.sparkSession, "benchmark")
    ).uri

    def write_block(block: pa.Table) -> pa.Table:
        windows = _Windows.of(block, window_size)
        columns = [
            pa.ListArray.from_arrays([0, len(field)], field) for field in windows
        ]
        batch = pa.record_batch(columns, windows._fields)
        uri = f"{output_dir}/{block['block'][0]}.arrow"
        with task_output(uri) as file, pa.ipc.new_file(file, batch.schema) as writer:
            writer.write(batch)
        return pa.table({"uri": [uri]})

    bucketed = items.withColumn("block", pmod(xxhash64("item_id", "text"), count))
    block_uris = bucketed.groupBy("block").applyInArrow(write_block, "uri string")
    return _StoredBlocks([uri for (uri,) in block_uris.collect()])


class _Shard:
    """An FM-index over a batch of texts, with the matches accumulated so far."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, ALPHANUMERIC)
        self._texts, self._words = texts, words
        self._index = FMIndex(
            np.insert(words.ids + _SEPARATOR + 1, words.bounds[1:], _SEPARATOR)
        )
        self._separators = words.bounds[1:] + np.arange(len(texts))
        self._hit = np.zeros(len(words.ids), bool)
        self._item_ids = [set() for _ in range(len(texts))]

    def search(self, windows: _Windows) -> None:
        """Flag the words of every window match and record the matched item ids for each text."""
        starts = windows.starts.to_numpy()
        sizes = windows.sizes.to_numpy()
        symbol_map = pc.add(
            pc.index_in(windows.vocabulary, self._words.vocabulary), _SEPARATOR + 1
        )
        symbols = (
            symbol_map.fill_null(0).to_numpy().astype(np.int32)[windows.ids.to_numpy()]
        )
        oov_cumsum = sizes_to_offsets(symbols == 0)
        candidates = np.flatnonzero(oov_cumsum[starts] == oov_cumsum[starts + sizes])
        suffixes, counts = self._index.search(
            _build_padded_phrases(symbols, starts[candidates], sizes[candidates])
        )
        positions = self._index.locate(ranges(suffixes, counts))
        window_ids = np.repeat(candidates, counts)
        rows = np.searchsorted(self._separators, positions)
        self._hit[ranges(positions - rows, sizes[window_ids])] = True

        pairs, _ = count_unique(rows << 32 | window_ids)
        item_indices = windows.holders.take(pairs.astype(np.int32))
        rows = pairs[pc.list_parent_indices(item_indices).to_numpy()] >> 32
        pairs, _ = count_unique(rows << 32 | item_indices.flatten().to_numpy())
        item_ids = windows.item_ids.take(pairs.astype(np.int32)).to_pylist()
        for row, item_id in zip(pairs >> 32, item_ids):
            self._item_ids[row].add(item_id)

    def findings(self) -> dict[str, pa.Array]:
        """Return the output columns. ``clean_text`` is null for texts with no matches."""
        texts, words = self._texts, self._words
        spans = _merge_spans(texts, words, self._hit)
        item_ids = [sorted(ids - {None}) for ids in self._item_ids]
        clean_texts = [
            _remove_spans(texts[row].as_py(), row_spans) if row_spans else None
            for row, row_spans in enumerate(spans.to_pylist())
        ]
        return {
            "n_words": pa.array(words.counts),
            "n_hit": pa.array(np.diff(sizes_to_offsets(self._hit)[words.bounds])),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "spans": spans,
            "clean_text": pa.array(clean_texts, pa.string()),
        }


def _search_shards(
    chunk: pa.RecordBatch, blocks: Iterable[_Windows], shard_bytes: int
) -> dict:
    shards = [_Shard(batch["text"]) for batch in iter_chunks([chunk], shard_bytes)]
    for windows in blocks:
        for shard in shards:
            shard.search(windows)
    results = [shard.findings() for shard in shards]
    return {
        name: pa.concat_arrays([result[name] for result in results])
        for name in results[0]
    }


def _build_padded_phrases(
    symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a zero-padded matrix with one row per slice of ``symbols``."""
    padded = np.append(symbols, np.int32(0))
    positions = range(sizes.max(initial=1))
    return np.column_stack(
        [padded[np.where(k < sizes, starts + k, -1)] for k in positions]
    )


def _merge_spans(
    texts: pa.Array, words: TokenizedTexts, is_hit: np.ndarray
) -> pa.ListArray:
    extends_span = np.zeros(len(is_hit) + 1, bool)
    extends_span[1:-1] = is_hit[:-1] & is_hit[1:]
    extends_span[words.bounds] = False
    first_words = np.flatnonzero(is_hit & ~extends_span[:-1])
    last_words = np.flatnonzero(is_hit & ~extends_span[1:])
    rows = np.searchsorted(words.bounds, first_words, side="right") - 1

    data, offsets = concat_utf8(texts)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    byte_offsets = np.array(
        [offsets[rows], words.edges[first_words, 0], words.edges[last_words, 1]]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    fields = {
        "start": starts - text_starts,
        "end": ends - text_starts,
        "first_word": first_words - words.bounds[rows],
        "n_words": last_words - first_words + 1,
    }
    return to_list_array(rows, pa.record_batch(fields).to_struct_array(), len(texts))


def _remove_spans(text: str, spans: list[dict]) -> str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends))
