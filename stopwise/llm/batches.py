"""Pass text to NumPy in chunks to keep worker memory independent of partition size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode_outer, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.llm.columns import whole_text, with_fields

CHUNK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = 1 << 20) -> None:
    """Limit Arrow batches sent to Python to about ``max_bytes``, unless a limit is already set.

    Spark's default is 64 MB. Each task holds several off-heap copies of its batch, and the executor
    retains much of that memory afterwards. A text that exceeds the limit is still sent whole.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, max_bytes)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of at most ``chunk_bytes`` of ``column`` plus one value."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(lengths) - lengths) // chunk_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
            # Workers are reused, and Arrow's pool would otherwise retain memory NumPy can't use.
            pa.default_memory_pool().release_unused()


def annotate(
    docs: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    input_cols: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each chunk of rows.

    Each chunk contains a non-null ``text`` and the ``input_cols``. No other column leaves the JVM,
    and there is no shuffle. Existing columns with the same names as the new ones are replaced.
    """
    return annotate_blobs(
        docs, compute_fn, schema, [whole_text(), *input_cols], chunk_bytes
    )


def annotate_blobs(
    df: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    input_cols: Sequence[Column | str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like :func:`annotate`, but pass only ``input_cols``, chunked by the first one's byte size."""
    size_col = df.select(*input_cols).columns[0]
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes, size_col
        ):
            yield pa.RecordBatch.from_pydict(
                compute_fn(chunk), arrow_schema
            ).to_struct_array()

    # Wrap the UDF in explode so that a downstream filter on its result doesn't evaluate it again.
    return with_fields(df, explode_outer(array(annotate_udf(struct(*input_cols)))))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and their counts."""
    keys = np.sort(keys)
    starts = run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def to_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The input must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the slices between ``offsets`` as binary, which Spark transfers without parsing."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(blobs: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_blobs` into values of dtype ``kind`` and offsets."""
    sizes = pc.binary_length(blobs).to_numpy() // kind.itemsize
    return np.frombuffer(
        b"".join(blobs.to_numpy(zero_copy_only=False)), kind
    ), sizes_to_offsets(sizes)
