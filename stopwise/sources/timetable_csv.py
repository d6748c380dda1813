"""Read the CSV members of many timetable archives into one DataFrame of strings.

Spark's CSV source can't read ZIP archives, can't split a file with multiline values, and applies
one file's column order to all files. Instead, members are split into blocks of complete records
during decompression, a shuffle distributes the blocks of a large archive across the cluster, and
Arrow parses each block using its own file's header.

Corruption may only be detected in a member's last bytes, long after its first blocks were emitted.
Each task therefore ends with a status row, and an anti-join drops the blocks of rejected archives.
"""

import codecs
import csv
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from stopwise.schemas import (
    BYTES,
    EXTRA_COLUMNS,
    LONG,
    TEXT,
    TIMETABLE_TABLES,
    build_schema,
)
from stopwise.session import materialize_blobs
from stopwise.sources.archives import (
    CHUNK_BYTES,
    ArchiveSplit,
    RejectedArchiveError,
    check_members,
    expand_archives,
    open_archive,
    collect_archive_problems,
    rejecting_damage,
    assign_members_to_tasks,
)

# Values read as null on an exact match, quoted or not. These are the pandas CSV reader's defaults.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches a record and its line ending. A quote only opens a quoted value at the start of a field.
_RECORD = rb'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])")*+[\r\n]'
_FIRST_RECORD = re.compile(_RECORD)
_WHOLE_RECORDS = re.compile(rb"(?:%s)*+" % _RECORD)
_BLANK_LINES = re.compile(rb"(?:[ \t]*[\r\n])*+")

_BLOCK_SCHEMA = build_schema(
    member=TEXT, header=ArrayType(TEXT), block_no=LONG, block=BYTES, n_bytes=LONG
)


def read_schedule_table(
    archives: DataFrame,
    member: str,
    columns: Sequence[str] | None = None,
    missing_values: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Read the top-level CSV ``member`` from every readable archive that contains it.

    The result has the archive's columns, then ``columns`` matched by header name (by default the
    member's standard columns), then all remaining columns in the ``extra_columns`` map.
    """
    if columns is None:
        columns = TIMETABLE_TABLES.get(
            member.removesuffix(".txt"), build_schema()
        ).names
    blocks = unpack_blocks(archives, {member: ()})
    return parse_blocks(blocks.where("problem IS NULL"), columns, missing_values)


def prevalidate_archives(
    archives: DataFrame,
    members: Mapping[str, Sequence[str]],
    agency_id: str | None = None,
) -> DataFrame:
    """Replace ``content`` with any ``problem`` detectable without decompressing large members.

    Checks for a corrupt ZIP directory, a missing member or column, or no routes for ``agency_id``.
    """

    def validate_split(split: ArchiveSplit) -> list[dict]:
        archive = open_archive(split.file, members)
        with rejecting_damage():
            files = {
                name: _open_member(
                    archive, name, required_columns, io.DEFAULT_BUFFER_SIZE
                )
                for name, required_columns in members.items()
            }
            if agency_id is not None:
                header, blocks = files["routes.txt"]
                agency_id_chunks = (
                    _parse_records(block, header, MISSING_VALUES)["agency_id"]
                    for block in blocks
                )
                if not any(
                    chunk.index(agency_id).as_py() >= 0 for chunk in agency_id_chunks
                ):
                    raise RejectedArchiveError(f"no routes for agency {agency_id}")
        return [{"problem": None}]

    return expand_archives(archives, build_schema(), validate_split)


def unpack_blocks(
    archives: DataFrame,
    members: Mapping[str, Sequence[str]],
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Split CSV members into numbered rows of ``member``, ``header`` and a ``block`` of records.

    ``members`` maps each member to its required columns. Every member yields at least one block.
    An archive that is corrupt or missing a member or column yields only a row with its ``problem``.

    A worker holds only a few blocks in memory at a time. Blocks are LZ4-compressed and materialized
    in the shared directory, so each member is extracted once however often the result is read.
    """

    def unpack_split(split: ArchiveSplit) -> Iterator[dict]:
        archive = open_archive(split.file, members)
        for name in filter(None, split.share):
            with rejecting_damage():
                header, blocks = _open_member(archive, name, members[name], block_bytes)
                for block_no, block in enumerate(blocks):
                    values = name, header, block_no, _compress_block(block), len(block)
                    yield dict(zip(_BLOCK_SCHEMA.names, values))
        if None in split.share:
            check_members(archive, besides=members)
        yield {"problem": None}

    df = expand_archives(
        assign_members_to_tasks(archives, members), _BLOCK_SCHEMA, unpack_split
    ).drop("location")
    df = materialize_blobs(df, "blocks", compression="none")
    rejected_df = collect_archive_problems(
        df, df.drop(*_BLOCK_SCHEMA.names, "problem").columns
    )
    valid_df = df.where("block_no IS NOT NULL").join(
        rejected_df, "archive_id", "left_anti"
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def parse_blocks(
    blocks: DataFrame,
    columns: Sequence[str],
    missing_values: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Parse the output of :func:`unpack_blocks` into ``columns`` and ``extra_columns``.

    Blocks are repartitioned by archive and block number, so a large member is parsed in parallel.
    """
    blocks = blocks.repartition("archive_id", "block_no").drop(
        "member", "block_no", "problem"
    )
    passthrough_schema = blocks.drop("header", "block", "n_bytes").schema
    schema = build_schema(
        passthrough_schema, build_schema(**dict.fromkeys(columns, TEXT)), EXTRA_COLUMNS
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_slice_block_batch, batches)):
            block_rows = zip(
                *batch.select(["block", "n_bytes", "header"]).to_pydict().values()
            )
            parsed = [
                _project_columns(
                    _parse_records(
                        _decompress_block(block, size), header, missing_values
                    ),
                    columns,
                )
                for block, size, header in block_rows
            ]
            block_indices = np.repeat(
                np.arange(len(batch)), [len(records) for records in parsed]
            )
            arrays = batch.select(passthrough_schema.names).take(block_indices).columns
            arrays += pa.concat_batches(parsed).columns
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return blocks.mapInArrow(parse_batches, schema)


def split_records(
    file: BinaryIO, block_bytes: int
) -> tuple[list[str], Iterator[bytes]]:
    """Return a CSV file's column names and its data records in blocks of about ``block_bytes``."""
    blocks = _read_blocks(file, block_bytes)
    trimmed_blocks = (block[_BLANK_LINES.match(block).end() :] for block in blocks)
    first_block = next(filter(None, trimmed_blocks), b"")
    header_match = _FIRST_RECORD.match(first_block)
    end = header_match.end() if header_match else len(first_block)
    return _deduplicate_column_names(next(_rows(first_block[:end]), [])), chain(
        [first_block[end:]], blocks
    )


def _open_member(
    archive: zipfile.ZipFile,
    name: str,
    required_columns: Sequence[str],
    block_bytes: int,
) -> tuple[list[str], Iterator[bytes]]:
    header, blocks = split_records(archive.open(name), block_bytes)
    if missing_columns := [
        column for column in required_columns if column not in header
    ]:
        raise RejectedArchiveError(
            f"missing column: {', '.join(missing_columns)} in {name}"
        )
    return header, blocks


def _compress_block(block: bytes) -> bytes:
    return pa.compress(block, "lz4", asbytes=True)


def _decompress_block(block: bytes, decompressed_size: int) -> bytes:
    return pa.decompress(block, decompressed_size, "lz4", asbytes=True)


def _slice_block_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices small enough to fit in memory once decompressed."""
    rows_per_slice = max(
        16 * CHUNK_BYTES // int(batch["n_bytes"].to_numpy().max(initial=1)), 1
    )
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def _read_blocks(file: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    buffer = file.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while chunk := file.read(max(block_bytes, len(buffer))):
        buffer += chunk
        if end := _find_last_record_boundary(buffer):
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer


def _find_last_record_boundary(data: bytes) -> int:
    """Return the offset after the last unquoted line ending. ``data`` must start with a record."""
    codes = np.frombuffer(b"\n" + data, np.uint8)
    quote_offsets = np.flatnonzero(codes == ord('"'))
    if codes[quote_offsets[::2] - 1].tobytes().translate(None, b',"\r\n'):
        # A quote inside an unquoted value breaks the much faster parity check, so use the regex.
        return _WHOLE_RECORDS.match(data).end()
    line_ends = np.flatnonzero((codes == ord("\n")) | (codes == ord("\r")))
    return next(
        int(end) for end in line_ends[::-1] if quote_offsets.searchsorted(end) % 2 == 0
    )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Keep each column name's first occurrence and rename duplicates to ``name.1``, ``name.2``."""
    names: list[str] = []
    for name in header:
        candidate, suffix = name, 0
        while candidate in names:
            suffix += 1
            candidate = f"{name}.{suffix}"
        names.append(candidate)
    return names


def _rows(block: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(block)))
    return csv.reader(io.StringIO(block.decode(errors="replace"), newline=""))


def _parse_records(
    block: bytes, header: list[str], missing_values: Sequence[str]
) -> pa.Table:
    """Parse a block, padding short records with nulls and truncating long ones to the header.

    Arrow requires a fixed column count, so ragged rows are grouped by column count and reparsed.
    """
    if not header:
        return pa.table({})
    ragged_rows = defaultdict(list)

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        if not row.text.isspace():
            ragged_rows[row.actual_columns].append(row.text)
        return "skip"

    def parse_csv(data: bytes, num_cols: int) -> pa.Table:
        names = list(map(str, range(num_cols)))
        # Prepend a blank line so Arrow doesn't mistake a value's first bytes for a byte-order mark.
        return arrow_csv.read_csv(
            pa.BufferReader(b"\n" + data),
            arrow_csv.ReadOptions(
                column_names=names, use_threads=False, block_size=len(data) + 2
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=handle_invalid_row
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()),
                include_columns=names[: len(header)],
                null_values=missing_values,
                strings_can_be_null=True,
            ),
        ).rename_columns(header[:num_cols])

    regular_table = parse_csv(block.decode(errors="replace").encode(), len(header))
    ragged_tables = [
        parse_csv("\n".join(rows).encode(), num_cols)
        for num_cols, rows in list(ragged_rows.items())
    ]
    return pa.concat_tables([regular_table, *ragged_tables], promote_options="default")


def _project_columns(records: pa.Table, columns: Sequence[str]) -> pa.RecordBatch:
    """Select ``columns``, filling missing ones with nulls, and pack the rest into a map column."""
    num_rows = len(records)
    arrays = {name: records[name].combine_chunks() for name in records.column_names}
    selected = [
        arrays.pop(name) if name in arrays else pa.nulls(num_rows, "string")
        for name in columns
    ]
    row_idx, col_idx = np.divmod(np.arange(num_rows * len(arrays)), max(len(arrays), 1))
    extra_columns = pa.MapArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * len(arrays),
        pa.array(list(arrays), pa.string()).take(col_idx),
        pa.chunked_array(arrays.values(), pa.string())
        .combine_chunks()
        .take(col_idx * num_rows + row_idx),
    )
    return pa.RecordBatch.from_arrays(
        [*selected, extra_columns], [*columns, *EXTRA_COLUMNS.names]
    )
