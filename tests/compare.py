"""Compare results as multisets of rows, with tolerance only for floating-point error."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from stopwise.storage.table import Table


def records(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, using Arrow to avoid depending on the system time zone."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to sorted tuples, normalizing timestamps to naive UTC."""
    if isinstance(rows, (DataFrame, pa.Table)):
        rows = records(rows)
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return sorted((tuple(map(_normalize_value, row)) for row in values), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        rows_match = got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        )
        assert (
            rows_match
        ), f"got {got}, wanted {wanted} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without executing the query."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.toArrow()
    return get_physical_plan(df)


@contextmanager
def noting_reads() -> Iterator[set[tuple[str, str]]]:
    """Record a ``(table name, partition)`` pair for each partition read within the context."""
    reads, original_read = set(), Table.read

    def read_and_record(table, partitions=None, **options):
        reads.update((table.name, partition) for partition in table.folders(partitions))
        return original_read(table, partitions, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", read_and_record)
        yield reads


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (v is None, v) for v in (0 if isinstance(v, float) else v for v in row)
    ]
    return non_float_key, [v for v in row if isinstance(v, float) and not math.isnan(v)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
