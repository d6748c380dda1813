"""Column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    transform,
    unhex,
)

WORD = r"[^\x20\x09-\x0D]+"


def whole_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_sha256() -> Column:
    """Return the 32-byte SHA-256 digest of :func:`whole_text`."""
    return unhex(sha2(whole_text(), 256))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced inside an array function's lambda is otherwise re-evaluated for every
    element. Assigning it to a separate column is not enough, since the optimizer may inline it.
    """
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no lowercased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any that have the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)
