"""Synthetic test documents. All toxic language, low-quality text and credentials are fake."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Edge cases for tokenization, counting and decoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "ONE",
    "12345 !?",
    "no\u00a0break\u2028or\u0085next\u2003line\x1cfile",
    "nul\x00inside 😀😀 İstanbul STRASSE ÉCOLE 中文 字",
    "a\r\na\n\n a\na\n",
    "ha " * 3000,
    "x" * 200_000,
]

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate mostly unique random words, with a stop word at every seventh position."""
    return [
        "the" if i % 7 == 3 else "".join(rng.choices(alphabet, k=rng.randint(3, 7)))
        for i in range(count)
    ]


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. Omitted trailing columns are null."""
    columns = SCHEMAS[name]
    records = [dict(zip(columns, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns.items()))


def documents(spark, texts):
    """Build a three-partition DataFrame from texts or word lists, with IDs starting at 0."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    arrow_table = table("documents", enumerate(joined_texts)).select(["doc_id", "text"])
    return spark.createDataFrame(arrow_table).repartition(3)


def write_corpus(data_dir: Path, **tables) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_by_doc_id(df) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def read_texts(data_dir: str) -> dict[int, str | None]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
