import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopwise.llm import queries
from stopwise.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_sequences,
    compute_salt_counts,
)
from stopwise.llm.tokens import (
    DEFAULT_TOKENIZER,
    Encoder,
    FragmentEncoder,
    tokenize_into_pieces,
)
from tests.compare import assert_same_rows, records
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, read_texts
from tests.plain_feeds import group_by_key

FRAGMENTS = [
    *" \n\t.,'s1aé中😀\u00a0\u0085\u2003\u3000\x1c<",
    " the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encoders() -> tuple[Encoder, Encoder]:
    tokenizer_json = Path(tokenizer_file()).read_text()
    assert FragmentEncoder.suits(tokenizer_json)
    return Encoder(tokenizer_json), FragmentEncoder(tokenizer_json, memory_bytes=5000)


def assert_gapless(pieces: list[dict], capacity: int) -> None:
    for sequence in group_by_key(pieces, lambda piece: piece["sequence_id"]).values():
        next_offset = 0
        for piece in sorted(sequence, key=lambda piece: piece["offset"]):
            assert piece["offset"] == next_offset
            next_offset += piece["length"]
        assert next_offset <= capacity


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_fragment_encoding_matches_full_text_encoding(encoders, texts):
    expected, actual = (encoder.encode(pa.array(texts)) for encoder in encoders)
    assert all(map(np.array_equal, expected, actual))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 4) | st.integers(0, 10**12), min_size=1, max_size=40))
def test_plan_packs_every_piece_once_within_capacity(counts):
    packed_counts = Counter()
    for pattern, repeats in plan_sequences(np.array([0, *counts])):
        assert 0 < sum(pattern.elements()) <= len(counts)
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_exact_complements_use_fewer_sequences_than_best_fit_decreasing():
    lengths = [44, 44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 28, 28, 20]
    plan = plan_sequences(np.bincount(lengths, minlength=101))
    assert (
        sum(repeats for _, repeats in plan)
        == 3
        < plain.best_fit_decreasing(lengths, 100)
    )


def test_sample_is_packed_losslessly_into_minimum_sequences(spark, larger_sample_dir):
    pieces = records(queries.packing(spark, larger_sample_dir))
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces_by_doc_id = group_by_key(
        sorted(pieces, key=lambda row: row["piece"]), lambda row: row["doc_id"]
    )
    for doc_id, text in read_texts(larger_sample_dir).items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(token_ids) % 2048 or 2048, len(token_ids), 2048)]
        chunks = zip(starts, np.split(token_ids, starts[1:]))
        actual = [
            (row["start"], row["length"], row["ids_crc32"])
            for row in pieces_by_doc_id[doc_id]
        ]
        assert actual == [
            (start, len(chunk), zlib.crc32(chunk)) for start, chunk in chunks
        ]
    assert_gapless(pieces, 2048)
    min_sequences = -(-sum(row["length"] for row in pieces) // 2048)
    assert {row["sequence_id"] for row in pieces} == set(range(min_sequences))


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    path = tokenizer_file(name)
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, EDGE_CASE_TEXTS), path, 64, separator=7),
        64,
    )
    assembled = records(assemble_sequences(packed))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4") for row in assembled
    }
    restored = [[] for _ in EDGE_CASE_TEXTS]
    for piece in records(packed.orderBy("piece")):
        sequence_tail = sequences[piece["sequence_id"]][piece["offset"] :]
        restored[piece["doc_id"]] += list(sequence_tail[: piece["length"]])
    encode = Tokenizer.from_file(path).encode
    expected = [
        encode(text or "", add_special_tokens=False).ids + [7]
        for text in EDGE_CASE_TEXTS
    ]
    assert restored == expected


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    length_expr = "if(id % 2 = 0, 7, id % 50) AS length"
    pieces = spark.range(6000).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    packed = records(pack_pieces(pieces, 50))
    assert_gapless(packed, 50)
    assert_same_rows(pack_pieces(pieces.repartition(5), 50), packed)
    with pytest.raises(ValueError, match="can't go into 40"):
        pack_pieces(pieces, 40)


def test_salt_count_and_group_size_are_bounded_for_billions_of_pieces():
    counts = np.array([0, 1, 10**4, 10**10])
    salt_counts = compute_salt_counts(counts)
    assert (
        (1 <= salt_counts).all()
        and (salt_counts < 500_000).all()
        and (counts / salt_counts <= 25_000).all()
    )
