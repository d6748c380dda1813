import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from stopwise.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.made_up import collect_by_doc_id, documents, generate_words, write_corpus


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: " ".join(generate_words(rng, 80)) for doc_id in range(100)}
    question = " ".join(generate_words(rng, 15))
    footer = "\nAll rights reserved."
    # "zxqor" and its variants are synthetic placeholders for toxic terms.
    toxic = {
        doc_id: " ".join([*generate_words(rng, 80), "zxqor", "zxqors"])
        for doc_id in range(100, 115)
    }
    texts = clean | toxic | {doc_id: clean[doc_id] + footer for doc_id in range(10, 20)}
    texts |= {
        200: clean[1],
        201: f"{clean[2]} more",
        3: f"{clean[3]} {question}",
        202: question,
    }
    data_dir = write_corpus(
        tmp_path,
        documents=texts.items(),
        labels=[(doc_id, 1, int(doc_id in toxic)) for doc_id in range(112)],
        benchmark=[(1, question)],
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(piece["ids"], "<u4")[:-1])
        for doc_id, piece in collect_by_doc_id(
            corpus_pipeline.run(spark, data_dir)
        ).items()
    }
    assert decoded_texts == clean | {10: texts[10], 3: f"{clean[3]} "}


def test_decontamination_updates_text_length(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "é cut me", "xx", 8)], benchmark=[(1, "cut me")]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.cut_benchmarks(spark, docs, data_dir).collect() == [
        (1, "é ", "xx", 2)
    ]


def test_deduplicates_shared_passage_and_drops_near_duplicate_entirely(spark):
    rng = random.Random(0)
    passage, body, ending, unique_text = (
        " ".join(generate_words(rng, size)) for size in (60, 200, 10, 90)
    )
    original = f"{passage}\n{body}\n{ending}"
    docs = documents(
        spark, [original, f"{original} more", f"{unique_text}\n{passage}", original]
    )
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.drop_copies):
        docs = stage(spark, docs, "")
    assert dict(docs.collect()) == {0: original, 2: unique_text}


def test_keeps_one_intact_near_duplicate_and_the_quoting_document(spark):
    rng = random.Random(0)
    lines = [" ".join(generate_words(rng, 20)) for _ in range(19)]
    near_duplicates = [
        "\n".join([*lines, " ".join(generate_words(rng, 21))]) for _ in range(8)
    ]
    docs = documents(
        spark, [*near_duplicates, f"{lines[0]}\n{lines[1]}\nwell said indeed"]
    )
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.drop_copies):
        docs = stage(spark, docs, "")
    assert dict(docs.collect()) == {0: near_duplicates[0], 8: "well said indeed"}


def test_stages_process_long_texts_without_truncation(spark, tmp_path):
    rng = random.Random(0)
    long_texts = [" ".join(generate_words(rng, 30_000)) for _ in range(4)]
    question = " ".join(generate_words(rng, 15))
    footer = "\nAll rights reserved."
    texts = {
        doc_id: " ".join(generate_words(rng, 200)) + footer * (doc_id < 5)
        for doc_id in range(100)
    }
    # "zxqor" is a synthetic placeholder for a toxic term.
    texts |= {
        doc_id: " ".join([*generate_words(rng, 200), "zxqor"])
        for doc_id in range(100, 115)
    }
    texts |= {
        200: f"{long_texts[0]} zxqor",
        201: long_texts[1] + footer,
        202: f"{long_texts[2]} {question}",
    }
    texts |= {203: f"{long_texts[1]} too", 204: f"{long_texts[2]} {long_texts[3]}"}
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(115)]
    items = [(1, question)]
    data_dir = write_corpus(
        tmp_path, documents=texts.items(), labels=labels, benchmark=items
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokens_by_doc_id = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, data_dir)
        .where("doc_id >= 200")
        .sort("piece")
        .collect()
    ):
        tokens_by_doc_id[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc_id.items()
    }
    assert decoded_texts == {
        201: long_texts[1],
        202: f"{long_texts[2]} ",
        204: texts[204],
    }
