"""Exact BM25 ranking of all documents for a set of queries, using integer arithmetic.

Documents are sparse vectors of per-term scores and queries are sparse vectors of term counts, so a
BM25 score is an inner product. Each task searches its own partition using ball trees. Texts and
postings are never shuffled; only term counts and each task's top-k results per query are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count_if,
    desc,
    length,
    octet_length,
    pmod,
    xxhash64,
)

from stopwise.llm.ball_tree import Ball, TopKSearch, SparseRows
from stopwise.llm.batches import (
    annotate,
    iter_chunks,
    from_blobs,
    run_starts,
    count_unique,
    to_blobs,
)
from stopwise.llm.columns import whole_text
from stopwise.llm.words import ALPHANUMERIC, split_words
from stopwise.operators.picks import salted_top_per_key
from stopwise.session import materialize_and_measure, scratch_path, temporary_tables

_TERM_DTYPE = np.dtype([("term", "<i4"), ("tf", "<i4")])


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters as integers: k1 in tenths and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weights(self, doc_freqs: np.ndarray, documents: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        ratios = (
            (2 * documents + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def stretches(self, sizes: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """Return the length normalization factors, in percent, for documents of ``sizes`` terms."""
        scaled_lengths = [
            self.b_percent * size * documents // terms for size in sizes.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)

    def saturations(
        self, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return the term frequency saturation factors that scale the IDF, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_norms)


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    count: int = 20,
    params: BM25Params = BM25Params(),
    block_bytes: int = 1 << 20,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``rank`` for the top ``count`` documents per ``item_id``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The score
    is the sum of IDF times saturation over the terms in the query's ``text``, including repeats.
    Corpus statistics cover all documents with at least one term. Only positive scores are ranked,
    starting at 1. Ties are broken by ascending id, with nulls last.

    Queries are sent to tasks in blocks of about ``block_bytes``, and each block scans the texts
    once. Each tree holds ``shard_bytes`` of term counts. Neither setting affects the result.

    Texts are never truncated, and null or empty texts match nothing. Duplicate documents are
    counted and ranked separately. Identical queries are deduplicated, while different texts with
    the same id (including null) are ranked separately. Other columns are ignored, and empty input
    returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text")
    queries = queries.select("item_id", whole_text()).distinct()
    query_bytes = queries.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = max(math.ceil((query_bytes or 0) / block_bytes), 1)
    path = scratch_path(spark, "rankings")
    order_by = [desc("score"), asc_nulls_last("doc_id")]
    for block in range(num_blocks):
        query_block = queries.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        )
        with temporary_tables(spark):
            candidates = _top_k_per_partition(
                texts, query_block, count, params, shard_bytes
            )
            top_k = salted_top_per_key(candidates, ["query"], order_by, count, "rank")
            top_k = top_k.select("item_id", col("rank").cast("int"), "doc_id", "score")
            top_k.write.mode("append").parquet(path)
    return spark.read.schema(top_k.schema).parquet(path)


def _top_k_per_partition(
    texts: DataFrame,
    query_block: DataFrame,
    count: int,
    params: BM25Params,
    shard_bytes: int,
) -> DataFrame:
    queries = query_block.toArrow()
    words = split_words(queries["text"].combine_chunks(), ALPHANUMERIC)
    cells, term_freqs = count_unique(words.owners() << 32 | words.ids)
    query_starts = run_starts(cells >> 32)
    query_vectors = SparseRows(
        np.append(query_starts, len(cells)), cells & 0xFFFFFFFF, term_freqs
    )
    item_ids = queries["item_id"].combine_chunks().take(cells[query_starts] >> 32)

    doc_vectors, corpus_stats = materialize_and_measure(
        _count_terms(texts, words.vocabulary),
        "term-counts",
        documents=count_if(col("size") > 0),
        terms=F.sum("size"),
    )
    idf = params.weights(
        _compute_document_frequencies(doc_vectors, len(words.vocabulary)),
        corpus_stats["documents"],
    )

    def build_tree(shard: pa.RecordBatch) -> Ball:
        entries, offsets = from_blobs(shard["terms"], _TERM_DTYPE)
        length_norms = params.stretches(shard["size"].to_numpy(), **corpus_stats)
        saturated_tf = params.saturations(
            entries["tf"], np.repeat(length_norms, np.diff(offsets))
        )
        ids = np.column_stack([shard["doc_id"].is_null(), shard["doc_id"].fill_null(0)])
        return Ball(
            ids,
            SparseRows(offsets, entries["term"], idf[entries["term"]] * saturated_tf),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = TopKSearch(query_vectors, count, id_width=2)
        for shard in iter_chunks(batches, shard_bytes, "terms"):
            search.descend(build_tree(shard))
        query_idx, hit_idx = np.nonzero(search.scores)
        is_null, doc_id = search.ids[query_idx, hit_idx].T
        hits = {
            "doc_id": pa.array(doc_id, mask=is_null > 0),
            "score": search.scores[query_idx, hit_idx],
        }
        yield pa.record_batch(
            {"query": query_idx, "item_id": item_ids.take(query_idx), **hits}
        )

    id_type = query_block.schema["item_id"].dataType.simpleString()
    schema = f"query long, item_id {id_type}, doc_id long, score long"
    return doc_vectors.where(length("terms") > 0).mapInArrow(search_partition, schema)


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Compute each document's total term count (``size``) and vocabulary term counts (``terms``)."""

    def count_chunk_terms(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"], ALPHANUMERIC)
        term_ids = (
            pc.index_in(words.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        cells, term_freqs = count_unique(
            (words.owners() << 32 | term_ids)[term_ids >= 0]
        )
        entries = np.rec.fromarrays([cells & 0xFFFFFFFF, term_freqs], _TERM_DTYPE)
        offsets = np.searchsorted(cells >> 32, np.arange(len(chunk) + 1))
        return {"size": words.counts, "terms": to_blobs(entries, offsets)}

    return annotate(texts, count_chunk_terms, "size long, terms binary").drop("text")


def _compute_document_frequencies(doc_vectors: DataFrame, terms: int) -> np.ndarray:
    """Count the documents that contain each term in the query block's vocabulary."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms, np.int64)
        for chunk in iter_chunks(batches, column="terms"):
            counts += np.bincount(
                from_blobs(chunk["terms"], _TERM_DTYPE)[0]["term"], minlength=terms
            )
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = doc_vectors.select("terms").mapInArrow(
        count_doc_freqs, "term long, n long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(terms, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return doc_freqs
