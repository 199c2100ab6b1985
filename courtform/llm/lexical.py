"""Exact top-k lexical search with integer BM25 scores.

A score is the inner product of a query's term weights and a document's impact vector. Queries are
processed in blocks of bounded size. For each block, Spark counts the block's terms in each
document, aggregates corpus statistics, converts counts to impacts and sorts each partition's
vectors by norm. Tasks then search them as described in :mod:`courtform.llm.norm_buckets`.

Partitions are searched in waves of increasing size. Each wave starts from the score thresholds of
all earlier waves combined, so its tasks can prune from the first bucket and return only documents
that can still enter the top k.

Texts and posting lists are never shuffled, so frequent terms and duplicate documents cause no skew.
Only per-term counts and each partition's top documents per query are shuffled.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.llm.columns import clean_text, let
from courtform.llm.norm_buckets import SparseRows, TopKAccumulator
from courtform.llm.texts import byte_slices, flatten_utf8
from courtform.operators.keyed import union_by_name, top_n_per_key
from courtform.operators.series import Series, position
from courtform.session import snapshot
from courtform.sources.parquet import collect_partitions

TOKENIZE_BATCH_BYTES = 2 << 20
WEIGHT_SCALE, IMPACT_SCALE = 1_000, 1_000_000
WAVE_GROWTH = 16

# Fixed overhead added to each query's text size, which also caps the number of queries per block.
QUERY_OVERHEAD_BYTES = 512

# Terms consist of ASCII alphanumerics and non-ASCII characters. All other ASCII is a separator.
_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class LexicalSearch:
    """Retrieves the top ``k`` documents per query, with BM25's ``k1`` in tenths and ``b`` in percent.

    ``N`` is the number of documents with at least one term, ``L`` their total length in terms and
    ``n`` the length of one document. A term with document frequency ``df`` has the weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))`` per occurrence in the query. With term frequency
    ``tf`` in a document, its impact is ``10^9 * tf DIV (1000 * tf + k1_tenths * m)``, where
    ``m = 100 - b + b * n * N DIV L``.

    ``bucket_docs`` is the number of documents per bucket, ``block_bytes`` the approximate size of a
    query block, and ``first_wave`` the number of partitions in the first wave (one per core by
    default). None of these affects the results.
    """

    k: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    bucket_docs: int = 512
    block_bytes: int = 1 << 20
    first_wave: int | None = None

    def __post_init__(self):
        sizes = self.k, self.bucket_docs, self.block_bytes, self.first_wave or 1
        if min(sizes) < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"invalid settings: {self}")

    def top_k(
        self, queries: DataFrame, docs: DataFrame, query_id: str = "item_id"
    ) -> DataFrame:
        """Return each query's id with the ``rank``, ``doc_id`` and ``score`` of its top documents.

        Only positive scores are returned, so null, empty or unmatched queries and documents produce
        no rows. Ties are broken by ascending id, nulls last. Every row is treated as a separate
        query or document, without deduplication.
        """
        query_df = queries.select(
            F.col(query_id).alias("query_id"), clean_text().alias("text")
        )
        texts = docs.select(F.col("doc_id").alias("doc_id"), clean_text().alias("text"))
        query_df = self._in_blocks(query_df)
        blocks = [block for (block,) in collect_partitions(query_df, ["block"])] or [0]
        hits = union_by_name(
            self._search(query_df.filter(F.col("block") == b), texts) for b in blocks
        )
        top_hits = self._best(hits).join(query_df.select("query", "query_id"), "query")
        return top_hits.select(
            F.col("query_id").alias(query_id),
            F.col("place").alias("rank"),
            "doc_id",
            "score",
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        return top_n_per_key(
            hits, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], self.k
        )

    def _in_blocks(self, queries: DataFrame) -> DataFrame:
        """Assign each query a surrogate key ``query`` and a ``block`` number."""
        keyed = snapshot(queries.withColumn("query", F.monotonically_increasing_id()))
        byte_offset = position(F.octet_length("text") + QUERY_OVERHEAD_BYTES)
        with_offsets = (
            Series.of(keyed, [], ["query"]).looking_back(before=byte_offset).rows()
        )
        return snapshot(
            with_offsets.withColumn("block", F.expr(f"before DIV {self.block_bytes}"))
        )

    def _search(self, block: DataFrame, texts: DataFrame) -> DataFrame:
        """Return scored candidates that include the top k documents for each query in the block."""
        query_keys, query_texts = (
            c.combine_chunks() for c in block.select("query", "text").toArrow()
        )
        vocabulary = pc.unique(_extract_terms(query_texts)[1])
        counts = snapshot(_count_terms(texts, vocabulary))
        n_docs, n_terms, max_part = counts.agg(
            F.count("*"), F.sum("n_terms"), F.max("part")
        ).first()

        idf = np.zeros(len(vocabulary), np.int64)
        for term, doc_freq in (
            counts.select(F.explode("terms")).groupBy("col").count().collect()
        ):
            idf[term] = WEIGHT_SCALE * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
        query_tf = SparseRows.of(*_count_batch_terms(query_texts, vocabulary)[1:])
        # Use plain arrays, because a broadcast cannot ship this package's classes to executors.
        weights = (
            query_tf.offsets,
            query_tf.coordinates,
            query_tf.values * idf[query_tf.coordinates],
        )
        queries_bc = texts.sparkSession.sparkContext.broadcast((query_keys, weights))

        def scan_wave(start: int, stop: int, thresholds: np.ndarray) -> DataFrame:
            wave_df = counts.filter(F.col("part").between(start, stop - 1))
            return self._scan(
                self._by_length(wave_df, n_docs, n_terms or 1), queries_bc, thresholds
            )

        n_scanned = (
            self.first_wave or texts.sparkSession.sparkContext.defaultParallelism
        )
        hits = scan_wave(0, n_scanned, np.ones(len(query_keys)))
        while n_scanned <= (max_part or 0):
            top_hits, thresholds = snapshot(self._best(hits)), np.ones(len(query_keys))
            keys, scores = (
                top_hits.filter(F.col("place") == self.k)
                .select("query", "score")
                .toArrow()
            )
            thresholds[pc.index_in(keys, query_keys).to_numpy()] = scores.to_numpy()
            hits = top_hits.drop("place").union(
                scan_wave(n_scanned, WAVE_GROWTH * n_scanned, thresholds)
            )
            n_scanned *= WAVE_GROWTH
        return hits

    def _scan(
        self, vectors: DataFrame, queries_bc: Broadcast, thresholds: np.ndarray
    ) -> DataFrame:
        """Return each partition's top documents that meet their query's score threshold."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (query_keys, weights), acc = queries_bc.value, None
            query_vectors = SparseRows(*weights)
            for batch in batches:
                acc = acc or TopKAccumulator(
                    query_vectors, self.k, batch["doc_id"].type, thresholds
                )
                for start in range(0, len(batch), self.bucket_docs):
                    doc_ids, terms, impacts = batch.slice(
                        start, self.bucket_docs
                    ).columns
                    acc.offer(doc_ids, SparseRows.of(terms, impacts))
            if acc:
                hit_query_keys = query_keys.take(acc.best["query"])
                yield from acc.best.set_column(0, "query", hit_query_keys).to_batches()

        id_type = vectors.schema["doc_id"].dataType.simpleString()
        return vectors.mapInArrow(
            search_partition, f"query long, doc_id {id_type}, score long"
        )

    def _by_length(self, counts: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
        """Build impact vectors for matching documents, sorted by descending norm per partition."""
        # A long document's term count times a large corpus's document count can overflow 64 bits.
        relative_length = (
            f"CAST(n_terms AS DECIMAL(12)) * {self.b_percent * n_docs} DIV {n_terms}"
        )
        length_penalty = F.expr(
            f"{self.k1_tenths} * ({100 - self.b_percent} + {relative_length})"
        )

        def compute_impacts(penalty: Column) -> Column:
            return F.transform(
                F.col("counts").cast("array<long>"),
                lambda tf: F.call_function(
                    "div", 1000 * IMPACT_SCALE * tf, 1000 * tf + penalty
                ),
            )

        vectors = counts.filter(F.size("terms") > 0).select(
            "doc_id",
            "terms",
            let(length_penalty, compute_impacts).cast("array<int>").alias("impacts"),
        )
        squared_norm = F.aggregate(
            "impacts", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        with_norms = vectors.withColumn("squared", squared_norm)
        return with_norms.sortWithinPartitions(F.desc("squared")).drop("squared")


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's length ``n_terms``, its in-vocabulary ``terms`` and their ``counts``.

    Documents of length zero are dropped. ``part`` is the document's input partition id.
    """
    vocab_bc = texts.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "n_terms", "terms", "counts"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in byte_slices(batch["text"], TOKENIZE_BATCH_BYTES):
                doc_ids, doc_texts = batch[chunk].columns
                yield pa.record_batch(
                    [doc_ids, *_count_batch_terms(doc_texts, vocab_bc.value)], names
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_terms long, terms array<int>, counts array<int>"
    counts = texts.mapInArrow(count_partition, schema).filter("n_terms > 0")
    return counts.withColumn("part", F.spark_partition_id())


def _count_batch_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each text's total term count, in-vocabulary term ids and their frequencies."""
    rows, terms = _extract_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    stride = len(vocabulary) + 1
    keys, counts = np.unique(
        (rows * stride + term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * stride).astype(np.int32)
    lists = (
        pa.ListArray.from_arrays(offsets, np.int32(values))
        for values in (keys % stride, counts)
    )
    return np.bincount(rows, minlength=len(texts)), *lists


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize the texts into flat arrays of source row indices and terms, lower-casing A-Z."""
    data, offsets = flatten_utf8(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_NORMALIZATION_TABLE)),
    ]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    is_term = pc.binary_length(tokens.flatten()).to_numpy() > 0
    rows = tokens.value_parent_indices().to_numpy().astype(np.int64)
    return rows[is_term], tokens.flatten().filter(is_term)
