"""Tests for top-k lexical search against brute-force scoring of every query-document pair."""

import math
import pickle
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from courtform.llm import lexical, norm_buckets, queries, queries_sql
from courtform.llm.lexical import LexicalSearch
from courtform.llm.norm_buckets import SparseRows, TopKAccumulator
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, prose


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_search(items: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    n_docs = len(docs)
    n_terms = sum(terms.total() for _, terms in docs)

    def score_bm25(query_terms: Counter, terms: Counter) -> int:
        length_norm = 25 + 75 * terms.total() * n_docs // n_terms
        return sum(
            query_freq
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm))
            for term, query_freq in query_terms.items()
        )

    results = []
    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in items
    ):
        scored = [(doc_id, score_bm25(query_terms, terms)) for doc_id, terms in docs]
        top_hits = sorted(scored, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[:k]
        results += [
            (item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1) if hit[1]
        ]
    return sorted(results, key=str)


def run_search(
    spark, search: LexicalSearch, items: list[tuple], docs: list[tuple]
) -> list[tuple]:
    items_df, docs_df = (
        make_docs_df(spark, [text for _, text in rows], [row_id for row_id, _ in rows])
        for rows in (items, docs)
    )
    result_df = search.top_k(items_df.withColumnRenamed("doc_id", "item_id"), docs_df)
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, result_df.collect()), key=str)


@pytest.mark.parametrize(
    "search",
    [
        LexicalSearch(),
        LexicalSearch(k=3, bucket_docs=7, block_bytes=12_000, first_wave=1),
    ],
)
def test_edge_cases_ties_and_duplicates_match_brute_force(spark, search):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 5 + 9 * seed) for seed in range(60)),
        prose(7, 30_000),
    ]
    docs = [*enumerate(texts), *((2**62 - n, prose(3, 32)) for n in range(40))]
    docs += [(None, prose(3, 32)), (None, "Two"), docs[20], docs[20]]
    items = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(prose(seed, 12) for seed in range(12)), "unheard"]
        )
    ]
    items += [(None, "the THE two"), items[15], (99, prose(7, 2_000))]
    assert run_search(spark, search, items, docs) == reference_search(
        items, docs, search.k
    )


def test_later_waves_return_fewer_rows_and_preserve_tie_breaking(spark, monkeypatch):
    monkeypatch.setattr(lexical, "WAVE_GROWTH", 3)
    # IDs are descending, so a duplicate in a later wave outranks the document that set the threshold.
    docs = [(900 - n, prose(n % 200, 30)) for n in range(270)]
    items = [*((n, prose(n, 8)) for n in range(20)), (99, "unheard")]
    docs_df = spark.sparkContext.parallelize(docs, 9).toDF("doc_id long, text string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    mapped_dfs = []
    map_in_arrow = type(docs_df).mapInArrow
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda *args: mapped_dfs.append(map_in_arrow(*args)) or mapped_dfs[-1],
    )

    result_df = LexicalSearch(k=3, first_wave=1).top_k(items_df, docs_df)
    assert sorted(map(tuple, result_df.collect()), key=str) == reference_search(
        items, docs, 3
    )
    one_partition_rows, _, six_partition_rows = (
        wave_df.count() for wave_df in mapped_dfs[1:]
    )
    assert six_partition_rows < 3 * one_partition_rows


@pytest.mark.parametrize(
    "items, docs",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a"), (2, "...")])],
)
def test_returns_no_rows_when_nothing_matches(spark, items, docs):
    assert run_search(spark, LexicalSearch(), items, docs) == []


def test_benchmark_query_matches_sql_and_broadcasts_no_project_classes(
    spark, small_dir, monkeypatch
):
    payloads = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda x: payloads.append(x) or broadcast(x)
    )
    expected = run_sql(
        small_dir, queries_sql.BENCHMARK_MATCHES, ("benchmark", "documents")
    )
    assert expected.num_rows
    assert_same_rows(queries.benchmark_matches(spark, small_dir), expected)
    assert payloads and b"courtform" not in pickle.dumps(payloads)


def test_length_and_coordinate_pruning_preserve_exact_top_k(monkeypatch):
    def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
        rows, columns = np.nonzero(matrix)
        offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
        return SparseRows(offsets, columns, matrix[rows, columns])

    monkeypatch.setattr(norm_buckets, "MAX_PRODUCTS", 300)
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 99, (2030, 40)) * (rng.random((2030, 40)) < 0.3)
    query_vectors = vectors[:30]
    doc_vectors = vectors[30:] * rng.integers(1, 50, (2000, 1))
    doc_vectors = doc_vectors[np.argsort(-(doc_vectors**2).sum(axis=1))]
    top_k = TopKAccumulator(to_sparse_rows(query_vectors), 5, pa.int64())
    for start in range(0, 2000, 50):
        top_k.offer(
            pa.array(range(start, start + 50)),
            to_sparse_rows(doc_vectors[start : start + 50]),
        )

    expected_ids = np.argsort(-(query_vectors @ doc_vectors.T), axis=1, kind="stable")[
        :, :5
    ]
    assert top_k.best["doc_id"].to_pylist() == expected_ids.ravel().tolist()
    assert top_k.pairs.total() == 60_000
    assert (
        min(top_k.pairs["length"], top_k.pairs["coordinates"])
        > 10 * top_k.pairs["exact"]
    )
