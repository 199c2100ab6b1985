"""Test the pruned top-k search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa

from courtform.llm import search
from courtform.llm.queries import nearest_embeddings
from courtform.llm.queries_sql import NEAREST_EMBEDDINGS
from courtform.llm.search import SegmentSearch
from tests.compare import assert_same_rows
from tests.llm.corpus import write_tables


def reference_top_k(queries: list, rows: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (
                max(
                    -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def run_search(spark, queries: list, rows: list, **settings) -> list[tuple]:
    dfs = (
        spark.createDataFrame(data, "vec_id long, vector array<long>")
        for data in (queries, rows)
    )
    return sorted(map(tuple, SegmentSearch(**settings).top_k(*dfs).collect()))


def assert_matches_sql(spark, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(nearest_embeddings(spark, data_dir), expected)


def test_nearest_embeddings_match_reference_sql(spark, medium_dir):
    assert_matches_sql(spark, medium_dir)


def test_invalid_vectors_are_excluded(spark, tmp_path):
    vectors = [
        [0.5, -0.3],
        None,
        [None, 1],
        [math.nan, 1],
        [-math.inf, 1],
        [-1e-4, 0],
        [0, 0],
    ]
    columns = {
        "vec_id": [0, 100, 200, 3, 4, -100, 6],
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        **dict.fromkeys(["vector", "lot", "score", "rank"], ["clash"] * len(vectors)),
    }
    assert_matches_sql(spark, write_tables(tmp_path, embeddings=pa.table(columns)))


def test_top_k_handles_ties_and_duplicates_across_block_sizes(spark):
    rng = np.random.default_rng(2)
    vectors = [*rng.integers(-3, 4, (2_500, 21)).tolist(), *[[3] * 21] * 1_200]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    queries = rows[::150]
    expected = reference_top_k(queries, rows, 7)
    assert run_search(spark, queries, rows, k=7) == expected
    assert (
        run_search(spark, queries, rows, k=7, block_values=400, segment_lengths=[5])
        == expected
    )


def test_top_k_handles_duplicate_rows_ragged_vectors_and_overflow(spark):
    rows = [
        (1, [2**40 + 1, 1]),
        (2, [2**22 + 1]),
        (2, [2**22 + 1]),
        (3, []),
        (4, [-(2**50), 5, 7]),
    ]
    rows += [(5, [1, 1, 1]), (6, [2**22 + 1, 1])]
    actual = run_search(spark, rows, [*rows, (None, [1]), (9, None)], k=4)
    assert actual == reference_top_k(list(dict(rows).items()), rows, 4)


def test_coarse_bounds_prune_most_pairs_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(3)
    base_vectors = rng.integers(-500, 500, (20_000, 4)).repeat(16, axis=1)
    vectors = base_vectors + rng.integers(-20, 20, base_vectors.shape)
    table = pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()})
    scored_counts = []
    original_exact_scores = search._exact_scores

    def exact_scores_spy(queries, rows, candidate_mask):
        scored_counts.append(candidate_mask.sum())
        return original_exact_scores(queries, rows, candidate_mask)

    monkeypatch.setattr(search, "_exact_scores", exact_scores_spy)
    actual = SegmentSearch(k=3, segment_lengths=[16, 4])._search_tile(table[:50], table)
    scores = (vectors[:50] @ vectors.T).astype(float)
    np.fill_diagonal(scores, -np.inf)
    assert actual["score"].to_pylist() == list(-np.sort(-scores)[:, :3].ravel())
    assert sum(scored_counts) < scores.size / 50
