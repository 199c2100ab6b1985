"""Tests for the compression classifier's accuracy and calibration on held-out documents."""

from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from xxhash import xxh64_intdigest

from courtform.llm.compression import CompressionClassifier
from courtform.llm.queries import compression_quality
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted_by_id,
    documents,
    junk,
    prose,
    write_tables,
)

TEXTS = [junk(n) if n % 4 == 0 else prose(n) for n in range(160)]
QUALITIES = [int(n % 4 > 0) for n in range(160)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def score_texts(spark, classifier: CompressionClassifier, texts: list) -> list[float]:
    scored_df = make_docs_df(spark, texts).select(
        "doc_id", classifier.score().alias("score")
    )
    return [row["score"] for row in collect_sorted_by_id(scored_df)]


@pytest.fixture(scope="module")
def classifier(spark) -> CompressionClassifier:
    labels_df = make_labels_df(spark, enumerate(QUALITIES))
    return CompressionClassifier.fit(
        make_docs_df(spark, TEXTS), labels_df, sample_rows=50
    )


def reference_scores(
    texts: list[str], qualities: list[int], test_texts: list[str]
) -> np.ndarray:
    """Train dictionaries, calibrate by gradient descent and score `test_texts` without Spark."""

    def split_chunks(text: str) -> list[bytes]:
        return [
            text.encode()[start : start + 1024]
            for start in range(0, len(text.encode()), 1024)
        ]

    def fit_savings_fn(indices: list[int]):
        texts_by_class = [
            [texts[n] for n in indices if qualities[n] == label] for label in (0, 1)
        ]
        dict_size = min(
            112_640,
            *(len("".join(samples).encode()) // 2 for samples in texts_by_class),
        )
        dictionaries = (
            zstandard.train_dictionary(
                dict_size, sum(map(split_chunks, samples), []), k=200, d=8, level=3
            )
            for samples in texts_by_class
        )
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(3, d, write_dict_id=False).compress
            for d in dictionaries
        )
        return lambda text: sum(
            len(compress_bad(chunk)) - len(compress_good(chunk))
            for chunk in split_chunks(text)
        )

    def sample_sort_key(n: int) -> tuple:
        return qualities[n], xxh64_intdigest(n.to_bytes(8, "little"), 42) ^ 2**63

    sample_ids = sorted(range(len(texts)), key=sample_sort_key)
    fold_savings_fns = [
        fit_savings_fn([n for i, n in enumerate(sample_ids) if i % 5 != fold])
        for fold in range(5)
    ]
    bytes_saved = np.array(
        [fold_savings_fns[i % 5](texts[n]) for i, n in enumerate(sample_ids)]
    )
    sizes, labels = np.array(
        [(len(texts[n].encode()), qualities[n]) for n in sample_ids]
    ).T
    prior_rate = bytes_saved @ labels / (sizes @ labels)
    savings_rates = (bytes_saved + 256 * prior_rate) / (sizes + 256)
    targets = np.where(
        labels, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )
    features = np.array([savings_rates / savings_rates.std(), np.ones(len(labels))])
    weights = np.zeros(2)
    for _ in range(20_000):
        weights -= (
            features @ (1 / (1 + np.exp(-weights @ features)) - targets)
            + 1e-3 * weights
        ) / len(labels)

    savings_fn = fit_savings_fn(sample_ids)
    test_rates = np.array(
        [
            (savings_fn(text) + 256 * prior_rate) / (len(text.encode()) + 256)
            for text in test_texts
        ]
    )
    return 1 / (1 + np.exp(-weights[0] * test_rates / savings_rates.std() - weights[1]))


def test_scores_match_reference_fit_on_full_texts(spark):
    texts = [*TEXTS, prose(7, 9_000), junk(8, 9_000)]
    qualities = [*QUALITIES, 1, 0]
    test_texts = [
        prose(900),
        junk(901),
        prose(902, 50) + junk(903, 20),
        *filter(None, EDGE_CASE_TEXTS),
    ]
    docs_df = make_docs_df(spark, texts)
    labels_df = make_labels_df(spark, enumerate(qualities))
    model = CompressionClassifier.fit(docs_df, labels_df)
    assert score_texts(spark, model, test_texts) == pytest.approx(
        reference_scores(texts, qualities, test_texts)
    )
    assert CompressionClassifier.fit(
        docs_df, labels_df, sample_bytes=1
    ) == CompressionClassifier.fit(docs_df, labels_df, sample_rows=1)


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    scores_pdf = compression_quality(spark, medium_dir).toPandas()
    assert (
        scores_pdf.predicted == (scores_pdf.score >= 0.5)
    ).all() and scores_pdf.score.between(0, 1).all()
    test_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (test_pdf.predicted == test_pdf.quality).mean() > 0.95
    assert (
        np.mean((test_pdf.score - test_pdf.quality) ** 2) < 0.3 * test_pdf.quality.var()
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    held_out = np.array([crc32(str(n).encode()) % 3 == 1 for n in range(len(TEXTS))])

    def run_query(qualities) -> list[dict]:
        labels = pa.table([range(len(TEXTS)), qualities], schema=LABEL_SCHEMA)
        data_dir = tmp_path_factory.mktemp("corpus")
        write_tables(data_dir, documents=documents(TEXTS), labels=labels)
        return collect_sorted_by_id(compression_quality(spark, str(data_dir)))

    rows = run_query(QUALITIES)
    assert [row["held_out"] for row in rows] == list(held_out)
    assert rows == run_query(QUALITIES ^ held_out)


def test_scores_texts_without_truncation(spark, classifier):
    texts = [
        prose(500),
        junk(501),
        prose(502, 60_000),
        prose(503, 3_000) + junk(504, 60_000),
    ]
    assert list(np.round(score_texts(spark, classifier, texts))) == [1, 0, 1, 0]
    docs_df = make_docs_df(spark, texts)
    assert collect_sorted_by_id(classifier.keep_good(docs_df)) == collect_sorted_by_id(
        docs_df.where("doc_id IN (0, 2)")
    )


def test_edge_case_texts_get_valid_probabilities(spark, classifier):
    scores = score_texts(spark, classifier, EDGE_CASE_TEXTS)
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(spark, classifier):
    ids = [*range(160), *range(160), 900, None]
    docs_df = make_docs_df(spark, [*TEXTS, *TEXTS, "both", "unnamed"], ids)
    invalid_labels = [(None, 0), (900, 0), (900, 1), (901, 0), (3, None), (5, 7)]
    labels_df = make_labels_df(
        spark, [*enumerate(QUALITIES), *enumerate(QUALITIES), *invalid_labels]
    )
    assert (
        CompressionClassifier.fit(docs_df.repartition(5), labels_df, sample_rows=50)
        == classifier
    )


@pytest.mark.parametrize(
    "qualities, expected", [([], 0.5), ([1, 1], 0.75), ([0], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, qualities, expected
):
    labels_df = make_labels_df(spark, enumerate(qualities))
    model = CompressionClassifier.fit(make_docs_df(spark, TEXTS), labels_df)
    assert score_texts(spark, model, TEXTS[:2]) == pytest.approx([expected] * 2)


@pytest.mark.parametrize("texts", [[None, ""], ["$$$", "fine"], TEXTS[:2]])
def test_fits_with_one_example_per_class(spark, texts):
    model = CompressionClassifier.fit(
        make_docs_df(spark, texts), make_labels_df(spark, [(0, 0), (1, 1)])
    )
    assert all(0 <= score <= 1 for score in score_texts(spark, model, texts))
