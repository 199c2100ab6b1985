"""Test text signals against a Python reference and the label model against known accuracies."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from courtform.llm.queries import rule_verdicts
from courtform.llm.rules import LabelModel, QualityRules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted_by_id,
    documents,
    junk,
    get_executed_plan,
    prose,
    split_words,
    write_tables,
)


def reference_signals(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def test_signals_match_python_reference(spark, tmp_path):
    rng = random.Random(1)
    binary_texts = [" ".join(rng.choices("ab", k=n)) for n in range(5, 60)]
    boundary_texts = [
        "a " * 8,
        "a " * 9,
        prose(1, 19),
        prose(1, 20),
        "ab c d e f g h i\na bc d e f g h i",
    ]
    repeat_limit_texts = [
        f"{prose(2, 15)} {prose(3, n)} {prose(2, 15)}" for n in (69, 70)
    ]
    long_texts = [prose(4, 60_000) + " " + prose(4, 500), "x" * 500_000, ". " * 100_000]
    texts = [
        *EDGE_CASE_TEXTS,
        *binary_texts,
        *boundary_texts,
        *repeat_limit_texts,
        *long_texts,
    ]

    rows = collect_sorted_by_id(
        rule_verdicts(spark, write_tables(tmp_path, documents=documents(texts)))
    )
    for row, text in zip(rows, texts, strict=True):
        assert reference_signals(text).items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and row["posterior"] >= 0.5)


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(2)
    accuracies = [0.95, 0.85, 0.7, 0.6, 0.5]
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = true_labels * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < [0.5, 0.9, 0.8, 1, 0.7]
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_posteriors_match_per_document_reference_fit(spark, small_dir):
    rows = collect_sorted_by_id(
        QualityRules().judge(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    votes = np.array([row["votes"] for row in rows])
    prior, accuracies = 0.5, np.full(votes.shape[1], 0.8)
    for _ in range(500):
        likelihood_good, likelihood_bad = (
            np.select(
                [votes == label, votes == -label], [accuracies, 1 - accuracies], 1
            ).prod(axis=1)
            for label in (1, -1)
        )
        posteriors = (
            prior
            * likelihood_good
            / (prior * likelihood_good + (1 - prior) * likelihood_bad)
        )
        agreements = posteriors @ (votes == 1) + (1 - posteriors) @ (votes == -1)
        accuracies = np.clip(
            (agreements + 16) / (np.abs(votes).sum(axis=0) + 20), 0.5, 0.99
        )
        prior = (posteriors.sum() + 10) / (len(posteriors) + 20)
    assert [row["posterior"] for row in rows] == pytest.approx(posteriors, abs=1e-5)


def test_single_failed_rule_does_not_drop_good_document(spark):
    with_duplicate_lines = prose(1, 90).replace("\n", "\nSo it is.\n")
    texts = [
        with_duplicate_lines,
        *map(prose, range(40)),
        *map(junk, range(10)),
        None,
        "too short.",
    ]
    docs_df = make_docs_df(spark, texts)
    rows = collect_sorted_by_id(QualityRules().judge(docs_df))
    assert rows[0]["votes"].count(-1) == 1
    assert [row["kept"] for row in rows] == [True] * 41 + [False] * 12
    assert (
        collect_sorted_by_id(QualityRules().keep_good(docs_df))
        == documents(texts).to_pylist()[:41]
    )


@pytest.mark.parametrize("make, n_kept", [(prose, 30), (junk, 0)])
def test_single_class_corpus_is_fully_kept_or_dropped(spark, make, n_kept):
    assert (
        QualityRules().keep_good(make_docs_df(spark, map(make, range(30)))).count()
        == n_kept
    )


def test_verdicts_agree_with_ground_truth_labels(spark, medium_dir):
    labels_pdf = pd.read_parquet(f"{medium_dir}/labels.parquet")
    pdf = (
        rule_verdicts(spark, medium_dir)
        .toPandas()
        .merge(labels_pdf)
        .query("not base_failed")
    )
    assert (
        pdf.kept[pdf.quality == 1].mean() > 0.99
        and pdf.kept[pdf.quality == 0].mean() < 0.1
    )


def test_vote_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_executed_plan(
        QualityRules().vote(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not any(name in plan for name in ("Python", "Arrow", "Exchange"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
