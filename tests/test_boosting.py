"""Test boosted trees against a reference implementation and check their RMSE curves."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from courtform.errors import NoTrainingRows
from courtform.functions.arrays import to_arrays
from courtform.models import binned, boosting, stumps
from courtform.models.boosted_model import (
    BoostedModel,
    contributions,
    prediction_column,
)
from courtform.models.boosting import TASK_BYTES_SETTING, fit_boosted
from courtform.models.settings import BoostSettings, sample_settings
from courtform.models.trees import is_leaf
from tests.plain import reference_stumps

FEATURE_NAMES = ["a", "b", "c", "constant", "absent"]
SETTINGS = BoostSettings(
    max_depth=4, max_rounds=200, learning_rate=0.2, alpha=0.5, patience=6
)


def make_examples_df(
    spark, inputs: np.ndarray, labels: np.ndarray, held_out: np.ndarray
):
    columns = {"inputs": to_arrays(inputs), "label": labels, "held_out": held_out}
    return spark.createDataFrame(pa.table({"id": np.arange(len(labels)), **columns}))


def collect_values(examples_df, expression) -> np.ndarray:
    table = examples_df.select("id", expression.alias("x")).toArrow()
    return np.array(table.sort_by("id")["x"].to_pylist())


@pytest.fixture(scope="module")
def noisy(spark):
    """Build examples whose noisy labels depend on a feature interaction and on missingness."""
    rng = np.random.default_rng(5)
    inputs = np.hstack([rng.normal(size=(3_000, 3)), np.full((3_000, 2), [1, np.nan])])
    is_missing = rng.random(3_000) < 0.2
    labels = (
        4 * inputs[:, 0] * (inputs[:, 1] > 0) - 6 * is_missing + rng.normal(0, 3, 3_000)
    )
    inputs[is_missing, 2] = np.nan
    held_out = np.arange(3_000) % 3 > 0
    return make_examples_df(spark, inputs, labels, held_out), labels, held_out


@pytest.fixture(scope="module")
def model(noisy):
    return fit_boosted(noisy[0], FEATURE_NAMES, [SETTINGS])[0]


def test_deep_tree_fits_rare_effect_and_grows_many_leaves(spark):
    rng = np.random.default_rng(8)
    inputs = rng.normal(size=(40_000, 3))
    no_holdout = np.zeros(40_000, bool)
    inputs[:, 2] = np.arange(40_000) % 100 == 0
    settings = [BoostSettings(max_depth=10, max_rounds=1, learning_rate=1)]

    def fit(labels: np.ndarray) -> BoostedModel:
        return fit_boosted(
            make_examples_df(spark, inputs, labels, no_holdout),
            FEATURE_NAMES[:3],
            settings,
        )[0]

    initial_rmse, final_rmse = fit(50 * inputs[:, 2]).train_rmse
    assert initial_rmse > 4.9 and final_rmse < 0.02
    assert is_leaf(fit(inputs[:, 0] * inputs[:, 1]).trees[0]).sum() > 100


@pytest.mark.parametrize("n_bins", [8, 200])
def test_bin_edges_are_quantiles_regardless_of_partitioning(spark, n_bins):
    df = spark.range(30_000).selectExpr(
        "id", "array(float(id * id), float(id % 2)) AS inputs"
    )
    skewed_df = df.selectExpr("*", "int(id < 900) AS part").repartitionById(2, "part")
    for partitioned_df in (
        df.repartition(3),
        df.repartitionByRange(5, "id"),
        skewed_df,
    ):
        square_edges, flag_edges = binned.compute_bin_edges(partitioned_df, 2, n_bins)
        ranks = np.sqrt(square_edges[:-1]) / 30_000
        expected = np.arange(1, n_bins) / n_bins
        assert ranks == pytest.approx(expected, abs=1.1 / binned.SKETCH_ACCURACY)
        assert list(flag_edges[:2]) == [0, 1]


def test_rmse_curves_match_prediction_errors(noisy, model):
    examples_df, labels, held_out = noisy
    for n_trees in (0, 3, model.best_round):
        truncated_model = replace(model, trees=model.trees[:n_trees])
        errors = (
            collect_values(examples_df, prediction_column(truncated_model)) - labels
        )
        assert model.train_rmse[n_trees] == pytest.approx(
            np.mean(errors[~held_out] ** 2) ** 0.5
        )
        assert model.heldout_rmse[n_trees] == pytest.approx(
            np.mean(errors[held_out] ** 2) ** 0.5
        )
    assert model.train_rmse == sorted(model.train_rmse, reverse=True)


def test_early_stopping_triggers_near_noise_floor(model):
    assert model.best_round == np.argmin(model.heldout_rmse)
    assert (
        model.rounds_run == model.best_round + SETTINGS.patience < SETTINGS.max_rounds
    )
    assert min(model.heldout_rmse) < 3.4 < 4.5 < model.heldout_rmse[0]
    assert max(is_leaf(nodes).sum() for nodes in model.trees) <= 2**SETTINGS.max_depth


def test_trees_are_unaffected_by_partition_count_and_cache_loss(
    spark, noisy, model, configured, monkeypatch
):
    original_subtract = binned.BinnedExamples.subtract

    def subtract_and_unpersist(dataset, *args):
        original_subtract(dataset, *args)
        dataset._blocks.unpersist(blocking=True)

    monkeypatch.setattr(binned.BinnedExamples, "subtract", subtract_and_unpersist)
    monkeypatch.setattr(binned, "TREES_PER_CHECKPOINT", 2)
    settings = [BoostSettings(1, 30, 1.0, patience=1), replace(SETTINGS, max_rounds=4)]
    with configured({TASK_BYTES_SETTING: 25_000}):
        early_stopped_model, refit_model = fit_boosted(
            noisy[0], FEATURE_NAMES, settings
        )

    assert (
        all(map(np.array_equal, refit_model.trees, model.trees))
        and refit_model.best_round == 4
    )
    assert refit_model.heldout_rmse == pytest.approx(model.heldout_rmse[:5])
    assert early_stopped_model.rounds_run == early_stopped_model.best_round + 1 < 30


def test_task_local_subtrees_match_level_wise_growth(noisy, monkeypatch):
    settings = [BoostSettings(7, 3, 0.3), BoostSettings(2, 3, 0.3)]
    subtree_sizes, assign_subtrees = [], binned._dealt
    monkeypatch.setattr(
        binned,
        "_dealt",
        lambda x, n: subtree_sizes.extend(x.values()) or assign_subtrees(x, n),
    )
    task_local_models = fit_boosted(noisy[0], FEATURE_NAMES, settings)
    assert 0 < max(subtree_sizes) <= task_local_models[0].n_train / 2

    monkeypatch.setattr(boosting, "MAX_SUBTREE_SHARE", 0)
    for actual, expected in zip(
        task_local_models, fit_boosted(noisy[0], FEATURE_NAMES, settings), strict=True
    ):
        assert len(actual.trees) == 3 and all(
            map(np.array_equal, actual.trees, expected.trees)
        )


def test_sparse_indicators_match_dense_one_hot_encoding(spark):
    rng = np.random.default_rng(9)
    numeric = rng.normal(size=(2_000, 1))
    levels = rng.integers(0, 9, 2_000)
    one_hot = np.eye(9)[levels, :8]
    no_holdout = np.zeros(2_000, bool)
    labels = numeric[:, 0] + one_hot @ rng.normal(0, 3, 8) + rng.normal(size=2_000)
    dense_df = make_examples_df(
        spark, np.hstack([numeric, one_hot]), labels, no_holdout
    )
    sparse_df = dense_df.selectExpr(
        "* EXCEPT (inputs)",
        "slice(inputs, 1, 1) AS inputs",
        "array(nullif(array_position(slice(inputs, 2, 8), 1D) - 1, -1)) AS levels",
    )
    settings = [BoostSettings(6, 3, 0.5)]
    (dense_model,) = fit_boosted(dense_df, list("x01234567"), settings)
    (sparse_model,) = fit_boosted(sparse_df, ["x"], settings, n_indicators=8)
    assert (sparse_model.splits()["input"] > 0).any()
    expected = collect_values(dense_df, prediction_column(dense_model))
    assert collect_values(sparse_df, prediction_column(sparse_model)) == pytest.approx(
        expected
    )


def test_held_out_labels_do_not_leak_into_training(noisy, model):
    corrupted_df = noisy[0].selectExpr(
        "inputs", "held_out", "if(held_out, 1000, label) AS label"
    )
    (refit_model,) = fit_boosted(
        corrupted_df, FEATURE_NAMES, [replace(SETTINGS, max_rounds=8, patience=None)]
    )
    assert refit_model.train_rmse == pytest.approx(model.train_rmse[:9])


def test_save_and_load_preserves_predictions(spark, noisy, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded = BoostedModel.load(spark, str(tmp_path / "model.json"))
    assert replace(loaded, trees=[]) == replace(model, trees=[])
    assert (
        collect_values(noisy[0], prediction_column(loaded))
        == collect_values(noisy[0], prediction_column(model))
    ).all()


def test_contributions_sum_to_prediction_and_are_zero_for_unused_features(noisy, model):
    examples_df, _, held_out = noisy
    feature_contributions = collect_values(examples_df, contributions(model))
    predictions = collect_values(examples_df, prediction_column(model))
    assert model.mean_prediction + feature_contributions.sum(axis=1) == pytest.approx(
        predictions
    )
    assert model.mean_prediction == pytest.approx(predictions[~held_out].mean())
    assert not feature_contributions[:, 3:].any()


def test_single_example_predicts_its_label_and_empty_training_set_raises(noisy):
    examples_df, labels, _ = noisy
    (fitted,) = fit_boosted(
        examples_df.filter("id = 0"), FEATURE_NAMES, [BoostSettings(2, 2, 0.5)]
    )
    assert set(collect_values(examples_df, prediction_column(fitted))) == {labels[0]}
    with pytest.raises(NoTrainingRows):
        fit_boosted(examples_df.filter("held_out"), FEATURE_NAMES, [SETTINGS])


def test_sampled_settings_cover_ranges_and_are_reproducible():
    samples = sample_settings(1_500, seed=1)
    assert {sample.max_depth for sample in samples} == set(range(4, 11))
    expected = {thousandths / 1000 for thousandths in range(5, 20)}
    assert (
        {sample.learning_rate for sample in samples}
        == {sample.alpha for sample in samples}
        == expected
    )
    assert all(700 <= sample.max_rounds <= 1500 for sample in samples)
    assert (
        sample_settings(5, seed=1)
        == sample_settings(5, seed=1)
        != sample_settings(5, seed=2)
    )


@pytest.mark.parametrize("max_collected", [1, 10_000])
def test_stumps_match_brute_force(spark, monkeypatch, max_collected):
    monkeypatch.setattr(stumps, "MAX_COLLECTED_CELLS", max_collected)
    rng = np.random.default_rng(7)
    a, b = rng.integers(-4, 5, size=(2, 200))
    inputs = {"a": a, "twin": -3 * a, "b": b}
    labels = a - b + rng.integers(-3, 4, 200)
    expected = reference_stumps(inputs, labels, 6, rate=0.5, alpha=2)

    examples_df = spark.createDataFrame(pa.table({**inputs, "label": labels}))
    assert (
        list(map(tuple, stumps.fit_stumps(examples_df, list(inputs), 6, 0.5, 2)))
        == expected
    )
    assert (
        stumps.fit_stumps(
            examples_df.filter("a = 0 AND b = 0"), list(inputs), 6, 0.5, 2
        )
        == []
    )
