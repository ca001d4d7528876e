"""Test model training, export, persistence and scoring on synthetic data with a known signal."""

from __future__ import annotations

import math
from dataclasses import asdict, replace
from threading import Barrier

import numpy as np
import pandas as pd
import pytest

from tests.support import by_hand
from tickerloom.columns import MODEL_FEATURES, PROBABILITIES
from tickerloom.config import FitSettings
from tickerloom.errors import InvalidModelError, NoTrainingRowsError
from tickerloom.model import fitting
from tickerloom.model.fitting import fit_and_validate, fit_model
from tickerloom.model.metrics import metrics_by_round, learning_curve, evaluate_model
from tickerloom.model.scoring import (
    add_leaf_values,
    predict_leaf_indices,
    with_predictions,
)
from tickerloom.model.store import load_model, train_or_load
from tickerloom.model.trees import Tree, TreeModel
from tickerloom.operators.split import Split
from tickerloom.parallel import map_concurrently

SHORT_FIT_SETTINGS = FitSettings(
    rounds=3, min_leaf_rows=20, learning_rate=0.3, rounds_per_pass=2
)


def create_synthetic_training_df(spark, seed, size):
    rng = np.random.default_rng(seed)
    features_pdf = pd.DataFrame(
        rng.random((size, len(MODEL_FEATURES))), columns=MODEL_FEATURES
    )
    signal = features_pdf["rsi_5"] * 5 + rng.normal(0, 0.3, size)
    return spark.createDataFrame(
        features_pdf.assign(regime=0, quintile=signal.clip(0, 4).astype("int32"))
    )


@pytest.fixture(scope="module")
def split(spark):
    return Split(
        create_synthetic_training_df(spark, 1, 2000),
        create_synthetic_training_df(spark, 2, 300),
        2000,
        300,
    )


@pytest.fixture(scope="module")
def fitted(split):
    return fit_and_validate(split, SHORT_FIT_SETTINGS)


def test_model_learns_synthetic_signal(fitted):
    importances = fitted.model.importances()
    assert fitted.validation.accuracy > 0.7
    assert importances[0][0] == "rsi_5"
    assert dict(importances)["regime"] == 0
    assert [(t.round_no, t.class_no) for t in fitted.model.trees] == [
        (round_no, class_no) for round_no in (1, 2, 3) for class_no in range(5)
    ]


def test_leaf_values_are_newton_steps_on_residuals(split, fitted):
    train_pdf = split.train.toPandas()
    features = [train_pdf[name].to_numpy() for name in MODEL_FEATURES]
    scores = np.zeros((5, len(train_pdf)))
    for tree in fitted.model.trees:
        if (tree.round_no, tree.class_no) in [(1, 0), (3, 0)]:
            probs = np.exp(scores) / np.exp(scores).sum(axis=0)
            residuals = np.eye(5)[train_pdf["quintile"]].T - probs
            hessians = 1.25 * probs * (1 - probs)
        class_no = tree.class_no
        leaf_indices = predict_leaf_indices(tree, features)
        for leaf, value in enumerate(tree.leaf_value):
            mask = leaf_indices == leaf
            residual_sum = residuals[class_no, mask].sum()
            step = (
                np.sign(residual_sum)
                * max(abs(residual_sum) - 0.1, 0)
                / (hessians[class_no, mask].sum() + 1)
            )
            assert mask.sum() >= 20 and value == pytest.approx(0.3 * step, abs=1e-5)
            scores[class_no, mask] += value
            residuals[class_no, mask] -= value * hessians[class_no, mask]


def test_learning_curve_matches_truncated_model_metrics(split, fitted):
    rows = split.validation.collect()
    labels = np.array([row.quintile for row in rows])
    expected = []
    for round_no in (1, 2, 3):
        trees = [
            asdict(tree) for tree in fitted.model.trees if tree.round_no <= round_no
        ]
        probs = np.array([by_hand.class_probabilities(trees, row) for row in rows])
        predictions = probs.argmax(axis=1)
        log_loss = -np.log(probs[np.arange(len(rows)), labels]).mean()
        hit_rate = (labels[predictions >= 3] >= 3).mean()
        expected.append((round_no, (predictions == labels).mean(), hit_rate, log_loss))
    curve = sorted(learning_curve(split.validation, fitted.model).collect())
    np.testing.assert_allclose([row[:4] for row in curve], expected)
    assert [row.round_no for row in curve if row.best] == [
        min(expected, key=lambda e: e[3])[0]
    ]


def test_empty_input_can_be_evaluated_but_not_fitted(split, fitted):
    empty_df = split.validation.limit(0)
    assert evaluate_model(empty_df, fitted.model).collect() == [(0, None, 0, 0.0)]
    assert learning_curve(empty_df, fitted.model).collect() == []
    with pytest.raises(NoTrainingRowsError):
        fit_model(empty_df, 0)


def test_fit_succeeds_with_too_few_rows_to_split(split):
    single_class_df = split.train.where("quintile = 2").limit(3)
    model = fit_model(single_class_df, 3, FitSettings(rounds=2))
    assert evaluate_model(single_class_df, model).first().accuracy == 1


def test_predictions_handle_ties_extreme_scores_and_threshold_values(split):
    single_row_df = split.validation.limit(1)
    tied_row = with_predictions(single_row_df, TreeModel([])).first()
    assert (tied_row.prediction, tied_row.model_score) == (0, 0.5)
    regime_tree = Tree(
        1, 3, [MODEL_FEATURES.index("regime")], [0.0], [-1], [-2], [5000.0, -5000.0]
    )
    saturated_row = with_predictions(single_row_df, TreeModel([regime_tree])).first()
    assert (
        math.fsum(saturated_row[name] for name in PROBABILITIES)
        == saturated_row.p3
        == 1
    )


def test_loads_saved_model_unless_training_is_forced(spark, split, fitted, tmp_path):
    path = str(tmp_path / "model.json")
    assert train_or_load(spark, path, lambda: split, SHORT_FIT_SETTINGS) == (
        fitted,
        "trained",
    )
    assert train_or_load(spark, path, pytest.fail) == (fitted, "loaded")
    assert train_or_load(
        spark, path, lambda: split, SHORT_FIT_SETTINGS, force=True
    ) == (fitted, "trained")


def test_rejects_invalid_models(spark, tmp_path):
    (tmp_path / "other.json").write_text("{}")
    for name in ("missing.json", "other.json"):
        with pytest.raises(InvalidModelError):
            load_model(spark, str(tmp_path / name))
    with pytest.raises(InvalidModelError):
        TreeModel([Tree(1, 0, [30], [0.0], [-1], [-2], [0.0, 0.0])])


def test_identical_splits_are_evaluated_once_across_trees():
    class ComparisonSpy(np.ndarray):
        def __le__(self, threshold):
            comparison_sizes.append(len(self))
            return np.asarray(self) <= threshold

    comparison_sizes = []
    values = np.arange(100_000) % 3
    trees = [
        Tree(i, 2, [0, 0], [0.0, 1.0], [-3, -1], [1, -2], [1.0, 2.0, 4.0])
        for i in range(9)
    ]
    raw_scores = add_leaf_values(
        np.zeros((5, len(values))), trees, [values.view(ComparisonSpy)]
    )
    assert (raw_scores[2] == np.array([36, 9, 18])[values]).all()
    assert sum(comparison_sizes) == 2 * len(values)


def test_supports_single_feature_model(spark):
    model = TreeModel([Tree(1, 3, [0], [0.5], [-1], [-2], [-1.0, 1.0])], ["gap"])
    df = spark.range(0, 50_001, 1, 1).selectExpr("double(id % 2) AS gap")
    counts_df = with_predictions(df, model).groupBy("gap", "prediction").count()
    assert sorted(counts_df.collect()) == [(0, 0, 25_001), (1, 3, 25_000)]


def test_two_large_fits_run_concurrently(spark, split, monkeypatch):
    def wait_at_barrier(*_):
        barrier.wait(timeout=120)
        return []

    barrier = Barrier(2)
    monkeypatch.setattr(fitting, "_LEAST_TASK_ROWS", 1)
    monkeypatch.setattr(fitting, "next_trees", wait_at_barrier)
    configs = [FitSettings(rounds=1)] * 2
    assert (
        len(
            map_concurrently(
                spark, lambda config: fit_model(split.train, 2000, config), configs
            )
        )
        == 2
    )


def test_metrics_by_round_can_skip_earlier_rounds(split, fitted):
    columns = ["round_no", "accuracy", "hit_rate", "log_loss"]
    full_curve = sorted(
        learning_curve(split.validation, fitted.model).select(columns).collect()
    )
    later_rounds_df = metrics_by_round(
        split.validation, fitted.model, after_round=1
    ).select(columns)
    np.testing.assert_allclose(
        sorted(later_rounds_df.collect()), full_curve[1:], rtol=1e-12
    )
