"""Tests for classifier training, persistence, hyperparameter search and validation."""

from dataclasses import replace

import numpy as np
import pytest

from swipesift.errors import InputError, TrainingDataError
from swipesift.features.card_history import with_all_features
from swipesift.features.duckdb_sql import TRAIN_WITH_FEATURES
from swipesift.modelling import queries
from swipesift.modelling.classifiers import PLAIN_BOOSTING
from swipesift.modelling.effects import EXPLAINED_FEATURES
from swipesift.modelling.fraud_model import FraudModel, rank_feature_importances
from swipesift.modelling.inputs import ModelInputs
from swipesift.modelling.training import train_models
from swipesift.plans.studies import STUDY_SPACES
from swipesift.sources.tables import read_splits, read_train
from swipesift.sources.workspace import materialize
from tests import quick_models
from tests.support import pairwise_roc_auc, run_sql


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    return ModelInputs.of_undersample(read_train(spark, sample_dir))


@pytest.fixture(scope="module")
def models(inputs):
    return train_models(inputs, quick_models.CLASSIFIERS)


@pytest.fixture(scope="module")
def awkward_rows(spark, awkward_dir):
    return materialize(
        with_all_features(read_splits(spark, awkward_dir)["test"]), "awkward"
    )


def _scores(model, features_df):
    return dict(model.score(features_df).select("row_id", "score").collect())


def test_random_forest_detects_held_out_fraud_and_is_saved(spark, sample_dir, output):
    scored = queries.train_random_forest(spark, sample_dir, output.root).collect()
    labelled = run_sql(
        "SELECT row_id FROM txn_test WHERE is_fraud IN (0, 1)", sample_dir
    )
    assert sorted(row.row_id for row in scored) == sorted(
        labelled["row_id"].to_pylist()
    )
    assert all(row.prediction == (row.score > 0.5) for row in scored)
    assert (
        pairwise_roc_auc([row.label for row in scored], [row.score for row in scored])
        >= 0.9
    )
    saved = FraudModel.load(spark, output.latest().path("model"))
    assert len(saved.fitted.roots) == 100


def test_reloaded_models_reproduce_scores_on_edge_cases(
    spark, models, awkward_rows, tmp_path
):
    for model in models:
        model.save(str(tmp_path / model.name))
        reloaded = FraudModel.load(spark, str(tmp_path / model.name))
        scores = _scores(reloaded, awkward_rows.drop("is_fraud"))
        assert reloaded.classifier == model.classifier
        assert scores == pytest.approx(_scores(model, awkward_rows), abs=1e-12)
        assert len(scores) == awkward_rows.count()
        assert all(0 <= score <= 1 for score in scores.values())


def test_training_is_independent_of_row_order(spark, sample_dir, models, awkward_rows):
    shuffled_df = materialize(
        read_train(spark, sample_dir).repartition(3, "amt"), "shuffled"
    )
    retrained_models = train_models(
        ModelInputs.of_undersample(shuffled_df), quick_models.CLASSIFIERS
    )
    for original, retrained in zip(models, retrained_models):
        expected = _scores(original, awkward_rows)
        assert _scores(retrained, awkward_rows) == pytest.approx(expected, abs=1e-6)


def test_loading_partially_saved_model_raises(spark, models, tmp_path):
    models[0].encoder.save(str(tmp_path / "encoder"))
    with pytest.raises(InputError, match="no saved model"):
        FraudModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("folder", ["uniform_dir", "empty_dir"])
def test_training_without_fraud_rows_raises(spark, request, folder):
    with pytest.raises(
        TrainingDataError, match="needs both classes, but there are 0 frauds"
    ):
        queries.train_gradient_boosting(spark, request.getfixturevalue(folder))


def test_tree_model_importances_cover_all_features(inputs, models):
    ranking = sorted(rank_feature_importances(models).collect())
    assert {row.model for row in ranking} == {model.name for model in models[1:]}
    for model in models[1:]:
        model_rows = [row for row in ranking if row.model == model.name]
        assert len({row.feature for row in model_rows}) == inputs.encoder.n_inputs
        assert model_rows == sorted(
            model_rows, key=lambda row: (-row.importance, row.feature)
        )
        assert sum(row.importance for row in model_rows) == pytest.approx(1)
        assert "amt" in [row.feature for row in model_rows[:5]]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_logistic_coefficients_match_newton_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = run_sql(f"FROM {TRAIN_WITH_FEATURES} WHERE is_fraud IN (0, 1)", data_dir)
    raw = table.select(EXPLAINED_FEATURES).to_pandas()
    labels = table["is_fraud"].to_numpy()
    x = ((raw - raw.mean()) / raw.std(ddof=0)).fillna(0).assign(intercept=1.0)
    weights = len(x) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * 8 + [0.0])
    design, optimum = x.to_numpy(), np.zeros(9)
    for _ in range(50):
        p = (1 + np.tanh(design @ optimum / 2)) / 2
        gradient = design.T @ (weights * (p - labels)) + penalty @ optimum
        optimum -= np.linalg.solve(
            (design.T * weights * p * (1 - p)) @ design + penalty, gradient
        )
    actual = dict(queries.logistic_coefficients(spark, data_dir).collect())
    assert actual == pytest.approx(dict(zip(x.columns, optimum)), abs=1e-5)


def test_logistic_coefficients_are_null_with_one_class(spark, uniform_dir):
    actual = queries.logistic_coefficients(spark, uniform_dir).collect()
    assert [row.coefficient for row in actual] == [None] * 9
