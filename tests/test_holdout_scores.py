"""Tests for scoring multiple models in a single scan of the holdout set."""

from unittest.mock import Mock

import numpy as np

from swipesift.modelling import training
from swipesift.modelling.classifiers import Logistic
from swipesift.modelling.fitted import LinearModel
from swipesift.modelling.fraud_model import FraudModel, with_score
from swipesift.modelling.inputs import ModelInputs
from swipesift.operators.frames import union_with_source
from swipesift.sources.tables import read_train
from tests.support import assert_same_table


def test_single_scan_matches_scoring_each_model_separately(
    spark, awkward_dir, monkeypatch
):
    sample = ModelInputs.of_undersample(read_train(spark, awkward_dir))
    inputs = ModelInputs(sample.encoder, {"test": sample.splits["train"]})
    rng = np.random.default_rng(0)
    n_features = inputs.encoder.n_inputs
    linear_models = {
        name: LinearModel(rng.normal(0, 1e-4, n_features), 0.0)
        for name in ("b", "a", "c")
    }
    models = {
        name: FraudModel(Logistic(), inputs.encoder, model)
        for name, model in linear_models.items()
    }
    monkeypatch.setattr(training, "materialize", Mock(wraps=training.materialize))
    scores_df = training.score_holdout(inputs, models, "model")
    assert training.materialize.call_count == 1
    vectors_df = inputs.vectors("test")
    expected_dfs = {
        name: training.to_score_log(with_score(model, vectors_df))
        for name, model in linear_models.items()
    }
    assert_same_table(
        scores_df.toArrow(), union_with_source(expected_dfs, "model").toArrow()
    )
