"""Tests that scoring directly from feature columns matches scoring from assembled vectors."""

from dataclasses import replace

import numpy as np
import pytest

from swipesift.features.card_history import with_all_features
from swipesift.features.encoder import FeatureEncoder
from swipesift.modelling.classifiers import Logistic
from swipesift.modelling.fitted import LinearModel
from swipesift.modelling.fraud_model import FraudModel, with_score
from swipesift.modelling.inputs import ModelInputs
from swipesift.sources.tables import read_splits
from swipesift.sources.workspace import materialize
from tests.support import assert_same_table, stop


@pytest.fixture(scope="module")
def encoder_and_rows(spark, awkward_dir):
    splits = read_splits(spark, awkward_dir)
    features_df = materialize(with_all_features(splits["test"]), "featured")
    return ModelInputs.of_undersample(splits["train"]).encoder, features_df


@pytest.mark.parametrize("is_restricted", [False, True])
def test_assembles_vectors_only_for_feature_selection(
    encoder_and_rows, monkeypatch, is_restricted
):
    encoder, features_df = encoder_and_rows
    if is_restricted:
        encoder = replace(encoder, selected=list(range(0, encoder.n_inputs, 2)))
    fitted = LinearModel(
        np.random.default_rng(0).normal(0, 1e-4, encoder.n_inputs), 0.0
    )
    expected = with_score(fitted, encoder.assemble(encoder.transform(features_df)))
    if not is_restricted:
        monkeypatch.setattr(FeatureEncoder, "assemble", stop)
    actual = FraudModel(Logistic(), encoder, fitted).score(features_df)
    assert_same_table(
        *(df.select("row_id", "score").toArrow() for df in (actual, expected))
    )
