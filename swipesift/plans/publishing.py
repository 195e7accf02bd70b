"""Publish the study's tuned gradient-boosted model for review and use in other systems."""

import datetime

from pyspark.sql import Column, DataFrame

from swipesift.features.card_history import with_all_features
from swipesift.features.encoder import FEATURE_LIST
from swipesift.features.layouts import UNSCALED
from swipesift.modelling.balancing import SEED, ClassCounts
from swipesift.modelling.classifiers import ReviewableBoosting
from swipesift.modelling.inputs import ModelInputs
from swipesift.modelling.node_table import build_node_table, round_inputs
from swipesift.modelling.training import train_models
from swipesift.sources.versions import OutputVersion


def publish_trees(
    raw_train: DataFrame,
    run: OutputVersion,
    classifier: ReviewableBoosting = ReviewableBoosting(),
    seed: int = SEED,
) -> DataFrame:
    """Fit on the same undersample as the unscaled matrix, then write and return the `nodes` table.

    Also writes `feature_list` and saves `model` for scoring with this library.
    """

    def derive_features(
        raw_df: DataFrame, age_as_of: datetime.date, sample_filter: Column
    ) -> DataFrame:
        return round_inputs(
            with_all_features(raw_df, age_as_of, sample_filter), UNSCALED.unscaled
        )

    ClassCounts.of(raw_train).require_both()
    inputs = ModelInputs.of_undersample(raw_train, UNSCALED, seed, derive_features)
    [model] = train_models(inputs, [classifier], seed)
    model.save(run.path("model"))
    run.write(FEATURE_LIST, inputs.encoder.feature_list())
    return run.write("nodes", build_node_table(model, inputs.vectors("train")))
