"""Modelling queries over raw data files. Each takes a SparkSession and the data directory path.

Models and reports are written to a new version of `output_dir`, or to the shared workspace if it
is not set.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.evaluation import metrics
from swipesift.features import layouts
from swipesift.features.card_history import with_all_features
from swipesift.features.row_level import with_row_features, with_time
from swipesift.functions.labels import LABEL, is_labelled
from swipesift.modelling import balancing, classifiers, effects
from swipesift.modelling.balancing import SEED
from swipesift.modelling.fraud_model import (
    LISTED_FEATURES,
    FraudModel,
    rank_feature_importances,
)
from swipesift.modelling.inputs import ModelInputs
from swipesift.modelling.training import to_score_log, train_models
from swipesift.session import run_concurrently_as_list
from swipesift.sources.tables import read_splits, read_train
from swipesift.sources.versions import start_run
from swipesift.sources.workspace import materialize

_SAMPLE_COLUMNS = ("row_id", "cc_num", "amt", LABEL)


def undersample_majority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Keep all frauds, sample exactly ten legitimate rows per fraud, and report class counts."""
    train_df = read_train(spark, data_dir)
    sample = balancing.Undersample.of(train_df, seed=seed)
    with start_run(spark, output_dir, "undersample") as run:
        run.report("class_counts", sample.summary(spark))
    return train_df.where(sample.kept).select(*_SAMPLE_COLUMNS)


def undersample_by_rate(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Keep all frauds and Bernoulli-sample legitimate rows to about ten per fraud."""
    train_df = read_train(spark, data_dir)
    return train_df.where(balancing.kept_by_chance(train_df, seed=seed)).select(
        *_SAMPLE_COLUMNS
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two alternative class-balancing weights for each labelled row."""
    labelled_df = read_train(spark, data_dir).where(is_labelled())
    counts = balancing.ClassCounts.of(labelled_df)
    return labelled_df.select(
        "row_id",
        LABEL,
        counts.balanced_weights().column().alias("balanced_weight"),
        counts.positive_weights().column().alias("positive_weight"),
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each standardised feature's effect on fraud log-odds, using all labelled rows."""
    return effects.compute_standardised_effects(
        with_row_features(read_train(spark, data_dir))
    )


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train and save the class-balanced logistic baseline, and score the hold-out file."""
    return _train_and_score(spark, data_dir, output_dir, classifiers.Logistic(), seed)


def train_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train and save a class-balanced random forest, and score the hold-out file."""
    return _train_and_score(spark, data_dir, output_dir, classifiers.Forest(), seed)


def train_gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train and save boosted trees without class weights, and score the hold-out file."""
    return _train_and_score(
        spark, data_dir, output_dir, classifiers.GradientBoosting(), seed
    )


def train_weighted_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train and save boosted trees with up-weighted frauds, and score the hold-out file."""
    return _train_and_score(
        spark, data_dir, output_dir, classifiers.WeightedBoosting(), seed
    )


def feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write the full feature importance ranking and return the top 20 for each tree model."""
    inputs = ModelInputs.of_undersample(read_train(spark, data_dir), seed=seed)
    models = train_models(inputs, classifiers.TREE_CLASSIFIERS, seed)
    with start_run(spark, output_dir, "feature-importance") as run:
        ranking_df = run.write("importances", rank_feature_importances(models))
    return ranking_df.where(F.col("rank") <= LISTED_FEATURES)


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    classifier: classifiers.Classifier,
    seed: int,
) -> DataFrame:
    splits = read_splits(spark, data_dir)

    def train() -> list[FraudModel]:
        return train_models(
            ModelInputs.of_undersample(splits["train"], seed=seed), [classifier], seed
        )

    [model], test_df = run_concurrently_as_list(
        spark, train, partial(with_all_features, splits["test"])
    )
    with start_run(spark, output_dir, classifier.name) as run:
        save_model = partial(model.save, run.path("model"))
        _, scored_df = run_concurrently_as_list(
            spark, save_model, partial(model.score, test_df.where(is_labelled()))
        )
    return to_score_log(scored_df)
