"""Two-stage cascade: a high-recall screening model, then a model that filters false positives."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.errors import InputError
from swipesift.evaluation.metrics import predicts_fraud
from swipesift.features.encoder import FEATURES, FeatureEncoder
from swipesift.features.layouts import SCREENING, InputLayout
from swipesift.functions.labels import LABEL, is_fraud, is_labelled
from swipesift.modelling.balancing import SEED, ClassCounts, Undersample, draw
from swipesift.modelling.classifiers import Classifier, Forest, Logistic
from swipesift.modelling.fitted import Fitted, LinearModel
from swipesift.modelling.folds import stratified
from swipesift.modelling.fraud_model import FraudModel
from swipesift.modelling.training import fit_all, fit_each
from swipesift.modelling.training_set import TrainingSet
from swipesift.operators.frames import union_all
from swipesift.operators.quantiles import find_values_at_ranks
from swipesift.operators.series import Series
from swipesift.session import run_concurrently_as_list
from swipesift.sources import files
from swipesift.sources.workspace import materialize

_METADATA_FILE = "cascade.json"


@dataclass(frozen=True)
class CascadeSettings:
    """Both classifiers, their input layout, and the screening model's target training recall."""

    screen: Classifier = Forest(max_depth=8, min_leaf=5)
    second: Classifier = Forest(max_depth=10, min_leaf=5)
    layout: InputLayout = SCREENING
    recall: Fraction = Fraction(9, 10)
    n_folds: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1 or self.n_folds < 2:
            raise InputError(
                "Screening needs a recall above 0 and up to 1, and two folds or more."
            )


@dataclass(frozen=True)
class Cascade:
    """A fitted cascade: `second` classifies rows whose `screen` score is at least `threshold`."""

    screen: FraudModel
    threshold: float
    second: FraudModel

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        settings: CascadeSettings = CascadeSettings(),
        seed: int = SEED,
    ) -> "Cascade":
        """Train the screening model on an undersample, and the second model on all flagged rows.

        The threshold and the flagged rows are based on out-of-fold scores. If no legitimate row
        is flagged, the second stage falls back to a constant model that clears nothing.
        """
        columns = ["row_id", LABEL, *settings.layout.source_columns]
        labelled_df = materialize(
            features_df.where(is_labelled()).select(*columns), "labelled"
        )
        sample = Undersample.of(labelled_df, seed=seed)
        sample.before.require_both()
        encoder = FeatureEncoder.fit(
            labelled_df.where(sample.kept), settings.layout, labelled_df
        )
        vectors_df = _materialize_folds(
            labelled_df, sample, encoder, settings.n_folds, seed
        )
        screen_model, scored_df = _fit_screen(vectors_df, sample, settings, seed)
        threshold = find_threshold_for_recall(
            scored_df.where(is_fraud()), settings.recall
        )

        flagged_df = scored_df.where(F.col("score") >= threshold)
        if (counts := ClassCounts.of(flagged_df)).has_both:
            [fitted] = fit_all(flagged_df, [settings.second], seed)
            second = FraudModel(settings.second, encoder, fitted)
        else:
            second = FraudModel(
                Logistic(), encoder, _fit_constant_model(counts, encoder.n_inputs)
            )
        return cls(
            FraudModel(settings.screen, encoder, screen_model), threshold, second
        )

    def decide(self, features_df: DataFrame) -> DataFrame:
        """Add `screen_score`, `threshold`, `second_score` and `decision` to every row.

        Rows below the threshold are marked "passed" and are not scored by the second model. The
        rest are marked "alert" or "cleared".
        """
        screened_df = self.screen.score(features_df).withColumnRenamed(
            "score", "screen_score"
        )
        screened_df = materialize(screened_df.drop("prediction"), "screened")
        is_flagged = F.col("screen_score") >= self.threshold
        second_df = self.second.score(screened_df.where(is_flagged))
        decision = F.when(~is_flagged, "passed").when(predicts_fraud(), "alert")
        return second_df.unionByName(
            screened_df.where(~is_flagged), allowMissingColumns=True
        ).select(
            *screened_df.columns,
            F.lit(self.threshold).alias("threshold"),
            F.col("score").alias("second_score"),
            decision.otherwise("cleared").alias("decision"),
        )

    def save(self, folder: str) -> None:
        """Save both models to a new folder, writing the threshold last as a completion marker."""
        spark = self.screen.encoder.spark
        run_concurrently_as_list(
            spark,
            partial(self.screen.save, f"{folder}/screen"),
            partial(self.second.save, f"{folder}/second"),
        )
        files.write_json(
            spark, f"{folder}/{_METADATA_FILE}", {"threshold": self.threshold}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Cascade":
        """Load a cascade written by `save`."""
        if not files.exists(spark, f"{folder}/{_METADATA_FILE}"):
            raise InputError(f"There are no saved screening models in {folder}.")
        return cls(
            FraudModel.load(spark, f"{folder}/screen"),
            files.read_json(spark, f"{folder}/{_METADATA_FILE}")["threshold"],
            FraudModel.load(spark, f"{folder}/second"),
        )


def find_threshold_for_recall(scored_df: DataFrame, recall: Fraction) -> float:
    """Return the highest `score` reached by at least a fraction `recall` of the rows.

    `scored_df` must not be empty.
    """
    series = Series.of(scored_df, ["score"])
    scores = find_values_at_ranks(
        series, series.measure(), lambda n: [n - math.ceil(recall * n)]
    )
    [threshold] = scores.values()
    return threshold


def _materialize_folds(
    labelled_df: DataFrame,
    sample: Undersample,
    encoder: FeatureEncoder,
    n_folds: int,
    seed: int,
) -> DataFrame:
    """Materialize vectors with a `fold`. Only the sample is stratified, which needs a shuffle."""
    stratified_df, _ = stratified(labelled_df.where(sample.kept), n_folds, seed)
    random_fold = (F.pmod(draw(seed), F.lit(n_folds)) + 1).cast("int")
    df = stratified_df.unionByName(
        labelled_df.where(~sample.kept).withColumn("fold", random_fold)
    )
    vectors_df = encoder.assemble(encoder.transform(df))
    return materialize(vectors_df.select("row_id", LABEL, "fold", FEATURES), "vectors")


def _fit_screen(
    vectors_df: DataFrame, sample: Undersample, settings: CascadeSettings, seed: int
) -> tuple[Fitted, DataFrame]:
    """Return the model fitted on the full sample, and all rows with their out-of-fold `score`.

    Folds are 1-based, so holding out fold 0 gives the full sample. All fits share their data passes.
    """
    fold = F.col("fold")
    fold_ids = range(settings.n_folds + 1)
    tasks = (
        partial(TrainingSet.of, vectors_df.where(sample.kept & (fold != n)))
        for n in fold_ids
    )
    datasets = run_concurrently_as_list(vectors_df.sparkSession, *tasks)
    models: list[Fitted] = [
        _fit_constant_model(data.counts, data.n_inputs) for data in datasets
    ]
    trainable_folds = [n for n in fold_ids if datasets[n].counts.has_both]

    def store_model(dataset_idx: int, fitted_models: dict[int, Fitted]) -> None:
        models[trainable_folds[dataset_idx]] = fitted_models[0]

    fit_each(
        [datasets[n] for n in trainable_folds], [settings.screen], store_model, seed
    )
    scored_df = union_all(
        models[n].with_probability(vectors_df.where(fold == n)) for n in fold_ids[1:]
    )
    return models[0], materialize(scored_df, "screening-scores")


def _fit_constant_model(counts: ClassCounts, n_inputs: int) -> LinearModel:
    """Return a fallback for single-class data that predicts the Laplace-smoothed fraud rate."""
    return LinearModel(
        np.zeros(n_inputs), math.log((counts.frauds + 1) / (counts.legit + 1))
    )
