"""Classifier training on encoded feature vectors."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.evaluation.metrics import predicts_fraud
from swipesift.functions.labels import LABEL, is_labelled
from swipesift.modelling.balancing import SEED
from swipesift.modelling.classifiers import Classifier
from swipesift.modelling.fitted import Fitted, with_probabilities
from swipesift.modelling.fraud_model import FraudModel, prepare_scoring_inputs
from swipesift.modelling.inputs import ModelInputs
from swipesift.modelling.training_set import TrainingSet
from swipesift.operators import arrays
from swipesift.session import run_concurrently
from swipesift.sources.workspace import materialize

log = logging.getLogger(__name__)

# Maximum states per row across fits that share passes. Each tree being grown needs one state.
_MOST_STATES = 400


def fit_each(
    datasets: Sequence[TrainingSet],
    classifiers: Sequence[Classifier],
    on_fitted: Callable[[int, dict[int, Fitted]], None],
    seed: int = SEED,
) -> None:
    """Train every classifier on every dataset and pass the models to `on_fitted`.

    The callback receives the dataset index and the models keyed by classifier index. Each cohort
    trains on all datasets in shared passes. Large groups of forests are trained in batches, and
    each batch is released as soon as its callbacks return.
    """
    for dataset in datasets:
        dataset.counts.require_both()
    spark = datasets[0].vectors.sparkSession

    def fit_batch(classifier_indices: Sequence[int]) -> None:
        cohort = [classifiers[index] for index in classifier_indices]
        start_time = time.monotonic()
        fitted = cohort[0].fit_together(datasets, cohort, seed)
        elapsed_seconds = time.monotonic() - start_time
        log.info(
            "Trained %d times %s in %.1f s",
            len(fitted),
            cohort[0].name,
            elapsed_seconds,
        )

        def invoke_callback(dataset_index: int) -> None:
            on_fitted(
                dataset_index,
                {
                    index: fitted[dataset_index, i]
                    for i, index in enumerate(classifier_indices)
                },
            )

        run_concurrently(
            spark, {i: partial(invoke_callback, i) for i in range(len(datasets))}
        )

    def fit_in_batches(classifier_indices: Sequence[int]) -> None:
        for batch in arrays.batch_slices(
            [classifiers[index].n_states for index in classifier_indices], _MOST_STATES
        ):
            fit_batch(classifier_indices[batch])

    cohorts: dict[object, list[int]] = {}
    for index, classifier in enumerate(classifiers):
        cohorts.setdefault(classifier.cohort, []).append(index)
    run_concurrently(
        spark,
        {name: partial(fit_in_batches, indices) for name, indices in cohorts.items()},
    )


def fit_all(
    vectors: DataFrame, classifiers: Sequence[Classifier], seed: int = SEED
) -> list[Fitted]:
    """Train classifiers concurrently on labelled vectors."""
    fitted: dict[int, Fitted] = {}
    fit_each(
        [TrainingSet.of(vectors)],
        classifiers,
        lambda _, models: fitted.update(models),
        seed,
    )
    return [fitted[index] for index in range(len(classifiers))]


def train_models(
    inputs: ModelInputs, classifiers: Sequence[Classifier], seed: int = SEED
) -> list[FraudModel]:
    """Train classifiers concurrently on the `train` split."""
    fitted = fit_all(inputs.vectors("train"), classifiers, seed)
    return [
        FraudModel(classifier, inputs.encoder, model)
        for classifier, model in zip(classifiers, fitted)
    ]


def score_holdout(
    inputs: ModelInputs, models: Mapping[str, FraudModel], key: str
) -> DataFrame:
    """Return (`key`, row_id, label, score, prediction) per named model and labelled `test` row.

    All models are scored in one scan. Scores are materialized to keep the models out of downstream
    query plans.
    """
    test_df, parts = prepare_scoring_inputs(
        inputs.encoder, inputs.splits["test"].where(is_labelled())
    )
    fitted = dict(enumerate(model.fitted for model in models.values()))
    scored_df = with_probabilities(fitted, test_df, key, parts).withColumns(
        {
            key: F.lit(list(models))[F.col(key)],
            "prediction": predicts_fraud().cast("int"),
        }
    )
    return materialize(to_score_log(scored_df, key), "scores")


def to_score_log(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Project scored rows to the schema expected by evaluation."""
    return scored_df.select(
        *keys, "row_id", F.col(LABEL).alias("label"), "score", "prediction"
    )
