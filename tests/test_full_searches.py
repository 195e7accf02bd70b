"""Model quality checks for hyperparameter searches and validation with production settings."""

from functools import partial

import pytest

from swipesift.modelling import queries as modelling
from swipesift.modelling.balancing import ClassCounts
from swipesift.plans import queries as plans
from swipesift.session import run_concurrently
from swipesift.sources.tables import read_table
from swipesift.sources.versions import OutputFolder

MODELS = (
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
    "weighted_boosting",
)


@pytest.fixture(scope="module")
def n_rows(spark, sample_dir):
    return modelling.undersample_majority(spark, sample_dir).count()


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    return ClassCounts.of(read_table(spark, sample_dir, "txn_test"))


@pytest.fixture(scope="module")
def searches(spark, sample_dir, tmp_path_factory):
    """Return the outputs of the four hyperparameter searches, run concurrently to save time."""
    output_dirs = {model: str(tmp_path_factory.mktemp(model)) for model in MODELS}
    queries = {model: getattr(modelling, f"tune_{model}") for model in MODELS}
    jobs = {
        model: partial(queries[model], spark, sample_dir, output_dirs[model])
        for model in MODELS
    }
    results = run_concurrently(spark, jobs)
    return {
        name: (results[name].collect(), OutputFolder(spark, output_dirs[name]))
        for name in MODELS
    }


def _class_counts(row):
    return row.tp + row.fn, row.fp + row.tn


@pytest.mark.parametrize(
    "query, names, least_auc",
    [
        (plans.tune_best_model, ("baseline", "tuned"), 0.85),
        (plans.retrain_with_feedback, ("before", "after"), 0.85),
        (plans.compare_unscaled_models, MODELS, 0.8),
    ],
)
def test_models_reach_minimum_holdout_auc(
    spark, sample_dir, held_out, query, names, least_auc
):
    rows = query(spark, sample_dir).collect()
    assert sorted(row[0] for row in rows) == sorted(names)
    assert all(_class_counts(row) == held_out and row.auc >= least_auc for row in rows)
