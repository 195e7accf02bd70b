"""Tests for classifier optimality, determinism and tree hyperparameter constraints."""

from dataclasses import replace

import numpy as np
import pytest

from swipesift.modelling.class_tallies import DrawnBlock
from swipesift.modelling.classifiers import (
    PLAIN_BOOSTING,
    Forest,
    GradientBoosting,
    Logistic,
    WeightedBoosting,
)
from swipesift.modelling.fitted import LEAF, FittedForest
from swipesift.modelling.fraud_model import with_score
from swipesift.modelling.inputs import ModelInputs
from swipesift.modelling.sparse_rows import sigmoid
from swipesift.modelling.split_points import SplitPoints
from swipesift.modelling.training import fit_all
from swipesift.modelling.training_set import TRAINING_TASKS_SETTING, TrainingSet
from swipesift.operators.arrays import mix64
from swipesift.sources.tables import read_train
from swipesift.sources.workspace import materialize
from tests.support import session_settings


@pytest.fixture(scope="module")
def vectors(spark, sample_dir):
    inputs = ModelInputs.of_undersample(read_train(spark, sample_dir))
    return materialize(inputs.vectors("train"), "vectors")


@pytest.fixture(scope="module")
def matrix(vectors):
    rows = vectors.orderBy("row_id").collect()
    features = np.array([row.features.toArray() for row in rows])
    return features, np.array([row.is_fraud for row in rows])


def balanced_sample_weights(labels):
    return len(labels) / (2 * np.bincount(labels)[labels])


def fit_newton_reference(x, labels, c, penalty):
    """Return the objective after damped Newton steps, each with a quadratic upper bound on L1."""
    scales = np.maximum(x.std(axis=0), 1)
    design = np.column_stack([(x - x.mean(axis=0)) / scales, np.ones(len(x))])
    params, weights = np.zeros(design.shape[1]), balanced_sample_weights(labels)

    def loss(params):
        return objective(design @ params, params[:-1] / scales, labels, c, penalty)

    for iteration in range(80 if penalty == "l1" else 20):
        magnitude = (
            np.abs(params[:-1] / scales) + 0.8**iteration if penalty == "l1" else 1
        )
        ridge = np.append(1 / (c * scales**2 * magnitude), 0)
        p = sigmoid(design @ params)
        hessian = (design.T * weights * p * (1 - p)) @ design + np.diag(ridge)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + ridge * params
        )
        params = min((params - step / 2**n for n in range(3)), key=loss)
    return loss(params)


def objective(log_odds, coefficients, labels, c, penalty):
    reg_term = (
        np.abs(coefficients).sum()
        if penalty == "l1"
        else coefficients @ coefficients / 2
    )
    return (
        balanced_sample_weights(labels) @ np.logaddexp(0, (1 - 2 * labels) * log_odds)
        + reg_term / c
    )


def test_logistic_regression_converges_to_optimum(vectors, matrix):
    x, labels = matrix
    grid = [(c, penalty) for c in (0.01, 1.0) for penalty in ("l1", "l2")]
    for params, fitted in zip(
        grid, fit_all(vectors, [Logistic(*args) for args in grid])
    ):
        log_odds = x @ fitted.coefficients + fitted.intercept
        loss = objective(log_odds, fitted.coefficients, labels, *params)
        assert loss == pytest.approx(fit_newton_reference(x, labels, *params), rel=1e-4)


def replay_splits(fitted, x, labels):
    """Traverse the trees, verifying gains, and yield (depth, n_left, n_right, gain) per split."""
    log_odds = np.full(len(x), fitted.prior)
    for root in fitted.roots:
        p, stack = sigmoid(log_odds), [(root, 1, np.arange(len(x)))]

        def loss_reduction(rows, p=p):
            return (p - labels)[rows].sum() ** 2 / (2 * ((p * (1 - p))[rows].sum() + 1))

        while stack:
            node_index, depth, rows = stack.pop()
            node = fitted.nodes[node_index]
            if node["left"] == LEAF:
                log_odds[rows] += node["value"]
                continue
            goes_left = x[rows, node["input"]] <= node["threshold"]
            left, right = rows[goes_left], rows[~goes_left]
            gain = loss_reduction(left) + loss_reduction(right) - loss_reduction(rows)
            assert gain == pytest.approx(node["gain"], rel=1e-3, abs=1e-4)
            yield depth, len(left), len(right), gain
            stack += [
                (node["left"], depth + 1, left),
                (node["left"] + 1, depth + 1, right),
            ]


def test_boosted_splits_respect_hyperparameter_limits(vectors, matrix):
    row_limited = GradientBoosting(trees=15, max_depth=7, min_split=10, min_leaf=1)
    gain_limited = replace(
        PLAIN_BOOSTING, trees=15, max_depth=7, min_leaf_weight=5, min_gain=0.2
    )
    models = fit_all(vectors, [row_limited, gain_limited])
    assert [len(fitted.roots) for fitted in models] == [15, 15]

    depths, left, right, gains = np.array(list(replay_splits(models[0], *matrix))).T
    assert (depths.max(), (left + right).min(), min(*left, *right)) == (7, 10, 1)
    assert gains.min() < 0.2
    depths, left, right, gains = np.array(list(replay_splits(models[1], *matrix))).T
    assert min(*left, *right) == 5 and 0.1999 <= gains.min() < 0.25


def test_stump_selects_highest_gain_split(vectors, matrix):
    x, labels = matrix
    [fitted] = fit_all(
        vectors, [GradientBoosting(trees=1, max_depth=1, split_points=len(x))]
    )
    p, best_gain = labels.mean(), 0
    for column in x.T:
        masks = column <= np.unique(column)[:, None]
        child_gains = (
            (mask @ (p - labels)) ** 2 / (mask.sum(1) * p * (1 - p) + 1)
            for mask in (masks, ~masks)
        )
        best_gain = max(best_gain, sum(child_gains).max() / 2)
    assert fitted.nodes["gain"][0] == pytest.approx(best_gain, rel=1e-4)

    root, *leaves = fitted.nodes
    values = np.where(
        x[:, root["input"]] <= root["threshold"], *(leaf["value"] for leaf in leaves)
    )
    scores = [
        row.score for row in with_score(fitted, vectors).orderBy("row_id").collect()
    ]
    assert scores == pytest.approx(sigmoid(fitted.prior + values))


def test_distributed_training_is_independent_of_task_count(spark, vectors):
    classifiers = [
        WeightedBoosting(trees=4, max_depth=4),
        Logistic(c=0.01, max_iterations=10),
    ]
    trees, linear = fit_all(vectors, classifiers)
    with session_settings(spark, {TRAINING_TASKS_SETTING: "3"}):
        refit_trees, refit_linear = fit_all(vectors, classifiers)
    assert trees.nodes.tolist() == refit_trees.nodes.tolist()
    assert linear.coefficients == pytest.approx(refit_linear.coefficients, abs=1e-9)


def test_forest_enforces_min_split_and_min_leaf_independently(vectors):
    # With balanced classes every row has weight 1, so a node's weight equals its row count.
    fraud_df = vectors.where("is_fraud = 1")
    balanced_df = fraud_df.union(
        vectors.where("is_fraud = 0").orderBy("row_id").limit(fraud_df.count())
    )
    forest = Forest(trees=50, min_split=10, min_leaf=1, max_features="all")
    split_limited, leaf_limited = fit_all(
        balanced_df, [forest, replace(forest, min_split=2, min_leaf=4)]
    )
    assert (
        split_limited.nodes["weight"][split_limited.nodes["left"] != LEAF].min() == 10
    )
    assert (
        split_limited.nodes["weight"].min(),
        leaf_limited.nodes["weight"].min(),
    ) == (1, 4)


def test_forest_splits_minimize_gini_impurity(vectors, matrix):
    (x, labels), training_set = matrix, TrainingSet.of(vectors)
    forest = Forest(trees=1, max_depth=4, max_features="all", split_points=len(x))
    [fitted], [block] = (
        fit_all(vectors, [forest], seed=0),
        training_set.blocks().collect(),
    )
    seeds = mix64(mix64(np.arange(1)))
    bootstrap = DrawnBlock.at_roots(block, SplitPoints.of(training_set, len(x)), seeds)
    sample_counts = np.bincount(bootstrap.rows, bootstrap.times, len(x))
    assert (sample_counts.mean(), (sample_counts > 0).mean()) == pytest.approx(
        (1, 0.632), abs=0.2
    )
    class_weights = np.column_stack(
        [1 - labels, labels * training_set.counts.positive_weights().fraud]
    )

    def impurity(weights):
        return 2 * weights.prod(axis=-1) / np.maximum(weights.sum(axis=-1), 1e-9)

    def split_impurity(masks, weights):
        return impurity(masks @ weights) + impurity(~masks @ weights)

    stack = [(0, 0, sample_counts[:, None] * class_weights)]
    while stack:
        node_index, depth, weights = stack.pop()
        node = fitted.nodes[node_index]
        assert node["value"] == pytest.approx(weights[:, 1].sum() / weights.sum())
        min_impurity = min(
            split_impurity(col <= np.unique(col)[:, None], weights).min() for col in x.T
        )
        if node["left"] == LEAF:
            assert depth == 4 or min_impurity == pytest.approx(
                impurity(weights.sum(axis=0))
            )
            continue
        goes_left = x[:, node["input"]] <= node["threshold"]
        assert depth < 4 and split_impurity(goes_left, weights) == pytest.approx(
            min_impurity
        )
        for child, mask in enumerate((goes_left, ~goes_left), start=node["left"]):
            stack.append((child, depth + 1, weights * mask[:, None]))


def test_forest_is_independent_of_task_count_and_other_classifiers(
    spark, vectors, tmp_path
):
    [baseline] = fit_all(vectors, [Forest(trees=8, max_depth=10)])
    with session_settings(spark, {TRAINING_TASKS_SETTING: "3"}):
        _, refit = fit_all(
            vectors, [Forest(trees=3, max_depth=2), Forest(trees=8, max_depth=10)]
        )
    refit.save(spark, str(tmp_path))
    loaded = FittedForest.load(spark, str(tmp_path))
    assert (
        loaded.nodes.tolist() == baseline.nodes.tolist()
        and loaded.roots.tolist() == [*range(8)]
    )
