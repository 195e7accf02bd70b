"""Tests for the memory, aggregation and shuffle costs of a training pass, using synthetic data."""

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors

from swipesift.modelling import boosting
from swipesift.modelling.class_tallies import DrawnBlock
from swipesift.modelling.classifiers import (
    Forest,
    GradientBoosting,
    Logistic,
    WeightedBoosting,
)
from swipesift.modelling.fitted import LEAF
from swipesift.modelling.histograms import WEIGHT, BoostedBlock, added_up
from swipesift.modelling.split_points import BinnedRows, SplitPoints
from swipesift.modelling.training import fit_all
from swipesift.modelling.training_set import (
    TRAINING_TASKS_SETTING,
    TrainingSet,
    task_shares,
)
from tests.support import session_settings, stop

N_ROWS, N_LEVELS, N_NUMBERS = 3_000, 40, 20


@pytest.fixture(scope="module")
def inputs():
    rng = np.random.default_rng(0)
    one_hot = np.eye(N_LEVELS + 1)[rng.integers(0, N_LEVELS + 1, N_ROWS), 1:]
    return np.hstack([one_hot, rng.standard_normal((N_ROWS, N_NUMBERS)).round(1)])


@pytest.fixture(scope="module")
def vectors(spark, inputs):
    def to_sparse(row):
        return Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0])

    rows = [
        (n, int(row[-5:].sum() + row[0] > 2), to_sparse(row))
        for n, row in enumerate(inputs)
    ]
    df = spark.createDataFrame(rows, ["row_id", "is_fraud", "features"])
    return df.withMetadata("features", {"ml_attr": {"num_attrs": inputs.shape[1]}})


@pytest.fixture(scope="module")
def block_and_points(vectors):
    training_set = TrainingSet.of(vectors)
    return training_set.blocks().first(), SplitPoints.of(training_set, 64)


def test_tasks_are_allocated_by_fold_size():
    assert task_shares([0, 900, 49_000], 12) == [1, 1, 1]
    assert task_shares([350_000, 700_000, 1_050_000], 12) == [2, 4, 6]
    assert task_shares([30_000_000], 12) == [36]


def test_binned_splits_match_raw_value_splits(inputs, block_and_points):
    block, split_points = block_and_points
    binned = BinnedRows.of(block, split_points)
    assert len(binned.bins) == 1 + N_NUMBERS
    cuts = binned.cuts(np.arange(split_points.n_bins)[:, None], split_points)
    thresholds = split_points.thresholds[:, None]
    is_outer = (inputs.T[split_points.inputs] > thresholds) != (thresholds < 0)
    assert (binned.is_outer(np.arange(N_ROWS), cuts) == is_outer).all()


def test_boosting_state_size_is_bounded_per_row(block_and_points):
    state = BoostedBlock.at_roots(*block_and_points, np.zeros(1))
    assert len(pickle.dumps(state)) < 70 * N_ROWS


def test_forest_state_size_is_bounded_per_sampled_row(block_and_points):
    state = DrawnBlock.at_roots(*block_and_points, np.arange(100) << 20)
    assert len(pickle.dumps(state)) < 4 * len(state.rows)


def test_histograms_are_aggregated_only_for_lower_weight_sibling(vectors, monkeypatch):
    node_weights = []

    def merge_histograms_spy(partial_sums):
        bin_sums = added_up(partial_sums)
        node_weights.extend(bin_sums[WEIGHT, :, -1])
        return bin_sums

    monkeypatch.setattr(boosting.histograms, "added_up", merge_histograms_spy)
    [model] = fit_all(vectors, [GradientBoosting(trees=1, max_depth=3)])
    assert node_weights == [
        N_ROWS,
        *model.nodes["weight"][1:7].reshape(3, 2).min(axis=1),
    ]


@pytest.mark.parametrize(
    "classifier",
    [GradientBoosting(trees=2), WeightedBoosting(trees=2), Logistic(max_iterations=3)],
)
def test_small_aggregates_are_merged_without_shuffle(
    spark, vectors, monkeypatch, classifier
):
    monkeypatch.setattr(RDD, "reduceByKey", stop)
    with session_settings(spark, {TRAINING_TASKS_SETTING: "3"}):
        assert len(fit_all(vectors, [classifier])) == 1


def test_executor_merge_of_large_aggregates_matches_driver_merge(
    spark, vectors, monkeypatch
):
    classifiers = [WeightedBoosting(trees=3, max_depth=4)]
    [driver_merged_model] = fit_all(vectors, classifiers)
    monkeypatch.setattr("swipesift.modelling.training_set._MOST_FETCHED_BYTES", 0)
    with session_settings(spark, {TRAINING_TASKS_SETTING: "3"}):
        [executor_merged_model] = fit_all(vectors, classifiers)
    assert executor_merged_model.nodes.tolist() == driver_merged_model.nodes.tolist()


def test_rows_reach_correct_leaves_in_unbalanced_trees(
    vectors, inputs, block_and_points
):
    [forest] = fit_all(vectors, [Forest(trees=3, max_depth=12)])
    for row, leaves in zip(inputs[:200], forest.leaves(block_and_points[0].inputs)):
        for node_index, leaf_index in zip(forest.roots, leaves):
            while (node := forest.nodes[node_index])["left"] != LEAF:
                node_index = node["left"] + (row[node["input"]] > node["threshold"])
            assert node_index == leaf_index
