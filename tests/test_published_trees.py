"""Tests that apply the exported tree nodes to the unscaled matrix as an external system would."""

import numpy as np
import pytest

from swipesift.errors import TrainingDataError
from swipesift.modelling.fraud_model import FraudModel
from swipesift.plans import publishing, queries
from swipesift.session import run_concurrently_as_list
from tests.made_up import make_dataframe, transaction
from tests.support import collect_by_key, pairwise_roc_auc


def test_exported_node_statistics_are_reproducible_from_training_data(
    spark, sample_dir, output
):
    nodes_df, matrix = run_concurrently_as_list(
        spark,
        lambda: queries.export_boosted_trees(spark, sample_dir, output.root),
        lambda: queries.build_unscaled_matrix(spark, sample_dir).where(
            "split = 'train'"
        ),
    )
    nodes, matrix, run = (
        collect_by_key(nodes_df, "tree", "node"),
        matrix.toPandas(),
        output.latest(),
    )
    feature_indices = {
        row.feature: row.position for row in run.read("feature_list").collect()
    }
    labels = matrix["label"].to_numpy()
    is_sampled = matrix["kept"].to_numpy()
    fraud_rate = labels[is_sampled].mean()
    log_odds = np.full(len(matrix), np.log(fraud_rate / (1 - fraud_rate)))

    def get_feature_values(feature):
        if feature in matrix:
            return matrix[feature].to_numpy()
        return np.array(
            [feature_indices[feature] in indices for indices in matrix["hot"]], float
        )

    def replay(tree, node_id, node_mask, p):
        node = nodes.pop((tree, node_id))
        train_mask = node_mask & is_sampled
        g = (p - labels)[train_mask].sum()
        h = (p * (1 - p))[train_mask].sum()
        assert (node.n_rows, node.g, node.h) == pytest.approx(
            (train_mask.sum(), g, h), abs=1e-8
        )
        assert node_id < 2**8 and (node_id == 1 or h >= 5)
        assert node.base_score == pytest.approx(fraud_rate)
        if node.feature is None:
            assert (node.threshold, node.missing_left, node.gain) == (None, None, None)
            assert node.value == pytest.approx(-0.2 * g / (h + 1), abs=1e-8)
            log_odds[node_mask] += node.value
        else:
            values = get_feature_values(node.feature)
            assert not (np.abs(values - node.threshold) < 1e-8)[train_mask].any()
            goes_left = np.where(
                np.isnan(values), node.missing_left, values < node.threshold
            )
            children = enumerate(
                (node_mask & goes_left, node_mask & ~goes_left), 2 * node_id
            )
            gain = sum(replay(tree, *child, p) for child in children) - g**2 / (h + 1)
            assert node.gain == pytest.approx(gain, abs=1e-8) and gain >= 0.2
            assert node.value is None
        return g**2 / (h + 1)

    for tree in range(1, 51):
        replay(tree, 1, np.ones(len(matrix), bool), 1 / (1 + np.exp(-log_odds)))
    assert not nodes
    assert pairwise_roc_auc(labels, log_odds) >= 0.9
    assert len(FraudModel.load(spark, run.path("model")).fitted.roots) == 50


@pytest.mark.parametrize("label", [0, 1])
def test_publish_trees_requires_both_classes(spark, output, label):
    df = make_dataframe(
        spark, [transaction(1, is_fraud=label), transaction(2, is_fraud=None)]
    )
    with pytest.raises(
        TrainingDataError, match="both classes"
    ), output.new_version() as run:
        publishing.publish_trees(df, run)
    assert not output.exists()
