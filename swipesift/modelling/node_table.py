"""Export boosted trees as a rule table that can be reviewed and applied without this library.

The model is fitted on inputs rounded to six decimals, and thresholds are exported midway between
two rounded values. This makes the rules robust to floating-point differences in how another system
computes features such as distances or z-scores.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.features.encoder import FeatureEncoder
from swipesift.functions.labels import LABEL
from swipesift.modelling.fitted import LEAF, BoostedTrees
from swipesift.modelling.fraud_model import FraudModel
from swipesift.modelling.histograms import RIDGE
from swipesift.modelling.sparse_rows import SparseRows, sigmoid, vector_parts
from swipesift.operators.frames import create_local_table
from swipesift.shipping import ship_library

_ROUNDING_SCALE = 1e6
_ROW_BATCH_SIZE = 2048
_SUM_COLUMNS = ("n_rows", "g", "h")
_NODE_SCHEMA = (
    "tree int, node int, feature string, threshold double, missing_left boolean, n_rows bigint, "
    "g double, h double, gain double, value double"
)


def round_inputs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round numeric input columns to six decimals for a model that will be exported."""
    scaled = {name: F.rint(F.col(name) * _ROUNDING_SCALE) for name in columns}
    return df.withColumns(
        {name: column / _ROUNDING_SCALE for name, column in scaled.items()}
    )


def build_node_table(model: FraudModel, vectors_df: DataFrame) -> DataFrame:
    """Return one row per node of a boosted model, with statistics from the labelled `vectors_df`.

    The model must have been fitted on the output of `round_inputs`.

    Trees are numbered from 1. The root is node 1, and the children of k are 2k and 2k + 1. A row
    goes to 2k if its `feature` is below `threshold`, or is missing and `missing_left` is true. A
    leaf adds `value` to the log-odds, which start at logit(`base_score`). With p the predicted
    probability before the tree, `g` and `h` sum p - label and p(1 - p) over the `n_rows` rows that
    reach the node, and `gain` is the increase in total g**2 / (h + 1) from its split.
    """
    fitted, nodes = model.fitted, model.fitted.nodes
    n_rows, g, h = _compute_node_sums(fitted, vectors_df)
    scores = g**2 / (h + RIDGE)
    feature_names = _get_input_names(model.encoder, np.unique(nodes["input"]).tolist())

    def walk_subtree(tree_id: int, node_id: int, idx: int) -> Iterator[tuple]:
        node = nodes[idx]
        sums = (int(n_rows[idx]), g[idx], h[idx])
        if (left := node["left"]) == LEAF:
            yield tree_id, node_id, None, None, None, *sums, None, node["value"]
            return
        rule = _to_raw_split_rule(
            model.encoder, feature_names[node["input"]], float(node["threshold"])
        )
        yield tree_id, node_id, *rule, *sums, scores[left] + scores[left + 1] - scores[
            idx
        ], None
        for side in (0, 1):
            yield from walk_subtree(tree_id, 2 * node_id + side, left + side)

    rows = (
        row
        for tree_id, root in enumerate(fitted.roots, 1)
        for row in walk_subtree(tree_id, 1, root)
    )
    nodes_df = create_local_table(vectors_df.sparkSession, rows, _NODE_SCHEMA)
    return nodes_df.withColumn("base_score", F.lit(float(sigmoid(fitted.prior))))


def _compute_node_sums(fitted: BoostedTrees, vectors_df: DataFrame) -> np.ndarray:
    """Compute `_SUM_COLUMNS` for all leaves in one scan, then roll them up to parent nodes."""
    ship_library(vectors_df.sparkSession)
    left = fitted.nodes["left"]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUM_COLUMNS), len(left)))
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                labels, *parts = batch.slice(start, _ROW_BATCH_SIZE).columns
                sums += _compute_leaf_sums(
                    fitted, SparseRows.of(*parts), labels.to_numpy()
                )
        yield pa.record_batch([np.arange(len(left)), *sums], ["place", *_SUM_COLUMNS])

    schema = ", ".join(["place long", *(f"{name} double" for name in _SUM_COLUMNS)])
    partial_sums_df = vectors_df.select(LABEL, *vector_parts()).mapInArrow(
        aggregate_partition, schema
    )
    totals = np.zeros((len(left), len(_SUM_COLUMNS)))
    for node_idx, *sums in (
        partial_sums_df.groupBy("place").sum(*_SUM_COLUMNS).collect()
    ):
        totals[node_idx] = sums
    for parent in np.flatnonzero(left != LEAF)[::-1]:
        totals[parent] = totals[left[parent]] + totals[left[parent] + 1]
    return totals.T


def _compute_leaf_sums(
    fitted: BoostedTrees, rows: SparseRows, labels: np.ndarray
) -> list[np.ndarray]:
    leaves = fitted.leaves(rows)
    values = fitted.nodes["value"][leaves]
    prev_probs = sigmoid(fitted.prior + values.cumsum(axis=1) - values)
    terms = (
        np.ones_like(prev_probs),
        prev_probs - labels[:, None],
        prev_probs * (1 - prev_probs),
    )
    return [
        np.bincount(leaves.ravel(), term.ravel(), len(fitted.nodes)) for term in terms
    ]


def _get_input_names(encoder: FeatureEncoder, positions: list[int]) -> dict[int, str]:
    return dict(
        encoder.feature_list().where(F.col("position").isin(positions)).collect()
    )


def _to_raw_split_rule(
    encoder: FeatureEncoder, feature: str, threshold: float
) -> tuple[str, float, bool]:
    """Convert a fitted `<=` split to a `<` rule on the unrounded, possibly missing input."""
    if feature not in encoder.fill_values:
        return feature, 0.5, True
    scaled = round(threshold * _ROUNDING_SCALE)
    scaled -= scaled / _ROUNDING_SCALE > threshold
    raw_threshold = max(
        (scaled + 0.5) / _ROUNDING_SCALE, math.nextafter(threshold, math.inf)
    )
    return feature, raw_threshold, encoder.fill_values[feature] <= threshold
