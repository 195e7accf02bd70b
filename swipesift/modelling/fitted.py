"""Fitted models: scoring and persistence for each classifier type."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.modelling.sparse_rows import (
    VectorParts,
    SparseRows,
    sigmoid,
    vector_parts,
)
from swipesift.shipping import ship_library
from swipesift.sources import files

LEAF = -1

# A row goes to node `left` if its feature value is at most the threshold, otherwise to `left + 1`.
# `gain` is the split's estimated loss reduction (normalised per tree in a forest), and `weight` is
# the total weight of the node's training rows.
NODE_DTYPE = np.dtype(
    [
        ("left", np.int32),
        ("input", np.int32),
        ("threshold", float),
        ("value", float),
        ("gain", float),
        ("weight", float),
    ]
)

_SCORING_BATCH_SIZE = 512

# Number of tree levels to traverse between checks for rows that have reached a leaf.
_LEVELS_PER_STEP = 3


class Fitted(ABC):
    """A trained classifier."""

    @abstractmethod
    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the fraud probabilities for a batch of rows inside a Spark task."""

    def with_probability(
        self, df: DataFrame, parts: VectorParts | None = None
    ) -> DataFrame:
        """Add the fraud probability as `score`. If given, `parts` replaces the feature vector."""
        return df.withColumn(
            "score", _predict_probabilities(df.sparkSession, [self], parts)[0]
        )

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str) -> "Fitted":
        """Load a model written by `save`."""


def with_probabilities(
    models: Mapping[int, Fitted],
    df: DataFrame,
    key_col: str,
    parts: VectorParts | None = None,
) -> DataFrame:
    """Return one row per input row and model, with `score` and the model's key in `key_col`."""
    scores = _predict_probabilities(
        df.sparkSession, list(models.values()), parts
    ).alias("score")
    return df.select(
        "*", F.inline(F.arrays_zip(F.lit(list(models)).alias(key_col), scores))
    )


def _predict_probabilities(
    spark: SparkSession, models: Sequence[Fitted], parts: VectorParts | None
) -> Column:
    ship_library(spark)

    def predict(positions: pa.Array, values: pa.Array) -> pa.Array:
        scores = np.empty((len(values), len(models)))
        for start in range(0, len(values), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            rows = SparseRows.of(positions[batch], values[batch])
            scores[batch] = np.column_stack(
                [model.probabilities(rows) for model in models]
            )
        offsets = np.arange(len(values) + 1, dtype=np.int32) * len(models)
        return pa.ListArray.from_arrays(offsets, scores.ravel())

    return F.arrow_udf(predict, "array<double>")(*(parts or vector_parts()))


class FittedTrees(Fitted):
    """A trained tree ensemble, stored as a `nodes` array and the indices of the trees' `roots`."""

    roots: np.ndarray
    nodes: np.ndarray

    def gain_shares(self) -> np.ndarray:
        """Return normalised gain importances per feature; trailing unused ones may be omitted."""
        gains = np.bincount(self.nodes["input"], self.nodes["gain"])
        return gains / (gains.sum() or 1)

    def leaf_values(self, rows: SparseRows) -> np.ndarray:
        """Return the value of the leaf that each row reaches in each tree."""
        return self.nodes["value"][self.leaves(rows)]

    def leaves(self, rows: SparseRows) -> np.ndarray:
        """Return the index in `nodes` of the leaf that each row reaches in each tree."""
        used_features, column, left, threshold, is_leaf = self._routes
        values = rows.columns(used_features).ravel()
        n_rows = len(rows.values)
        # Order by tree for cache locality: consecutive lookups read the same few nodes.
        leaf_ids = self.roots.repeat(n_rows)
        node_ids = leaf_ids
        output_idx = np.arange(len(leaf_ids))
        row_starts = np.tile(len(used_features) * np.arange(n_rows), len(self.roots))
        while len(node_ids):
            for _ in range(_LEVELS_PER_STEP):
                flat_idx = column.take(node_ids)
                flat_idx += row_starts
                goes_right = values.take(flat_idx) > threshold.take(node_ids)
                node_ids = left.take(node_ids)
                node_ids += goes_right
            is_active = ~is_leaf.take(node_ids)
            if 2 * np.count_nonzero(is_active) <= len(node_ids):
                leaf_ids[output_idx], active = node_ids, np.flatnonzero(is_active)
                node_ids = node_ids[active]
                output_idx = output_idx[active]
                row_starts = row_starts[active]
        return leaf_ids.reshape(len(self.roots), n_rows).T.copy()

    @cached_property
    def _routes(self) -> tuple[np.ndarray, ...]:
        """Traversal arrays, reindexed to only the features in use. A leaf points to itself."""
        used_features, column = np.unique(self.nodes["input"], return_inverse=True)
        is_leaf = self.nodes["left"] == LEAF
        left = np.where(is_leaf, np.arange(len(is_leaf)), self.nodes["left"])
        return (
            used_features,
            column,
            left,
            np.where(is_leaf, np.inf, self.nodes["threshold"]),
            is_leaf,
        )


@dataclass(frozen=True, eq=False)
class FittedForest(FittedTrees):
    """A random forest whose probability is the mean leaf value. Nodes are saved as Parquet."""

    roots: np.ndarray
    nodes: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self.leaf_values(rows).mean(axis=1)

    def save(self, spark: SparkSession, folder: str) -> None:
        node_ids = np.arange(len(self.nodes))
        columns = {name: self.nodes[name].copy() for name in NODE_DTYPE.names}
        table = pa.table(
            {"node": node_ids, "is_root": np.isin(node_ids, self.roots), **columns}
        )
        spark.createDataFrame(table).write.parquet(f"{folder}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FittedForest":
        table = spark.read.parquet(f"{folder}/nodes").toArrow().sort_by("node")
        nodes = np.zeros(len(table), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = table[name].to_numpy()
        return cls(np.flatnonzero(table["is_root"].to_numpy()), nodes)


@dataclass(frozen=True, eq=False)
class LinearModel(Fitted):
    """A fitted logistic regression model."""

    coefficients: np.ndarray
    intercept: float

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of fraud for each row."""
        coefficients = self.coefficients[rows.positions]
        return np.einsum("ij,ij->i", coefficients, rows.values) + self.intercept

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(self.log_odds(rows))

    def save(self, spark: SparkSession, folder: str) -> None:
        content = {
            "coefficients": self.coefficients.tolist(),
            "intercept": self.intercept,
        }
        files.write_json(spark, f"{folder}/linear.json", content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        content = files.read_json(spark, f"{folder}/linear.json")
        return cls(np.array(content["coefficients"]), content["intercept"])


@dataclass(frozen=True, eq=False)
class BoostedTrees(FittedTrees):
    """Gradient-boosted trees whose log-odds are `prior` plus the sum of each tree's leaf value."""

    prior: float
    roots: np.ndarray
    nodes: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(self.prior + self.leaf_values(rows).sum(axis=1))

    def save(self, spark: SparkSession, folder: str) -> None:
        content = {
            "prior": self.prior,
            "roots": self.roots.tolist(),
            "nodes": self.nodes.tolist(),
        }
        files.write_json(spark, f"{folder}/trees.json", content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedTrees":
        content = files.read_json(spark, f"{folder}/trees.json")
        nodes = np.array(list(map(tuple, content["nodes"])), NODE_DTYPE)
        return cls(content["prior"], np.array(content["roots"]), nodes)
