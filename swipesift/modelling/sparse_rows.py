"""Task-local feature matrices. Each row has a few dozen non-zeros, regardless of cardinality."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from swipesift.features.vectors import FEATURES

# Two array columns: a row's feature indices and their values.
VectorParts = tuple[Column, Column]


def vector_parts() -> VectorParts:
    """Return the indices and values stored in the feature vector, whether sparse or dense."""
    vector = F.unwrap_udt(F.col(FEATURES))
    dense_indices = F.transform(vector["values"], lambda _, index: index)
    indices = F.coalesce(vector["indices"], dense_indices)
    return indices.alias("positions"), vector["values"].alias("values")


class SparseRows(NamedTuple):
    """Sparse vectors stored as zero-padded index and value matrices, with one row per vector."""

    positions: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, indices: pa.Array, values: pa.Array) -> "SparseRows":
        """Build the matrices from the two columns returned by `vector_parts`."""
        lengths = values.value_lengths().to_numpy()
        is_stored = np.arange(lengths.max(initial=1)) < lengths[:, None]
        rows = cls(np.zeros(is_stored.shape, np.int32), np.zeros(is_stored.shape))
        rows.positions[is_stored], rows.values[is_stored] = (
            indices.flatten(),
            values.flatten(),
        )
        return rows

    def columns(self, feature_indices: np.ndarray) -> np.ndarray:
        """Return the selected features as a dense matrix. The indices must be distinct."""
        feature_to_column = np.full(
            max(self.positions.max(), feature_indices.max(initial=0)) + 1,
            len(feature_indices),
        )
        feature_to_column[feature_indices] = np.arange(len(feature_indices))
        dense = np.zeros((len(self.values), len(feature_indices) + 1))
        columns = np.where(
            self.values, feature_to_column[self.positions], len(feature_indices)
        )
        np.put_along_axis(dense, columns, self.values, axis=1)
        return dense[:, :-1]


class MixedRows(NamedTuple):
    """A feature matrix for linear algebra: dense columns for common features, COO for the rest.

    Each dense column is downcast to the narrowest lossless dtype. Columns are grouped into one
    matrix per dtype and stored with their feature indices.
    """

    dense: list[tuple[np.ndarray, np.ndarray]]
    rows: np.ndarray
    positions: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, sparse: SparseRows) -> "MixedRows":
        """Densify every feature that is non-zero in at least a quarter of the rows."""
        is_nonzero = sparse.values != 0
        n_rows = len(sparse.values)
        counts = np.bincount(
            sparse.positions[is_nonzero], minlength=sparse.positions.max() + 1
        )
        is_dense = 4 * counts >= n_rows
        dense_indices = np.flatnonzero(is_dense)
        columns = [
            _downcast(column) for column in sparse.columns(dense_indices).T.copy()
        ]
        dense = []
        for itemsize in sorted({column.itemsize for column in columns}):
            column_indices = [
                i for i, column in enumerate(columns) if column.itemsize == itemsize
            ]
            dense.append(
                (
                    dense_indices[column_indices],
                    np.array([columns[i] for i in column_indices]),
                )
            )
        rows, slots = np.nonzero(is_nonzero & ~is_dense[sparse.positions])
        sparse_indices = sparse.positions[rows, slots].astype(
            np.min_scalar_type(len(counts))
        )
        values = _downcast(sparse.values[rows, slots])
        return cls(
            dense, rows.astype(np.min_scalar_type(n_rows)), sparse_indices, values
        )

    def row_sums(self, coefficients: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the dot product of each row with `coefficients`."""
        sums = np.bincount(
            self.rows, coefficients.take(self.positions) * self.values, n_rows
        )
        return sum(
            (
                np.einsum("i,ij", coefficients[indices], columns)
                for indices, columns in self.dense
            ),
            sums,
        )

    def input_sums(
        self, weights: np.ndarray, n_features: int, power: int = 1
    ) -> np.ndarray:
        """Return the row-weighted sum of each feature's values raised to `power`."""

        def apply_power(values: np.ndarray) -> np.ndarray:
            return values if power == 1 else values.astype(float) ** power

        terms = weights.take(self.rows) * apply_power(self.values)
        sums = np.bincount(self.positions, terms, n_features).astype(float, copy=False)
        for indices, columns in self.dense:
            sums[indices] = np.einsum("ij,j", apply_power(columns), weights)
        return sums


def _downcast(values: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.int8, np.float32))
        return next(
            (candidate for candidate in candidates if (candidate == values).all()),
            values,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
