"""The in-memory layer of a vector index: balanced centroids and a graph for searching them."""

import math
from dataclasses import dataclass

import numpy as np

_BISECTION_STEPS = 6
_REFINEMENT_STEPS = 3
_MAX_CELLS_PER_CHUNK = 1 << 21


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix multiplication.

    This is fast, but loses precision for vectors that are close together.
    """
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def fit_balanced_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Cluster the distinct vectors with balanced bisecting k-means, then refine the centroids."""
    points = np.unique(sample, axis=0)
    clusters = _bisect(points, min(n_centroids, len(points)), np.random.default_rng(0))
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    chunks = np.array_split(
        points, 1 + len(points) * len(centroids) // _MAX_CELLS_PER_CHUNK
    )
    for _ in range(_REFINEMENT_STEPS):
        nearest = np.concatenate(
            [squared_distances(chunk, centroids).argmin(1) for chunk in chunks]
        )
        # Count each centroid as a member of its own cluster so that no cluster is empty.
        np.add.at(centroids, nearest, points)
        centroids /= 1 + np.bincount(nearest, minlength=len(centroids))[:, None]
    return centroids


def _bisect(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if n_clusters == 1:
        return [points]
    n_left = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.standard_normal(points.shape[1])
    for _ in range(_BISECTION_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [n_left]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, n_clusters // 2, rng) + _bisect(
        right, n_clusters - n_clusters // 2, rng
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph with a few extra edges per node along a ring of all centroids.

    The ring edges connect separate clusters, so every centroid is reachable.
    """

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int) -> "CentroidGraph":
        """Build a graph that links each centroid to `degree` neighbours."""
        n_nodes, neighbour_chunks = len(centroids), []
        strides = np.geomspace(1, max(1, n_nodes // 2), max(1, degree // 4)).astype(int)
        for nodes in np.array_split(
            np.arange(n_nodes), 1 + n_nodes**2 // _MAX_CELLS_PER_CHUNK
        ):
            distances = squared_distances(centroids[nodes], centroids)
            distances[np.arange(len(nodes)), nodes] = np.inf
            np.put_along_axis(
                distances, (nodes[:, None] + strides) % n_nodes, -np.inf, axis=1
            )
            neighbour_chunks.append(
                np.argsort(distances, axis=1, kind="stable")[:, :degree].copy()
            )
        return cls(centroids, np.concatenate(neighbour_chunks))

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the `beam_width` approximate nearest centroids per query by best-first search.

        Return the centroid indices and their distances.
        """
        beam_width = min(beam_width, len(self.centroids))
        cells_per_query = (
            len(self.centroids) // 8
            + 4 * beam_width
            + self.centroids[self.neighbours[0]].size
        )
        chunks = np.array_split(
            queries, 1 + len(queries) * cells_per_query // _MAX_CELLS_PER_CHUNK
        )
        nodes, sq_dists = zip(*(self._walk(chunk, beam_width) for chunk in chunks))
        return np.concatenate(nodes), np.sqrt(np.concatenate(sq_dists))

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        n_nodes = len(self.centroids)
        shape = (len(queries), beam_width)
        beam = np.zeros(shape, int)
        sq_dists = np.full(shape, np.inf)
        is_open = np.zeros(shape, bool)
        is_visited = np.zeros((len(queries), n_nodes), bool)

        def update_beam(rows: np.ndarray, nodes: np.ndarray) -> None:
            is_new = ~is_visited[rows[:, None], nodes]
            is_visited[rows[:, None], nodes] = True
            diffs = self.centroids[nodes[is_new]] - queries[rows[np.nonzero(is_new)[0]]]
            new_sq_dists = np.full(nodes.shape, np.inf)
            new_sq_dists[is_new] = np.einsum("ij,ij->i", diffs, diffs)
            top_k = np.argsort(
                np.hstack([sq_dists[rows], new_sq_dists]), kind="stable"
            )[:, :beam_width]
            for state, candidates in (
                (beam, nodes),
                (sq_dists, new_sq_dists),
                (is_open, is_new),
            ):
                state[rows] = np.take_along_axis(
                    np.hstack([state[rows], candidates]), top_k, axis=1
                )

        # Centroids are in bisection order, so evenly spaced entry points cover all regions.
        entry_points = np.arange(0, n_nodes, math.isqrt(n_nodes))
        for chunk in np.array_split(entry_points, 1 + len(entry_points) // 32):
            update_beam(np.arange(len(queries)), np.tile(chunk, (len(queries), 1)))
        while len(rows := np.flatnonzero(is_open.any(axis=1))):
            nearest_open = is_open[rows].argmax(axis=1)
            is_open[rows, nearest_open] = False
            update_beam(rows, self.neighbours[beam[rows, nearest_open]])
        return beam, sq_dists
