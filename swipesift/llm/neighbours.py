"""Approximate nearest neighbour search by Euclidean distance, using balanced posting lists.

Centroids are fitted on a bounded sample and broadcast as a graph. Each vector is assigned to its
nearest list, and vectors near a boundary are replicated to adjacent lists. Oversized lists are
split into blocks. A query probes the lists whose centroids are within a ratio of the nearest
centroid's distance; the probe count and ratio are calibrated by measuring recall against brute
force. Because that recall is an average, an outlier query can still miss nearly all its neighbours.
An exact refinement pass therefore scans the lists that cannot be pruned by the distances found.

The design follows Chen et al., "SPANN: Highly-efficient billion-scale approximate nearest
neighbor search" (2021).
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipesift.llm.batches import Batches, Columns, slice_by_rows, map_batches
from swipesift.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from swipesift.llm.tables import read_metadata
from swipesift.operators import arrays
from swipesift.operators.frames import create_local_table
from swipesift.sources import files
from swipesift.sources.workspace import materialize

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PRUNING_RATIOS = (1.05, 1.1, 1.15, 1.2, 1.3, 1.5, 2.0, 4.0, math.inf)
_MIN_PROBES = 8
_MAX_CELLS_PER_CHUNK = 1 << 22
_MAX_PAIRS_PER_CHUNK = 1 << 20

# Target vector count per group of adjacent lists. Refinement routes a query once per group.
_GROUP_ROWS = 8192

# Upper bound on a matrix product's rounding error, relative to the vectors' squared norms.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. Only the vector sample and the query sample are collected to the driver.

    There is one list per `list_rows` vectors, capped at one per eight sampled vectors. A vector is
    assigned to up to `max_replicas` lists within `replica_ratio` of its nearest centroid distance.
    """

    list_rows: int = 128
    block_rows: int = 1024
    max_replicas: int = 4
    replica_ratio: float = 1.15
    graph_degree: int = 24
    max_sample_rows: int = 65_536
    max_calibration_queries: int = 256
    target_recall: float = 0.96


class ProbeSettings(NamedTuple):
    """Maximum lists probed per query, distance ratio used for pruning, and measured recall."""

    n_lists: int
    ratio: float
    recall: float = math.nan


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "_Vectors":
        values = pc.list_flatten(batch["embedding"]).to_numpy().astype(np.float64)
        return cls(batch["vec_id"].to_numpy(), values.reshape(len(batch), -1))


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the searchable (vec_id, embedding) rows; other columns are ignored.

    Drops null ids, and vectors that are null, zero, or contain a null, a non-finite value or one
    too large to square. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    is_float32 = dict(df.select("embedding").dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < 1e150) & F.exists(
        vector, lambda x: x != 0
    )
    valid_df = df.where(is_valid & F.col("vec_id").isNotNull())
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return valid_df.groupBy(vec_id).agg(F.min(vector).alias("embedding"))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the `k` nearest neighbours of each query.

    `score` is the exact distance in double precision, and ties go to the smaller vec_id. A query
    never matches its own id, and returns all candidates if there are at most `k`. Only vectors that
    pass `filter_valid_vectors` and have the most common dimension are used; if there are none, the
    result is empty.
    """
    index = PostingIndex.build(vectors, settings)
    if index is None:
        return create_local_table(vectors.sparkSession, [], _RESULT_SCHEMA)
    return index.completed(index.search(queries, k), queries, k)


@dataclass(frozen=True)
class PostingIndex:
    """Inverted index: the centroid graph, vectors with their assigned `lists`, and list sizes."""

    settings: IndexSettings
    graph: CentroidGraph
    posted: DataFrame
    list_sizes: np.ndarray

    @classmethod
    def build(
        cls, df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "PostingIndex | None":
        """Build an index of the valid vectors, or return None if there are none."""
        vectors = materialize(filter_valid_vectors(df), "vectors")
        dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        modal_dim = dim_counts.orderBy(F.desc("count"), "length").first()
        if modal_dim is None:
            return None
        vectors = vectors.where(F.size("embedding") == modal_dim["length"])
        sample_modulus = math.ceil(modal_dim["count"] / settings.max_sample_rows)
        sampled_df = vectors.where(
            F.pmod(F.xxhash64("vec_id"), F.lit(sample_modulus)) == 0
        )
        sample = _Vectors.of(
            sampled_df.orderBy("vec_id").limit(settings.max_sample_rows).toArrow()
        )
        n_lists = max(
            1, min(modal_dim["count"] // settings.list_rows, len(sample.ids) // 8)
        )
        graph = CentroidGraph.of(
            fit_balanced_centroids(sample.matrix, n_lists), settings.graph_degree
        )
        postings = _build_postings(vectors, graph, settings)
        return cls(settings, graph, postings, _list_sizes(postings, graph))

    def extended(self, df: DataFrame) -> "PostingIndex":
        """Return a new index with valid vectors of the same dimension upserted by id.

        The centroids are unchanged, so only the new vectors are routed through the graph.
        """
        new_postings = _build_postings(self._fitting(df), self.graph, self.settings)
        unchanged_postings = self.posted.join(
            new_postings.select("vec_id"), "vec_id", "left_anti"
        )
        postings = materialize(unchanged_postings.unionByName(new_postings), "postings")
        return replace(
            self, posted=postings, list_sizes=_list_sizes(postings, self.graph)
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so it can be reused across searches."""
        spark = self.posted.sparkSession
        graph = self.graph
        self.posted.write.parquet(f"{path}/postings")
        lists = {
            "list": np.arange(len(self.list_sizes)),
            "size": self.list_sizes,
            "centroid": list(graph.centroids),
            "neighbours": list(graph.neighbours),
        }
        spark.createDataFrame(pa.table(lists)).write.parquet(f"{path}/lists")
        files.write_json(spark, f"{path}/index.json", asdict(self.settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PostingIndex":
        """Load an index written by `save`, without collecting its vectors."""
        settings = IndexSettings(**read_metadata(spark, f"{path}/index.json"))
        lists = spark.read.parquet(f"{path}/lists").toArrow().sort_by("list")
        matrices = (
            np.stack(lists[name].to_numpy()) for name in ("centroid", "neighbours")
        )
        postings = spark.read.parquet(f"{path}/postings")
        return cls(
            settings, CentroidGraph(*matrices), postings, lists["size"].to_numpy()
        )

    def search(
        self, queries: DataFrame, k: int, probe_settings: ProbeSettings | None = None
    ) -> DataFrame:
        """Route each query to the blocks of its probed lists and merge the per-block top `k`."""
        spark = queries.sparkSession
        sizes = self.list_sizes
        probe_settings = probe_settings or self.calibrate(queries, k)
        queries = self._fitting(queries)
        broadcast_graph = spark.sparkContext.broadcast(self.graph)

        def route_queries(batches: Batches) -> Iterator[Columns]:
            chunk_rows = max(1, _MAX_CELLS_PER_CHUNK // (4 * probe_settings.n_lists))
            for chunk in slice_by_rows(batches, chunk_rows):
                lists, distances = broadcast_graph.value.search(
                    _Vectors.of(chunk).matrix, probe_settings.n_lists
                )
                yield _with_list_assignments(
                    chunk,
                    lists,
                    _prune_lists(distances, sizes[lists], probe_settings.ratio, k),
                )

        routed = map_batches(queries, route_queries, _postings_schema(queries))
        unbounded = routed.withColumn("reach", F.lit(math.inf))
        return _rank_matches(
            _search_lists(self.posted, unbounded, sizes, self.settings.block_rows, k), k
        )

    def completed(
        self,
        matches: DataFrame,
        queries: DataFrame,
        k: int,
        group_rows: int = _GROUP_ROWS,
    ) -> DataFrame:
        """Refine a `search` result to the exact top `k` by merging in any closer vectors it missed.

        A query's search radius (`reach`) is the distance to its `k`-th match. A list is pruned if
        its centroid is further away than that plus the list's radius. Pruning is ineffective on
        unclustered data.
        """
        spark = queries.sparkSession
        matches = materialize(matches, "found")
        primary_postings = self.posted.select(
            "vec_id", "embedding", F.col("lists")[0].alias("home")
        )
        list_ids, sizes, radii = self._extents(primary_postings)
        starts, lengths = arrays.find_runs(
            arrays.mark_run_starts(arrays.lengths_to_offsets(sizes)[:-1] // group_rows)
        )
        broadcast_bounds = spark.sparkContext.broadcast(
            (self.graph.centroids[list_ids], radii)
        )

        def route_queries(batches: Batches) -> Iterator[Columns]:
            centroids, radii = broadcast_bounds.value
            for chunk in slice_by_rows(
                batches, max(1, _MAX_PAIRS_PER_CHUNK // len(radii))
            ):
                sq_distances, error_bound = _approx_squared_distances(
                    _Vectors.of(chunk).matrix, centroids
                )
                max_distance = (chunk["reach"].to_numpy()[:, None] + radii) * (
                    1 + _ROUNDING_TOLERANCE
                )
                is_in_range = (
                    np.sqrt(np.maximum(sq_distances - error_bound, 0)) <= max_distance
                )
                is_probed = np.logical_or.reduceat(is_in_range, starts, axis=1)
                groups = np.indices(is_probed.shape)[1]
                yield {
                    **_with_list_assignments(chunk, groups, is_probed),
                    "reach": chunk["reach"],
                }

        kth_distances = (
            matches.where(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "reach")
        )
        bounded_queries = (
            self._fitting(queries)
            .join(kth_distances, "vec_id", "left")
            .fillna(math.inf, ["reach"])
        )
        routed = map_batches(
            bounded_queries,
            route_queries,
            f"{_postings_schema(bounded_queries)}, reach double",
        )
        list_to_group = zip(
            list_ids.tolist(), np.arange(len(starts)).repeat(lengths)[:, None].tolist()
        )
        groups = F.broadcast(
            create_local_table(spark, list_to_group, "home int, lists array<int>")
        )
        grouped = primary_postings.join(groups, "home")
        group_sizes = np.add.reduceat(sizes, starts)
        radius_matches = _search_lists(
            grouped.drop("home"), routed, group_sizes, 2 * group_rows, k
        )
        return _rank_matches(matches.drop("rank").unionByName(radius_matches), k)

    def calibrate(self, queries: DataFrame, k: int) -> ProbeSettings:
        """Find the smallest probe settings that meet the target recall on a sample of queries."""
        hash_ordered = self._fitting(queries).orderBy(F.xxhash64("vec_id"))
        sample_table = (
            hash_ordered.limit(self.settings.max_calibration_queries)
            .toArrow()
            .sort_by("vec_id")
        )
        if not len(sample_table):
            return ProbeSettings(_MIN_PROBES, math.inf)
        sample = _Vectors.of(sample_table)
        n_centroids = len(self.graph.centroids)
        ground_truth = self.posted.drop("embedding").join(
            F.broadcast(self._exact(sample, k)), "vec_id"
        )
        ground_truth = ground_truth.toArrow()
        pair_idx = pc.list_parent_indices(ground_truth["lists"]).to_numpy()
        true_list_ids = pc.list_flatten(ground_truth["lists"]).to_numpy()
        query_idx = np.searchsorted(sample.ids, ground_truth["query_id"].to_numpy())[
            pair_idx
        ]

        n_lists = _MIN_PROBES
        while True:
            lists, distances = self.graph.search(sample.matrix, n_lists)
            for ratio in _PRUNING_RATIOS:
                is_probed = np.zeros((len(lists), n_centroids), bool)
                is_selected = _prune_lists(distances, self.list_sizes[lists], ratio, k)
                np.put_along_axis(is_probed, lists, is_selected, axis=1)
                n_hits = len(np.unique(pair_idx[is_probed[query_idx, true_list_ids]]))
                if n_hits >= min(self.settings.target_recall, 1) * len(ground_truth):
                    probe_settings = ProbeSettings(
                        lists.shape[1], ratio, n_hits / max(len(ground_truth), 1)
                    )
                    log.info("Searching %d lists with %s", n_centroids, probe_settings)
                    return probe_settings
            n_lists += n_lists // 2

    def _fitting(self, vectors: DataFrame) -> DataFrame:
        return filter_valid_vectors(vectors).where(
            F.size("embedding") == self.graph.centroids.shape[1]
        )

    def _extents(self, primary_postings: DataFrame) -> list[np.ndarray]:
        """Return the ids, sizes and radii of non-empty lists, counting primary assignments only."""
        broadcast_centroids = primary_postings.sparkSession.sparkContext.broadcast(
            self.graph.centroids
        )

        def compute_distances(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                residuals = (
                    _Vectors.of(batch).matrix
                    - broadcast_centroids.value[batch["home"].to_numpy()]
                )
                yield {"home": batch["home"], "gap": np.linalg.norm(residuals, axis=1)}

        by_list = map_batches(
            primary_postings, compute_distances, "home int, gap double"
        ).groupBy("home")
        list_stats = by_list.agg(F.count("*"), F.max("gap")).toArrow().sort_by("home")
        return [column.to_numpy() for column in list_stats.columns]

    def _exact(self, sample: _Vectors, k: int) -> DataFrame:
        """Find the exact top `k` for the sampled queries by brute force, one batch at a time."""
        broadcast_sample = self.posted.sparkSession.sparkContext.broadcast(sample)

        def scan(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield from _find_top_k(broadcast_sample.value, _Vectors.of(batch), k)

        return _rank_matches(
            map_batches(self.posted.drop("lists"), scan, _MATCH_SCHEMA), k
        )


def _build_postings(
    vectors: DataFrame, graph: CentroidGraph, settings: IndexSettings
) -> DataFrame:
    """Assign each vector to its nearest list and replicate it to lists within `replica_ratio`."""
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(graph)

    def assign_lists(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            nearest = broadcast_graph.value.search(
                _Vectors.of(batch).matrix, 3 * settings.max_replicas
            )
            lists, distances = (
                values[:, : settings.max_replicas] for values in nearest
            )
            is_assigned = distances <= settings.replica_ratio * distances[:, :1]
            yield _with_list_assignments(batch, lists, is_assigned)

    return materialize(
        map_batches(vectors, assign_lists, _postings_schema(vectors)), "postings"
    )


def _list_sizes(postings: DataFrame, graph: CentroidGraph) -> np.ndarray:
    counts = (
        postings.select(F.explode("lists").alias("list"))
        .groupBy("list")
        .count()
        .toArrow()
    )
    sizes = np.zeros(len(graph.centroids), np.int64)
    sizes[counts["list"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _postings_schema(vectors: DataFrame) -> str:
    return (
        f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, lists array<int>"
    )


def _with_list_assignments(
    batch: pa.RecordBatch, lists: np.ndarray, is_selected: np.ndarray
) -> Columns:
    offsets = arrays.lengths_to_offsets(is_selected.sum(axis=1)).astype(np.int32)
    assignments = pa.ListArray.from_arrays(offsets, lists[is_selected].astype(np.int32))
    return {
        "vec_id": batch["vec_id"],
        "embedding": batch["embedding"],
        "lists": assignments,
    }


def _prune_lists(
    distances: np.ndarray, sizes: np.ndarray, ratio: float, k: int
) -> np.ndarray:
    """Select lists within the distance ratio, adding more until one can supply `k` neighbours."""
    is_selected = distances / ratio <= distances[:, :1]
    is_selected[:, 1:] |= np.maximum.accumulate(sizes, axis=1)[:, :-1] <= k
    return is_selected


def _search_lists(
    postings: DataFrame,
    routed_queries: DataFrame,
    sizes: np.ndarray,
    block_rows: int,
    k: int,
) -> DataFrame:
    """Find each query's `k` nearest vectors within `reach` in every block of its `lists`."""
    n_blocks = enumerate(np.maximum(1, -(-sizes // block_rows)).tolist())
    block_counts = F.broadcast(
        create_local_table(postings.sparkSession, n_blocks, "list int, n_blocks long")
    )

    def explode_lists(df: DataFrame, is_query: bool) -> DataFrame:
        exploded = (
            df.withColumn("list", F.explode("lists"))
            .drop("lists")
            .join(block_counts, "list")
        )
        return exploded.withColumn("is_query", F.lit(is_query))

    hashed_block = F.pmod(F.xxhash64("vec_id", "list"), F.col("n_blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    salted_postings = explode_lists(postings, False).withColumn("block", hashed_block)
    probes = explode_lists(routed_queries, True).withColumn("block", all_blocks)
    combined = salted_postings.unionByName(probes, allowMissingColumns=True)
    partitioned = combined.drop("n_blocks").repartition("list", "block")
    sorted_df = partitioned.sortWithinPartitions("list", "block", "is_query")
    return map_batches(
        sorted_df, lambda batches: _scan_blocks(batches, k), _MATCH_SCHEMA
    )


def _scan_blocks(batches: Batches, k: int) -> Iterator[Columns]:
    """Buffer each block's postings, which sort first, then stream its queries against them."""
    current_block, postings = None, []
    for batch in batches:
        keys = [np.asarray(batch[name]) for name in ("list", "block", "is_query")]
        for start, length in zip(*arrays.find_runs(arrays.mark_run_starts(*keys))):
            *block, is_query = (key[start] for key in keys)
            if block != current_block:
                current_block, postings = block, []
            rows = batch.slice(start, length)
            if not is_query:
                postings.append(rows)
            elif postings:
                candidates = _Vectors.of(pa.concat_batches(postings))
                yield from _find_top_k(
                    _Vectors.of(rows), candidates, k, rows["reach"].to_numpy()
                )


def _approx_squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances from a matrix product, and their rounding error bounds."""
    error_bound = _ROUNDING_TOLERANCE * (left**2).sum(axis=1)[
        :, None
    ] + _ROUNDING_TOLERANCE * (right**2).sum(axis=1)
    return squared_distances(left, right), error_bound


def _find_top_k(
    queries: _Vectors,
    candidates: _Vectors,
    k: int,
    search_radii: np.ndarray | None = None,
) -> Iterator[Columns]:
    """Shortlist candidates by matrix product, allowing for rounding error, then rerank exactly."""
    chunk_rows = max(1, _MAX_PAIRS_PER_CHUNK // len(candidates.ids))
    kth = min(k, len(candidates.ids)) - 1
    for start in range(0, len(queries.ids), chunk_rows):
        ids, matrix = (values[start : start + chunk_rows] for values in queries)
        is_self_match = ids[:, None] == candidates.ids
        sq_distances, error_bound = _approx_squared_distances(matrix, candidates.matrix)
        sq_distances[is_self_match] = np.inf
        threshold = np.partition(sq_distances + error_bound, kth, axis=1)[
            :, kth : kth + 1
        ]
        query_idx, candidate_idx = np.nonzero(
            ~is_self_match & (sq_distances - error_bound <= threshold)
        )
        n_chunks = 1 + len(query_idx) * matrix.shape[1] // _MAX_CELLS_PER_CHUNK
        pairs = zip(
            np.array_split(query_idx, n_chunks), np.array_split(candidate_idx, n_chunks)
        )
        diffs = (matrix[q_idx] - candidates.matrix[c_idx] for q_idx, c_idx in pairs)
        scores = np.sqrt(np.concatenate([(diff**2).sum(axis=1) for diff in diffs]))
        order = np.lexsort((candidates.ids[candidate_idx], scores, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx[order]) < k
        ]
        if search_radii is not None:
            top_k = top_k[scores[top_k] <= search_radii[start + query_idx[top_k]]]
        yield {
            "query_id": ids[query_idx[top_k]],
            "vec_id": candidates.ids[candidate_idx[top_k]],
            "score": scores[top_k],
        }


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches per query.

    `dense_rank` gives replicas the same rank, and each task shuffles only its local top `k`.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k).distinct()
