"""Test nearest-neighbour recall and exact distances against brute-force search."""

import math

import numpy as np
import pytest

from swipesift.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from swipesift.llm.neighbours import (
    IndexSettings,
    PostingIndex,
    ProbeSettings,
    find_nearest_neighbours,
)
from tests.llm import brute_force
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(n_rows, spread):
    rng = np.random.default_rng(0)
    centres = spread * rng.standard_normal((30, 16))
    return centres[rng.integers(0, 30, n_rows)] + rng.standard_normal((n_rows, 16))


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    points = make_clustered_vectors(6_000, 2)
    centroids = fit_balanced_centroids(points, 150)
    assignments = squared_distances(points, centroids).argmin(axis=1)
    assert np.bincount(assignments).max() < 3 * 40
    result, _ = CentroidGraph.of(centroids, 12).search(points, 12)
    assert (result[:, 0] == assignments).mean() > 0.97


@pytest.mark.parametrize("spread", [0, 4])
def test_recall_generalizes_beyond_calibration_sample(spark, spread):
    points = make_clustered_vectors(4_000, spread)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = with_conflicting_columns(table(spark, vectors.items(), VECTORS_SCHEMA))
    queries = df.where("vec_id % 10 = 0")
    settings = IndexSettings(32, 100, max_sample_rows=1_500, max_calibration_queries=80)
    index = PostingIndex.build(df, settings)
    probe_settings = index.calibrate(queries, 10)
    result = (
        index.search(queries, 10, probe_settings).orderBy("query_id", "rank").collect()
    )

    assert index.posted.count() == 4_000 < index.list_sizes.sum()
    assert probe_settings.n_lists < len(index.list_sizes) / 3
    assert [row.rank for row in result] == [*range(1, 11)] * 400
    expected = {
        (q, v) for q in range(0, 4_000, 10) for _, v in brute_force.nearest(vectors, q)
    }
    assert len(expected & {(row.query_id, row.vec_id) for row in result}) >= 0.9 * len(
        expected
    )
    for row in result:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-13
        )
    assert [(row.vec_id, row.score) for row in result[:10]] == [
        (3 * n, 0) for n in range(1, 11)
    ]


def expected_neighbour_rows(vectors, query_ids):
    return [
        (query_id, rank, vec_id)
        for query_id in query_ids
        for rank, (_, vec_id) in enumerate(
            brute_force.nearest(vectors, query_id), start=1
        )
    ]


def test_easy_queries_do_not_reduce_recall_for_hard_queries(spark):
    points = np.random.default_rng(1).standard_normal((6_000, 64))
    points[(np.arange(6_000) % 25 == 0) & (np.arange(6_000) % 500 > 0)] = 5
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, vectors.items(), VECTORS_SCHEMA)
    result = find_nearest_neighbours(df, df.where("vec_id % 25 = 0")).where(
        "query_id % 250 = 0"
    )
    assert sorted(row[:3] for row in result.collect()) == expected_neighbour_rows(
        vectors, range(0, 6_000, 250)
    )


def test_completion_recovers_neighbours_missed_by_single_list_probe(spark):
    points = make_clustered_vectors(2_000, 4)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = PostingIndex.build(df, IndexSettings(8))
    queries = df.where("vec_id % 20 = 0")
    approximate = index.search(queries, 10, ProbeSettings(1, 1.0))
    completed = index.completed(approximate, queries, 10, group_rows=40).collect()
    expected = expected_neighbour_rows(vectors, range(0, 2_000, 20))
    assert (
        sorted(row[:3] for row in completed)
        == expected
        != sorted(r[:3] for r in approximate.collect())
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (1, [1, 0]),
        (3, [1, -2]),
        (2, [1, 2]),
        (2, [1, 2]),
        (4, [1, 0]),
        (None, [1, 0]),
    ]
    vectors = table(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], VECTORS_SCHEMA
    )
    result = find_nearest_neighbours(
        vectors, vectors.where("vec_id = 1 OR vec_id >= 10")
    ).orderBy("rank")
    assert list(map(tuple, result.collect())) == [
        (1, 1, 4, 0),
        (1, 2, 2, 2),
        (1, 3, 3, 2),
    ]


def test_returns_no_neighbours_for_empty_inputs_or_single_vector(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for vectors, queries in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert find_nearest_neighbours(vectors, queries).collect() == []


def test_extends_saved_index_without_rebuilding(spark, tmp_path):
    vectors = dict(enumerate(make_clustered_vectors(1_500, 2).tolist()))
    df = table(spark, vectors.items(), VECTORS_SCHEMA)
    stale_df = table(spark, [(1_400, [50.0] * 16)], VECTORS_SCHEMA)
    original = PostingIndex.build(
        df.where("vec_id < 1000").union(stale_df), IndexSettings(32)
    )
    original.save(str(tmp_path))
    loaded = PostingIndex.load(spark, str(tmp_path))
    assert (
        loaded.settings == original.settings
        and (loaded.list_sizes == original.list_sizes).all()
    )

    index = loaded.extended(df.where("vec_id >= 900"))
    assert (index.graph.centroids == original.graph.centroids).all()
    assert sorted(map(tuple, index.posted.drop("lists").collect())) == [
        *vectors.items()
    ]
    result = index.search(df.where("vec_id % 20 = 0"), 10).collect()
    expected = {
        (q, v) for q in range(0, 1_500, 20) for _, v in brute_force.nearest(vectors, q)
    }
    assert len(expected & {(row.query_id, row.vec_id) for row in result}) >= 0.9 * len(
        expected
    )
