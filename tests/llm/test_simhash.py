"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations_with_replacement

import numpy as np
import pytest

from swipesift.llm.popcount_grid import GridJoin, compute_segment_popcounts, plan_grids
from swipesift.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_clustered_fingerprints():
    """Generate chains and clusters of fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(1500):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice([fingerprints[5], rng.choice(fingerprints)])
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64)


@pytest.mark.parametrize("segment_bits", [2, 8, 32])
def test_manhattan_distance_is_lower_bound_on_hamming_distance(segment_bits):
    fingerprints = make_clustered_fingerprints()[:400]
    popcounts = compute_segment_popcounts(fingerprints, segment_bits)
    hamming_distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints).view(np.uint64)
    )
    assert (
        np.abs(popcounts[:, None] - popcounts).sum(axis=2) <= hamming_distances
    ).all()


@pytest.mark.parametrize("n_points", [0, 10**5, 10**8, 10**11])
def test_some_grid_covers_at_most_one_bit_flip_at_any_scale(n_points):
    grids = [set(axes.tolist()) for axes in plan_grids(n_points, 3, 2)]
    for changed_axes in combinations_with_replacement(range(32), 3):
        assert any(sum(axis in grid for axis in changed_axes) <= 1 for grid in grids)


@pytest.mark.parametrize(
    "join",
    [GridJoin(), GridJoin(tile_points=8), GridJoin(5, 4), GridJoin(1, 8), GridJoin(0)],
)
def test_connected_components_match_brute_force(spark, join):
    fingerprints = make_clustered_fingerprints().tolist()
    edges = join.spanning_links(
        table(spark, zip(fingerprints), "fingerprint long")
    ).collect()
    component_ids = dict(zip(fingerprints, range(len(fingerprints))))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    assert list(component_ids.values()) == brute_force.find_component_roots(
        fingerprints, join.max_distance
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark, as_if_large):
    originals = [generate_text(seed, 900) for seed in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\tWORDS",
        generate_text(9, 70_000),
        *originals,
        *[originals[0]] * 30,
    ]
    texts += [
        f"{originals[seed % 8]} {generate_text(-seed, seed % 9)}" for seed in range(40)
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    fingerprints = list(map(brute_force.simhash, texts))
    component_ids = brute_force.find_component_roots(fingerprints)

    actual = find_near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [(row.fingerprint % 2**64, row.component_id) for row in actual] == list(
        zip(fingerprints, component_ids)
    )
    assert len(set(component_ids)) < len(set(fingerprints))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(component_ids)
    )


def test_duplicate_rows_and_null_ids(spark):
    docs = table(
        spark, [(4, "a b"), (4, "a b"), (None, "a b"), (None, "c d"), (4, "e f")]
    )
    groups = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    assert sorted(groups, key=str) == [(4, 4), (4, 4), (4, 4), (None, 4), (None, None)]
    deduplicated_rows = drop_near_duplicates(docs).orderBy("text").collect()
    assert list(map(tuple, deduplicated_rows)) == [
        (4, "a b"),
        (None, "c d"),
        (4, "e f"),
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
