"""Tests that skew-safe operators match reference implementations and balance their partitions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from swipesift.operators.components import connected_components
from swipesift.operators.frames import create_local_table
from swipesift.operators.lookup import lookup_join
from swipesift.operators.quantiles import with_quantiles
from swipesift.operators.sequences import (
    Sequences,
    WindowFrame,
    max_of,
    min_of,
    position,
    sum_of,
)
from swipesift.operators.series import Series
from tests.support import assert_same_table, session_settings

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).when(row_id % 6 != 1, row_id % 500)
    value = F.when(row_id % 7 != 0, F.pmod(F.hash(row_id), 100))
    return spark.range(N_ROWS).select("id", key.alias("key"), value.alias("value"))


def test_sliced_windows_match_native_windows(skewed, as_if_large):
    order_by = [F.col("id") % 11, F.col("id")]
    value = F.col("value")
    sliced = Sequences.of(skewed, ["key"], order_by, ["value"]).with_previous(
        "previous"
    )
    sliced = sliced.with_measures(
        place=position(),
        earlier=sum_of(value, WindowFrame.BEFORE),
        least_later=min_of(value, WindowFrame.AFTER),
        greatest=max_of(value, WindowFrame.WHOLE),
    )
    window = Window.partitionBy("key").orderBy(order_by)
    preceding = (Window.unboundedPreceding, -1)
    following = (1, Window.unboundedFollowing)
    native = {
        "previous": F.lag(F.struct(value)).over(window),
        "place": F.row_number().over(window).cast("long"),
        "earlier": F.coalesce(
            F.sum(value).over(window.rowsBetween(*preceding)), F.lit(0)
        ),
        "least_later": F.min(value).over(window.rowsBetween(*following)),
        "greatest": F.max(value).over(Window.partitionBy("key")),
    }
    expected = skewed.withColumns(
        {n: F.when(F.isnotnull("key"), c) for n, c in native.items()}
    )
    assert_same_table(sliced.rows().toArrow(), expected.toArrow())


@pytest.mark.parametrize("keys", [["key"], []])
def test_slice_sizes_are_bounded(skewed, as_if_large, keys):
    sequences = Sequences.of(skewed, keys, [F.col("id")])
    sizes_df = sequences.sliced.groupBy(sequences.slice_keys).count()
    assert sizes_df.agg(F.max("count")).first()[0] < N_ROWS / 12


def test_global_row_numbers_are_contiguous(skewed, as_if_large):
    numbered_df = (
        Sequences.of(skewed, [], [-F.col("id")]).with_measures(place=position()).rows()
    )
    assert {row.id + row.place for row in numbered_df.collect()} == {N_ROWS}


def test_large_lookup_join_distributes_hot_keys_across_partitions(
    spark, skewed, as_if_large
):
    lookup_df = spark.range(-1, 400).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = lookup_join(skewed, lookup_df, ["key"], spread_by="id")
        assert_same_table(
            joined_df.toArrow(), skewed.join(lookup_df, "key", "left").toArrow()
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
        assert max(Counter(row.task for row in rows).values()) < N_ROWS / 4


def test_quantiles_are_exact_for_ties_long_tails_and_tiny_ranges(spark, as_if_large):
    rng = np.random.default_rng(0)
    columns = {
        "smooth": rng.normal(size=3000),
        "tied": np.where(rng.random(3000) < 0.6, 7.0, rng.integers(-3, 20, 3000)),
        "long_tailed": np.exp(rng.normal(scale=12, size=3000)),
        "crowded": 1 + rng.integers(0, 50, 3000) * np.finfo(float).eps,
        "constant": np.full(3000, -0.1),
    }
    ddl = ", ".join(f"{name} double" for name in columns)
    series = Series.of(
        create_local_table(spark, zip(*columns.values()), ddl), list(columns)
    )
    probabilities = {f"at_{q}": q for q in (0, 0.001, 0.25, 0.5, 0.9, 1)}
    actual = with_quantiles(series, series.measure(), probabilities)
    for index, values in enumerate(columns.values()):
        expected = np.quantile(values, list(probabilities.values()))
        assert [actual[index][name] for name in probabilities] == pytest.approx(
            expected, rel=1e-12
        )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (400, node) for node in range(400, 600)
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)]
    expected = {node: frozenset([node]) for node in range(900)}
    for a, b in edges:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])

    components_df = connected_components(
        spark.range(900).toDF("node"),
        create_local_table(spark, edges + edges[:9], "a bigint, b bigint"),
    )
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in members} == set(expected.values())
