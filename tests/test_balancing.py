"""Tests for majority-class undersampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from swipesift.modelling import queries
from swipesift.modelling.balancing import ClassCounts, Undersample, draw, kept_by_chance
from swipesift.sources.tables import read_train
from tests.made_up import write_data_folder


def _make_labelled_df(spark, n_frauds, n_legit):
    """Build a DataFrame with the given class counts plus seven unlabelled rows."""
    row_id = F.col("row_id")
    label = F.when(row_id < n_frauds, 1).when(row_id < n_frauds + n_legit, 0)
    return (
        spark.range(n_frauds + n_legit + 7).toDF("row_id").withColumn("is_fraud", label)
    )


def _collect_row_ids(df):
    return {row.row_id for row in df.collect()}


@pytest.mark.parametrize(
    ("n_frauds", "n_legit"), [(0, 50), (5, 0), (5, 50), (5, 51), (700, 90_000)]
)
def test_undersample_keeps_all_frauds_and_lowest_ranked_legit_rows(
    spark, n_frauds, n_legit
):
    df = _make_labelled_df(spark, n_frauds, n_legit)
    sample = Undersample.of(df)
    expected_legit_df = df.where("is_fraud = 0").orderBy(draw(42)).limit(10 * n_frauds)
    assert _collect_row_ids(df.where(sample.kept)) == set(
        range(n_frauds)
    ) | _collect_row_ids(expected_legit_df)
    assert sample.after == (n_frauds, min(10 * n_frauds, n_legit))
    assert df.where(sample.kept.isNull()).isEmpty()


def test_undersample_depends_on_seed_but_not_on_order_or_partitioning(spark):
    df = _make_labelled_df(spark, 20, 2000)
    shuffled_df = df.orderBy(F.desc("row_id")).repartition(5)
    baseline_ids = _collect_row_ids(df.where(Undersample.of(df).kept))
    assert (
        _collect_row_ids(shuffled_df.where(Undersample.of(shuffled_df).kept))
        == baseline_ids
    )
    assert _collect_row_ids(df.where(Undersample.of(df, seed=7).kept)) != baseline_ids


@pytest.mark.parametrize("keep", [lambda df: Undersample.of(df).kept, kept_by_chance])
def test_sampling_is_uniform_across_row_ids(spark, keep):
    df = _make_labelled_df(spark, 1000, 100_000)
    sampled_ids = [
        row_id - 1000
        for row_id in _collect_row_ids(df.where(keep(df)))
        if row_id >= 1000
    ]
    for buckets in (
        Counter(i % 10 for i in sampled_ids),
        Counter(i // 10_000 for i in sampled_ids),
    ):
        assert sorted(buckets) == list(range(10))
        assert all(abs(size - 1000) < 5 * math.sqrt(1000) for size in buckets.values())


@pytest.mark.parametrize(("n_frauds", "n_kept"), [(0, 0), (6, 56)])
def test_bernoulli_sampling_at_rates_zero_and_one(spark, n_frauds, n_kept):
    df = _make_labelled_df(spark, n_frauds, 50)
    assert df.where(kept_by_chance(df)).count() == n_kept


def test_undersampling_reports_class_counts_before_and_after(spark, sample_dir, output):
    n_frauds, n_legit = ClassCounts.of(read_train(spark, sample_dir))
    sampled_df = queries.undersample_majority(spark, sample_dir, output.root)
    assert ClassCounts.of(sampled_df) == (n_frauds, 10 * n_frauds)
    assert sorted(output.latest().read("class_counts").collect()) == [
        ("after", n_frauds, 10 * n_frauds, 10.0),
        ("before", n_frauds, n_legit, n_legit / n_frauds),
    ]
