"""Tests for category history and drift edge cases not covered by the SQL parity tests."""

import pytest
from pyspark.sql import functions as F

from swipesift.analysis.drift import compute_monthly_drift
from swipesift.features.row_level import with_row_features
from swipesift.operators.sequences import Sequences, WindowFrame, sum_of
from tests.made_up import make_dataframe, transaction
from tests.support import LARGE_INPUT_CONF, session_settings


def test_tied_timestamps_span_partitions_and_count_only_toward_later_rows(spark):
    second = F.when(F.col("id").between(100, 699), 100).otherwise(F.col("id"))
    df = spark.range(800).select("id", second.alias("second"))
    settings = LARGE_INPUT_CONF | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with session_settings(spark, settings):
        sequences = Sequences.of(df, [], [F.col("second")]).scattering_ties("id")
        counts_df = sequences.with_measures(
            n=sum_of(F.lit(1), WindowFrame.EARLIER)
        ).rows()
        actual = counts_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(actual) == 800 and all(row.n == row.second for row in actual)
    assert len({row.task for row in actual if row.second == 100}) == 8


@pytest.mark.parametrize(("n_train", "expected"), [(40, 0.0), (0, None)])
def test_drift_is_zero_for_identical_data_and_null_for_empty_baseline(
    spark, n_train, expected
):
    rows = [transaction(n, amt=n % 7 or None, job=f"job {n % 9}") for n in range(40)]
    train_df, current_df = (
        with_row_features(make_dataframe(spark, subset))
        for subset in (rows[:n_train], rows)
    )
    actual = compute_monthly_drift(train_df, current_df).collect()
    assert [(row.period, row.n, row.psi) for row in actual] == [
        ("2021-02", 40, expected)
    ] * 18
