"""Check that partitions are balanced when several folds share a training pass."""

from pyspark.ml.feature import VectorAssembler

from swipesift.modelling import training_set
from swipesift.modelling.training_set import (
    Passes,
    TrainingSet,
    plan_partition_counts,
    task_shares,
)


def test_partition_counts_increase_only_to_avoid_task_skew():
    assert plan_partition_counts([1_100_000] * 5, 8) == [4, 3, 3, 3, 3]
    assert plan_partition_counts([350_000, 700_000, 1_050_000], 12) == [2, 4, 6]
    assert plan_partition_counts([0, 900, 49_000], 2) == [1, 1, 1]
    assert plan_partition_counts([30_000_000], 12) == [36]


def test_training_pass_balances_rows_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(
        training_set, "task_shares", lambda *args: task_shares(*args, 100)
    )
    df = spark.range(6_000).selectExpr("id AS row_id", "int(id % 2) AS is_fraud")
    vectors_df = VectorAssembler(inputCols=["row_id"], outputCol="features").transform(
        df
    )
    with Passes(
        TrainingSet.of_each([vectors_df] * 3), lambda _, blocks: blocks, 1
    ) as passes:
        partition_sizes = (
            passes._states.map(lambda entry: len(entry[1].labels))
            .glom()
            .map(sum)
            .collect()
        )
        totals = passes.totals(lambda _, block: [(0, len(block.labels))], 8)
    assert len(partition_sizes) == 4 and max(partition_sizes) < 5_000
    assert totals == {(fold, 0): 6_000 for fold in range(3)}
