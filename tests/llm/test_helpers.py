"""Test batch slicing, record shuffling and deterministic range partitioning."""

import numpy as np
from pyspark.sql import functions as F

from swipesift.llm import ranges
from swipesift.llm.batches import shuffle_records
from swipesift.operators import arrays
from tests.support import session_settings


def test_batch_slices_respect_limit_and_keep_oversized_items():
    slices = arrays.batch_slices(np.array([2, 2, 9, 0, 1, 3, 1]), 4)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_shuffle_keeps_buckets_together_at_every_stage(spark):
    def modulo_partitioner(modulus):
        return lambda batches: (
            (batch["id"].to_numpy() % modulus, batch) for batch in batches
        )

    def aggregate_bucket(batches):
        ids = np.concatenate([batch["id"] for batch in batches])
        yield {"least": [ids.min()], "n": [len(ids)]}

    partitioners = [modulo_partitioner(7), modulo_partitioner(3)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result = shuffle_records(
            spark.range(300),
            partitioners,
            "id long",
            aggregate_bucket,
            "least long, n long",
        ).collect()
    assert sorted(result) == [(0, 100), (1, 100), (2, 100)]


def test_ranges_are_sorted_balanced_and_independent_of_input_partitioning(spark):
    df = spark.range(20_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))

    def collect_ranges(n_partitions):
        partitioned = ranges.sort_into_ranges(
            df.repartition(n_partitions), ["key", "id"], F.lit(8), 16_000
        )
        return partitioned.withColumn("task", F.spark_partition_id()).collect()

    result = collect_ranges(2)
    assert result == collect_ranges(7)
    assert result == sorted(result, key=lambda row: (row.key or 0, row.id))
    assert all(row.task == row.range_no for row in result)
    assert np.bincount([row.range_no for row in result]).max() < 4_000


def test_range_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGES", 5)
    partitioned = ranges.sort_into_ranges(spark.range(5_000), ["id"], F.lit(100), 16)
    n_rows, last_range = partitioned.agg(F.count("*"), F.max("range_no")).first()
    assert n_rows == 5_000 and 2 <= last_range <= 7
