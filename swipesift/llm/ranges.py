"""Deterministic range partitioning and sorting.

Spark's built-in range partitioning samples randomly, so its boundaries vary between runs. This
module samples by a hash of the sort key, so the same rows produce the same ranges on any cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.sources.workspace import materialize

RANGE = "range_no"
SAMPLES_PER_RANGE = 16

# Caps the sample size and the number of boundaries. Beyond this, ranges grow in size, not number.
MAX_RANGES = 50_000


def sort_into_ranges(
    df: DataFrame, sort_cols: Sequence[str], row_bytes: Column, range_bytes: int
) -> DataFrame:
    """Sort rows into partitions of about `range_bytes`, numbered in order by `range_no`."""
    sort_key = F.struct(*sort_cols)
    bytes_per_sample = max(1, range_bytes // SAMPLES_PER_RANGE)
    sampled_rows = df.where(
        F.pmod(F.xxhash64(sort_key), F.lit(bytes_per_sample)) < row_bytes
    )
    sampled_keys = materialize(
        sampled_rows.select(sort_key.alias("key")), "range-sample"
    )
    n_keys = sampled_keys.agg(F.approx_count_distinct(F.xxhash64("key"))).first()[0]
    downsample_factor = max(1, math.ceil(n_keys / (MAX_RANGES * SAMPLES_PER_RANGE)))
    downsampled_keys = sampled_keys.where(
        F.pmod(F.hash("key"), F.lit(downsample_factor)) == 0
    )
    sorted_keys = F.sort_array(F.collect_set("key"))
    boundaries_df = downsampled_keys.agg(
        F.filter(
            sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0
        ).alias("cuts")
    )
    table = boundaries_df.toArrow()
    n_boundaries = len(table["cuts"][0])
    boundaries = df.sparkSession.createDataFrame(table, boundaries_df.schema).scalar()

    # Unroll the binary search into one projection per step to stay within whole-stage codegen.
    df = df.withColumn(RANGE, F.lit(0))
    for power in reversed(range(n_boundaries.bit_length())):
        candidate_range = F.col(RANGE) + 2**power
        exceeds_boundary = F.get(boundaries, candidate_range - 1) < sort_key
        df = df.withColumn(
            RANGE, F.when(exceeds_boundary, candidate_range).otherwise(F.col(RANGE))
        )
    return df.repartitionById(n_boundaries + 1, RANGE).sortWithinPartitions(*sort_cols)
