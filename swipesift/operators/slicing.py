"""Slice sizing for skewed keys, and the fixed-size sample used to detect them.

The sample only affects how work is partitioned, never the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SLICE_ROWS_SETTING = "spark.swipesift.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
TARGET_SLICE_ROWS = 4_000_000

# Slices are hash-partitioned, so using several per task helps balance the load.
SLICES_PER_TASK = 4

# These bound the size of the sample and of every broadcast table of boundaries or slice totals.
MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 20


def get_min_slice_rows(df: DataFrame) -> int:
    """Return the row count up to which a group is cheaper to process in one task than to split."""
    return int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )


def sample_for_slicing(
    df: DataFrame, n_rows: int | None = None
) -> tuple[DataFrame, int] | None:
    """Return a uniform sample of `df` and the number of sampled rows per slice.

    Return None if the whole table fits in one slice. Pass `n_rows`, if known, to skip a count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_rows = min(n_rows // (SLICES_PER_TASK * n_partitions), TARGET_SLICE_ROWS)
    slice_rows = max(get_min_slice_rows(df), target_rows, n_rows // MAX_SLICES + 1)
    if n_rows <= slice_rows:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    return df.where(F.rand(seed=0) < samples_per_slice / slice_rows), samples_per_slice
