"""Load the raw data in its original format: one large CSV file per split."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.operators.frames import union_with_source
from swipesift.sources.tables import read_raw_files
from swipesift.sources.versions import OutputVersion


def load(paths: Mapping[str, str], run: OutputVersion) -> DataFrame:
    """Write and return `transactions`: all records with their `split` and per-split `record_no`.

    Each file is read in parallel, even if quoted fields contain line breaks. Empty fields become
    null and all other values are preserved. Also reports `row_counts` per split.
    """
    transactions = run.write(
        "transactions", union_with_source(read_raw_files(run.spark, paths), "split")
    )
    row_counts = transactions.agg(
        *(F.count_if(F.col("split") == split).alias(split) for split in paths)
    )
    run.report("row_counts", row_counts.unpivot([], list(paths), "split", "n_rows"))
    return transactions
