"""Cumulative counts per distinct value, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.operators.sequences import Sequences, WindowFrame, position, sum_of
from swipesift.sources.workspace import materialize


def compute_cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_exprs: Sequence[Column],
    descending: bool = False,
) -> DataFrame:
    """Return one row per key and distinct non-null value, with counts and their running totals.

    `point` is the value's one-based rank within its key. Each count `c` also gets `c_through`,
    its running total including this value, and `c_total`, its total for the key. Duplicate values
    are pre-aggregated before the first shuffle.
    """
    counts_df = materialize(df.groupBy(*keys, value_column).agg(*count_exprs), "tally")
    measures = {"point": position()}
    for name in counts_df.columns[len(keys) + 1 :]:
        measures[f"{name}_through"] = sum_of(F.col(name), WindowFrame.THROUGH)
        measures[f"{name}_total"] = sum_of(F.col(name), WindowFrame.WHOLE)
    order = -F.col(value_column) if descending else F.col(value_column)
    return Sequences.of(counts_df, keys, [order]).with_measures(**measures).rows()
