"""Pearson correlations computed from pairwise-complete observations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipesift.functions.labels import LABEL
from swipesift.operators.frames import create_local_table

CORRELATION_COLUMNS = (
    "amt",
    "zip",
    "lat",
    "long",
    "city_pop",
    "merch_lat",
    "merch_long",
    "distance_km",
    "hour_of_day",
    "day_of_week",
    LABEL,
)


def correlations(
    rows: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Return the full matrix as (column_a, column_b, n, r), ranking correlations with the label.

    All pairs are computed in a single scan by merging partial aggregates. MLlib's correlation
    matrix would require dropping every row with a null in any column.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    values = F.array(*(F.col(name).cast("double") for name in columns))
    pair_ids = [i * len(columns) + j for i, j in pairs]
    pairs_df = rows.select(values.alias("values")).withColumn(
        "pair", F.explode(F.lit(pair_ids))
    )
    a = F.col("values")[(F.col("pair") / len(columns)).cast("int")]
    b = F.col("values")[F.col("pair") % len(columns)]
    non_null_df = pairs_df.select("pair", a.alias("a"), b.alias("b")).dropna()

    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    stddev_product = F.when(both_have_variance, F.stddev_pop("a") * F.stddev_pop("b"))
    r = F.try_divide(F.covar_pop("a", "b"), stddev_product)
    corr_df = non_null_df.groupBy("pair").agg(F.count("*").alias("n"), r.alias("r"))

    cells = {
        (columns[i], columns[j], pair_id)
        for pair_id, pair in zip(pair_ids, pairs)
        for i, j in (pair, reversed(pair))
    }
    schema = "column_a string, column_b string, pair int"
    matrix_df = create_local_table(rows.sparkSession, sorted(cells), schema).join(
        corr_df, "pair", "left"
    )
    is_perfect_corr = (F.col("column_a") == F.col("column_b")) | (F.abs("r") > 1)
    matrix_df = matrix_df.withColumn(
        "r", F.when(is_perfect_corr, F.signum("r")).otherwise(F.col("r"))
    )
    rank_window = Window.partitionBy("column_b").orderBy(
        F.desc_nulls_last("r"), "column_a"
    )
    fraud_rank = F.when(F.col("column_b") == LABEL, F.row_number().over(rank_window))
    return matrix_df.fillna(0, ["n"]).drop("pair").withColumn("fraud_rank", fraud_rank)
