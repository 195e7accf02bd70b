"""Per-card spending profiles and amount z-scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.functions import money
from swipesift.operators.lookup import lookup_join

OUTLIER_ZSCORE = 3.0
MOMENTS = ("n_amounts", "sum_cents", "sum_squares")
ZSCORE_COLUMNS = ("avg_amt", "stddev_amt", "amt_zscore", "amt_is_outlier")


def moment_aggregates() -> list[Column]:
    """Return the `MOMENTS` aggregates of `amt`. Partial results merge exactly by addition."""
    return [
        F.sum(term).alias(name)
        for name, term in money.moment_terms(F.col("amt")).items()
    ]


def with_mean_and_stddev(moments: DataFrame) -> DataFrame:
    """Add `avg_amt` and `stddev_amt`, computed from the `MOMENTS` columns."""
    n, sum_cents, sum_squares = map(F.col, MOMENTS)
    return moments.withColumns(
        {
            "avg_amt": money.mean_amount(n, sum_cents),
            "stddev_amt": money.amount_stddev(n, sum_cents, sum_squares),
        }
    )


def build_card_profiles(transactions: DataFrame) -> DataFrame:
    """Return one row per card with its row count, `MOMENTS`, mean amount and standard deviation."""
    by_card = transactions.where(F.col("cc_num").isNotNull()).groupBy("cc_num")
    return with_mean_and_stddev(
        by_card.agg(F.count("*").alias("n_rows"), *moment_aggregates())
    )


def with_zscore(transactions: DataFrame) -> DataFrame:
    """Add `amt_zscore` and `amt_is_outlier` to rows that have `avg_amt` and `stddev_amt`.

    A null or zero standard deviation gives no evidence of an outlier, so the z-score defaults to 0.
    """
    raw_zscore = F.try_divide(F.col("amt") - F.col("avg_amt"), F.col("stddev_amt"))
    zscore = F.when(F.col("stddev_amt") > 0, raw_zscore).otherwise(0.0)
    is_outlier = F.when(F.abs("amt_zscore") > OUTLIER_ZSCORE, 1).otherwise(0)
    return transactions.withColumn("amt_zscore", zscore).withColumn(
        "amt_is_outlier", is_outlier
    )


def with_zscore_from_profiles(
    transactions: DataFrame, profiles: DataFrame, id_column: str
) -> DataFrame:
    """Add the `ZSCORE_COLUMNS` using precomputed statistics from `build_card_profiles`."""
    card_stats = profiles.select("cc_num", "avg_amt", "stddev_amt")
    return with_zscore(
        lookup_join(transactions, card_stats, ["cc_num"], spread_by=id_column)
    )
