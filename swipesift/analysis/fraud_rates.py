"""Fraud rates by time, location and warning flag, and digit distributions of amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesift.functions import labels
from swipesift.functions.numeric import percent
from swipesift.operators.frames import create_local_table, top_rows

# Weekday display names for reports, starting with Monday.
WEEKDAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")

WARNING_FLAGS = ("impossible_velocity", "amt_is_outlier")
TOP_GROUPS = 15


def fraud_rates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return total, labelled and fraud counts and the fraud percentage for each non-null key."""
    counts_df = rows.groupBy(*keys).agg(
        F.call_function("count", *keys).alias("n"),
        F.count_if(labels.is_labelled()).alias("n_labelled"),
        F.count_if(labels.is_fraud()).alias("n_frauds"),
    )
    # Null keys have n = 0. Filtering them before aggregating would evaluate a derived key twice.
    non_null_df = counts_df.where(F.col("n") > 0)
    return non_null_df.withColumn(
        "fraud_pct", percent(F.col("n_frauds"), F.col("n_labelled"))
    )


def rates_by_weekday(rows: DataFrame) -> DataFrame:
    """Return `fraud_rates` for each day of the week, including the day name."""
    rates_df = fraud_rates(rows, ["day_of_week"])
    day_name = F.element_at(F.lit(list(WEEKDAY_NAMES)), F.col("day_of_week"))
    return rates_df.select(
        "day_of_week", day_name.alias("day_name"), *rates_df.columns[1:]
    )


def highest_rates(rows: DataFrame, key: str, limit: int = TOP_GROUPS) -> DataFrame:
    """Return the values of `key` with the highest fraud rates, ranked from 1."""
    return top_rows(
        fraud_rates(rows, [key]), [F.desc_nulls_last("fraud_pct"), F.asc(key)], limit
    )


def flag_crosstab(rows: DataFrame, flags: Sequence[str] = WARNING_FLAGS) -> DataFrame:
    """Return the class distribution of labelled rows for each flag and flag value."""
    long_df = rows.where(labels.is_labelled()).unpivot(
        labels.LABEL, flags, "flag", "flag_value"
    )
    n_frauds = F.col("n_frauds")
    n_legit = F.col("n_legit")
    counts_df = long_df.groupBy("flag", "flag_value").agg(*labels.class_counts())
    return counts_df.select(
        "flag",
        "flag_value",
        n_legit,
        n_frauds,
        percent(n_legit, n_legit + n_frauds).alias("legit_pct"),
        percent(n_frauds, n_legit + n_frauds).alias("fraud_pct"),
    )


def first_digit_shares(rows: DataFrame) -> DataFrame:
    """Return the leading-digit distribution per class alongside that expected by Benford's law."""
    distribution_df = _digit_distribution(
        rows, F.col("first_significant_digit"), range(1, 10)
    )
    return distribution_df.withColumn(
        "benford_pct", 100 * F.log10(1 + 1 / F.col("digit"))
    )


def last_digit_shares(rows: DataFrame) -> DataFrame:
    """Return the last-digit distribution per class, which reveals bias towards round amounts."""
    return _digit_distribution(rows, F.col("last_digit"), range(10))


def _digit_distribution(rows: DataFrame, digit_col: Column, digits: range) -> DataFrame:
    """Return class counts and percentages for each digit, including digits that never occur."""
    counts_df = rows.groupBy(digit_col.alias("digit")).agg(*labels.class_counts())
    digits_df = create_local_table(rows.sparkSession, zip(digits), "digit int")
    pct_exprs = {
        pct_col: percent(F.col(count_col), F.sum(count_col).over(Window.partitionBy()))
        for pct_col, count_col in (("fraud_pct", "n_frauds"), ("legit_pct", "n_legit"))
    }
    return (
        digits_df.join(F.broadcast(counts_df), "digit", "left")
        .fillna(0)
        .withColumns(pct_exprs)
    )
