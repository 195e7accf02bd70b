"""Feature table queries. Each takes a SparkSession and the path to a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.features import (
    card_history,
    categories,
    gaps,
    layouts,
    row_level,
    spending,
)
from swipesift.features.scaler import Scaler
from swipesift.features.vocabulary import Vocabulary
from swipesift.operators.frames import union_with_source
from swipesift.sources.tables import read_splits, read_train
from swipesift.sources.versions import start_run


def _read_train_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_level.with_time(read_train(spark, data_dir))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's parsed timestamp, calendar features, and weekend and night flags."""
    return row_level.with_calendar(read_train(spark, data_dir)).select(
        "row_id",
        "transaction_timestamp",
        "hour_of_day",
        "day_of_week",
        "day_of_month",
        "month",
        "unix_time",
        "is_weekend",
        "is_night",
    )


def merchant_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the great-circle distance between cardholder and merchant for each transaction."""
    return row_level.with_merchant_distance(read_train(spark, data_dir)).select(
        "row_id", "distance_km"
    )


def amount_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount string and its first, first significant and last digits for both splits."""
    return row_level.with_amount_digits(
        union_with_source(read_splits(spark, data_dir), "split")
    ).select(
        "split",
        "row_id",
        "amt_str",
        "first_digit",
        "first_significant_digit",
        "last_digit",
    )


def customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardholder's birth date and age per transaction; null if the date is invalid."""
    return row_level.with_age(read_train(spark, data_dir)).select(
        "row_id", "birth_date", "idade"
    )


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time, distance and speed since the card's last transaction; flag impossible speeds."""
    velocity_df = card_history.with_velocity(_read_train_with_time(spark, data_dir))
    return velocity_df.select("row_id", *card_history.VELOCITY_COLUMNS)


def merchant_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive transactions on a card that imply impossible travel between merchants."""
    velocity_df = card_history.with_velocity(
        _read_train_with_time(spark, data_dir),
        card_history.SHOP_POSITION,
        remember=["row_id"],
    )
    return velocity_df.where(F.col("impossible_velocity") == 1).select(
        "row_id",
        "cc_num",
        F.col("previous.row_id").alias("prev_row_id"),
        "time_diff_hours",
        F.col("transaction_distance_km").alias("hop_km"),
        F.col("transaction_velocity_kmh").alias("speed_kmh"),
    )


def card_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's transaction count and the mean and standard deviation of its amounts."""
    profiles = spending.build_card_profiles(read_train(spark, data_dir))
    return profiles.select("cc_num", "n_rows", "n_amounts", "avg_amt", "stddev_amt")


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount's z-score against its card's full history, with an outlier flag."""
    zscore_df = card_history.with_card_zscore(read_train(spark, data_dir))
    return zscore_df.select("row_id", *spending.ZSCORE_COLUMNS)


def past_amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount's z-score against only its card's prior transactions."""
    return card_history.with_past_zscore(_read_train_with_time(spark, data_dir)).select(
        "row_id",
        "n_prior",
        F.col("avg_amt").alias("prior_avg"),
        F.col("stddev_amt").alias("prior_stddev"),
        "amt_zscore",
        "amt_is_outlier",
    )


def interpolate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts, coordinates and time differences with nulls interpolated per card."""
    return gaps.interpolate(_read_train_with_time(spark, data_dir))


def card_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card's transaction count and spend in the 24 hours and 7 days before each row."""
    return card_history.compute_recent_activity(_read_train_with_time(spark, data_dir))


def category_spend_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often the card used each transaction's category, and the category's prior spend."""
    return categories.compute_spend_patterns(_read_train_with_time(spark, data_dir))


def scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the standard scaler, and return each column's mean and scale."""
    features_df = row_level.with_merchant_distance(
        card_history.with_velocity(_read_train_with_time(spark, data_dir))
    )
    scaler = Scaler.fit(features_df, layouts.STANDARD.scaled)
    with start_run(spark, output_dir, "scaler") as run:
        scaler.save(spark, run.path("scaler"))
    return scaler.statistics(spark)


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the one-hot vocabulary, and return its levels plus any unseen holdout levels."""
    splits = read_splits(spark, data_dir)
    vocabulary = Vocabulary.fit(splits["train"], layouts.STANDARD.one_hot)
    with start_run(spark, output_dir, "vocabulary") as run:
        vocabulary.save(run.path("vocabulary"))
    return vocabulary.coverage(splits["test"])
