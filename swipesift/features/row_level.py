"""Row-level features computed from a single transaction. None requires a shuffle."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.functions import clock, money
from swipesift.functions.geo import haversine_km

AGE_AS_OF = datetime.date(2023, 1, 1)


def with_time(transactions: DataFrame) -> DataFrame:
    """Add `transaction_timestamp` and `unix_time`, both null if the timestamp is invalid."""
    timestamp = clock.parse_time(F.col("trans_date_trans_time"))
    parsed_df = transactions.withColumn("transaction_timestamp", timestamp)
    return parsed_df.withColumn(
        "unix_time", clock.epoch_seconds(F.col("transaction_timestamp"))
    )


def with_calendar(transactions: DataFrame) -> DataFrame:
    """Add the parsed timestamp and calendar features, since fraud rates vary by hour and day."""
    return _with_calendar_parts(with_time(transactions))


def with_merchant_distance(transactions: DataFrame) -> DataFrame:
    """Add `distance_km` between the cardholder and the merchant."""
    coordinates = map(F.col, ("lat", "long", "merch_lat", "merch_long"))
    return transactions.withColumn("distance_km", haversine_km(*coordinates))


def with_amount_digits(transactions: DataFrame) -> DataFrame:
    """Add the amount string and digit features; fabricated amounts have unusual digit patterns."""
    amount = F.col("amt")
    return transactions.withColumns(
        {
            "amt_str": money.format_amount(amount),
            "first_digit": money.first_digit(amount),
            "first_significant_digit": money.first_significant_digit(amount),
            "last_digit": money.last_digit(amount),
        }
    )


def with_age(transactions: DataFrame, as_of: datetime.date = AGE_AS_OF) -> DataFrame:
    """Add `birth_date` and `idade`, the cardholder's age in full years on `as_of`."""
    parsed_df = transactions.withColumn("birth_date", clock.parse_date(F.col("dob")))
    return parsed_df.withColumn("idade", clock.age_in_years(F.col("birth_date"), as_of))


def with_row_features(
    transactions: DataFrame, age_as_of: datetime.date = AGE_AS_OF
) -> DataFrame:
    """Add all row-level features. Spark prunes any that are not used downstream."""
    return with_row_features_from_parsed_time(with_time(transactions), age_as_of)


def with_row_features_from_parsed_time(
    parsed_df: DataFrame, age_as_of: datetime.date = AGE_AS_OF
) -> DataFrame:
    """Add all row-level features to the output of `with_time`, without reparsing timestamps."""
    return with_age(
        with_amount_digits(with_merchant_distance(_with_calendar_parts(parsed_df))),
        age_as_of,
    )


def _with_calendar_parts(parsed_df: DataFrame) -> DataFrame:
    timestamp = F.col("transaction_timestamp")
    return parsed_df.withColumns(
        {
            "hour_of_day": F.hour(timestamp),
            "day_of_week": clock.iso_weekday(timestamp),
            "day_of_month": F.dayofmonth(timestamp),
            "month": F.month(timestamp),
            "is_weekend": clock.is_weekend(timestamp),
            "is_night": clock.is_night(timestamp),
        }
    )
