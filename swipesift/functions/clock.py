"""Timezone-naive timestamp and date expressions, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Night runs from 22:00 to 04:00 (exclusive); the weekend starts on ISO weekday 6.
NIGHT_STARTS, NIGHT_ENDS = 22, 4
SATURDAY = 6

# Spark's casts accept many formats, so validate the format before the cast validates the date.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d [0-2]\d:[0-5]\d:[0-5]\d\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"


def parse_time(text: Column) -> Column:
    """Strictly parse a `yyyy-MM-dd HH:mm:ss` timestamp, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Strictly parse a `yyyy-M-d` date with optional zero padding, returning null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def is_weekend(timestamp: Column) -> Column:
    """Return 1 on Saturday and Sunday, otherwise 0."""
    return (iso_weekday(timestamp) >= SATURDAY).cast("int")


def is_night(timestamp: Column) -> Column:
    """Return 1 during night hours, otherwise 0."""
    return (
        (F.hour(timestamp) >= NIGHT_STARTS) | (F.hour(timestamp) < NIGHT_ENDS)
    ).cast("int")


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour without `date_trunc`, which converts through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.date_sub(timestamp.cast("date"), F.weekday(timestamp))


def age_in_years(birth_date: Column, as_of: datetime.date) -> Column:
    """Return the age in full years on `as_of`; negative if the birth date is after `as_of`."""
    birth_month_day = F.month(birth_date) * 100 + F.dayofmonth(birth_date)
    is_before_birthday = birth_month_day > as_of.month * 100 + as_of.day
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")
