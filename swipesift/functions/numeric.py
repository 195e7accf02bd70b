"""Safe division helpers and special functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGAMMA_SHIFT = 10


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if `denominator` is 0. The result is null only if an input is null."""
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))


def sample_stddev(value: Column) -> Column:
    """Return a sample standard deviation aggregate that is exactly 0 when all values are equal."""
    return F.stddev_samp(value) * (F.min(value) < F.max(value)).cast("double")


def digamma(value: Column) -> Column:
    """Approximate the digamma function of a positive number to within about 1e-11.

    The recurrence relation shifts the argument up to where the asymptotic series is accurate.
    """
    x = value.cast("double") + _DIGAMMA_SHIFT
    series = F.log(x) - 0.5 / x - x**-2 / 12 + x**-4 / 120 - x**-6 / 252
    return series - sum(1.0 / (value + step) for step in range(_DIGAMMA_SHIFT))
