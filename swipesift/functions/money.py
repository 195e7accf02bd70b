"""Digit extraction and exact, order-independent aggregation of amounts using integer cents.

Amounts are assumed to have at most two decimal places and at most sixteen integer digits.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# For values of this bit width, the high and low halves of the square can each be summed as
# bigints over 100 billion rows without overflow.
_HALF_BITS = 26


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return F.floor(F.rint(amount * 100))


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an exact `decimal(18,2)` amount."""
    return (_to_wide_decimal(cents) * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def format_amount(amount: Column) -> Column:
    """Format an amount to two decimals, dropping one trailing zero, e.g. 100.0, 45.5 or 0.85."""
    return F.regexp_replace(amount.cast("decimal(38,2)").cast("string"), "0$", "")


def first_significant_digit(amount: Column) -> Column:
    """Return the first non-zero digit, ignoring the sign, or null if the amount is zero."""
    return F.when(amount != 0, _leading_digit(F.rint(F.abs(amount) * 100)))


def first_digit(amount: Column) -> Column:
    """Return the first digit of `format_amount` as an integer, or null for a negative amount."""
    return F.when(amount >= 0, _leading_digit(amount))


def last_digit(amount: Column) -> Column:
    """Return the last digit of `format_amount` as an integer."""
    decimals = to_cents(F.abs(amount)) % 100
    return (
        F.when(decimals % 10 == 0, decimals / 10).otherwise(decimals % 10).cast("int")
    )


def moment_terms(amount: Column) -> dict[str, Column]:
    """Return additive per-row terms whose sums determine the mean and standard deviation."""
    cents = F.coalesce(to_cents(amount), F.lit(0))
    return {
        "n_amounts": amount.isNotNull().cast("long"),
        "sum_cents": cents,
        "sum_squares": _to_wide_decimal(cents) * _to_wide_decimal(cents),
    }


def square_parts(amount: Column) -> tuple[Column, Column, Column]:
    """Split the squared cents into (high, low, large) terms, each null where not applicable.

    Decimal arithmetic is slow, so only large amounts use it. Other squares use two bigints.
    """
    cents = to_cents(amount)
    is_small = F.abs(amount) < 2**_HALF_BITS // 100
    square = F.when(is_small, cents * cents)
    large_square = F.when(~is_small, _to_wide_decimal(cents) * _to_wide_decimal(cents))
    return (
        F.shiftright(square, _HALF_BITS),
        square.bitwiseAND(2**_HALF_BITS - 1),
        large_square,
    )


def mean_amount(n: Column, sum_cents: Column) -> Column:
    """Compute the mean from summed `moment_terms`, or null if there are no amounts."""
    return F.try_divide(sum_cents, n * 100.0)


def amount_stddev(n: Column, sum_cents: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from summed `moment_terms`, or null if `n` < 2.

    The sum of squares is first centred on the mean, rounded to the nearest cent, using exact
    arithmetic. This avoids floating-point cancellation and gives exactly 0 for equal amounts.
    """
    return _stddev(
        n,
        sum_cents,
        lambda a, b: (sum_squares - _to_wide_decimal(a) * _to_wide_decimal(b)).cast(
            "double"
        ),
    )


def stddev_from_parts(
    n: Column, sum_cents: Column, high: Column, low: Column, large: Column
) -> Column:
    """Compute the same result as `amount_stddev` from summed `square_parts`.

    Only `large` may be null to represent an empty sum.
    """
    fits_bigint = large.isNull() & (high < 2 ** (61 - _HALF_BITS)) & (low < 2**61)
    sum_squares = (
        _to_wide_decimal(high) * 2**_HALF_BITS + low + F.coalesce(large, F.lit(0))
    )

    def subtract_product(a: Column, b: Column) -> Column:
        bigint_result = (high * 2**_HALF_BITS + low - a * b).cast("double")
        decimal_result = (sum_squares - _to_wide_decimal(a) * _to_wide_decimal(b)).cast(
            "double"
        )
        return F.when(fits_bigint, bigint_result).otherwise(decimal_result)

    return _stddev(n, sum_cents, subtract_product)


def _stddev(
    n: Column, sum_cents: Column, subtract_product: Callable[[Column, Column], Column]
) -> Column:
    """Compute the sample standard deviation.

    `subtract_product(a, b)` must return the sum of squares minus the integer product `a * b`.
    """
    rounded_mean = F.floor(F.rint(F.try_divide(sum_cents, n)))
    residual = sum_cents - rounded_mean * n
    shifted_sum_squares = subtract_product(rounded_mean, sum_cents + residual)
    centred_sum_squares = shifted_sum_squares - F.try_divide(F.pow(residual, 2), n)
    return F.sqrt(F.try_divide(centred_sum_squares, n - 1)) / 100


def _leading_digit(number: Column) -> Column:
    return F.ascii(F.floor(number).cast("string")) - ord("0")


def _to_wide_decimal(value: Column) -> Column:
    return value.cast("decimal(19,0)")
