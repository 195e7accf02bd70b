"""Time series analysis of transaction volume.

Spark aggregates transactions to one count per day. The series length is bounded by the date range
rather than the data volume, so its statistics are computed in one partition or on the driver.
"""

import math
from collections.abc import Mapping
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipesift.functions.clock import SECONDS_PER_DAY, epoch_seconds
from swipesift.operators.frames import create_local_table, records, union_with_source

MOVING_AVERAGE_DAYS = 30

# The asymptotic 5% critical value of the Dickey-Fuller test with a constant.
ADF_CRITICAL_VALUE = -2.86

# MacKinnon's (1994) p-value approximation: polynomial coefficients (lowest degree first) that map
# the statistic to a normal quantile below and above a breakpoint, and their valid range.
_P_VALUE_LOWER_COEFFS = (2.1659, 1.4412, 0.038269)
_P_VALUE_UPPER_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)
_P_VALUE_BREAKPOINT = -1.61
_ADF_STATISTIC_RANGE = (-18.83, 2.74)


class DickeyFullerResult(NamedTuple):
    """Result of an augmented Dickey-Fuller test. All fields are None if it cannot be run."""

    lag_order: int | None = None
    n_obs: int | None = None
    adf_statistic: float | None = None
    stationary: bool | None = None
    p_value: float | None = None


def daily_counts(transactions: DataFrame) -> DataFrame:
    """Return (day, n) for each day that has transactions with a valid timestamp."""
    by_day = transactions.groupBy(
        F.col("transaction_timestamp").cast("date").alias("day")
    )
    return by_day.agg(F.count("transaction_timestamp").alias("n")).where(F.col("n") > 0)


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Add a zero-count row for each missing day between the first and last dates."""
    next_date = F.lead("day").over(Window.orderBy("day"))
    date_ranges = daily.withColumn("until", F.coalesce(F.date_sub(next_date, 1), "day"))
    days = date_ranges.select(
        F.posexplode(F.sequence("day", "until")).alias("days_after", "day"), "n"
    )
    return days.select(
        "day", F.when(F.col("days_after") == 0, F.col("n")).otherwise(0).alias("n")
    )


def counts_by_period(daily: DataFrame) -> DataFrame:
    """Roll up daily counts to (grain, period, n) for days, months and years."""
    starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "year": F.trunc("day", "year"),
    }
    periods = records(
        {"grain": grain, "period": start} for grain, start in starts.items()
    )
    return (
        daily.select(periods, "n").groupBy("grain", "period").agg(F.sum("n").alias("n"))
    )


def with_moving_average(daily: DataFrame, days: int = MOVING_AVERAGE_DAYS) -> DataFrame:
    """Add the trailing mean over the last `days` rows; null until the window is full."""
    window = Window.orderBy("day").rowsBetween(1 - days, Window.currentRow)
    is_full = F.count("n").over(window) == days
    return daily.withColumn("moving_avg", F.when(is_full, F.avg("n").over(window)))


def time_spans(timed_splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return each split's null timestamp count, first and last timestamps, and duration."""
    timestamp = F.col("transaction_timestamp")
    aggregations = [
        F.count_if(timestamp.isNull()).alias("n_missing"),
        F.min(timestamp).alias("first_time"),
        F.max(timestamp).alias("last_time"),
    ]
    seconds = epoch_seconds(F.col("last_time")) - epoch_seconds(F.col("first_time"))
    span_days = F.floor(seconds / SECONDS_PER_DAY)
    durations = {
        "span_days": span_days,
        "years": F.floor(span_days / 365),
        "months": F.floor(span_days % 365 / 30),
        "days": span_days % 365 % 30,
    }
    spans = union_with_source(
        {split: rows.agg(*aggregations) for split, rows in timed_splits.items()},
        "split",
    )
    return spans.withColumns(
        {name: duration.cast("int") for name, duration in durations.items()}
    )


def autocorrelations(daily: DataFrame) -> DataFrame:
    """Return (lag, acf, pacf) for the daily counts, to identify weekly seasonality and trend."""
    rows = _correlogram(_collect_sorted_counts(daily))
    return create_local_table(
        daily.sparkSession, rows, "lag int, acf double, pacf double"
    )


def check_stationarity(daily: DataFrame) -> DataFrame:
    """Run the augmented Dickey-Fuller test on the daily counts and return a single row.

    The lag order is selected by AIC.
    """
    counts = _collect_sorted_counts(daily)
    schema = (
        "n_days int, lag_order int, n_obs int, adf_statistic double, stationary boolean, "
        "p_value double"
    )
    return create_local_table(
        daily.sparkSession, [(len(counts), *_run_adf_test(counts))], schema
    )


def dickey_fuller_p_value(statistic: float) -> float:
    """Approximate the left-tailed p-value of `statistic` under the unit-root null hypothesis."""
    lower_bound, upper_bound = _ADF_STATISTIC_RANGE
    if not lower_bound <= statistic <= upper_bound:
        return float(statistic > upper_bound)
    coefficients = (
        _P_VALUE_LOWER_COEFFS
        if statistic <= _P_VALUE_BREAKPOINT
        else _P_VALUE_UPPER_COEFFS
    )
    return NormalDist().cdf(np.polynomial.polynomial.polyval(statistic, coefficients))


def _collect_sorted_counts(daily: DataFrame) -> np.ndarray:
    return daily.toArrow().sort_by("day")["n"].to_numpy().astype(float)


def _correlogram(counts: np.ndarray) -> list[tuple[int, float | None, float | None]]:
    n = len(counts)
    if n == 0:
        return []
    lags = np.arange(min(math.ceil(10 * math.log10(n)), n // 2) + 1)
    if counts.min() == counts.max():
        return [(lag, None, None) for lag in lags.tolist()]
    centred = counts - counts.mean()
    acf = np.array([centred[lag:] @ centred[: n - lag] for lag in lags]) / (
        centred @ centred
    )
    toeplitz = acf[np.abs(lags[:, None] - lags)]
    pacf = [
        1.0,
        *(np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1] for k in lags[1:]),
    ]
    return list(zip(lags.tolist(), acf.tolist(), map(float, pacf)))


def _run_adf_test(counts: np.ndarray) -> DickeyFullerResult:
    n = len(counts)
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    n_common_obs = n - 1 - max_lags
    fits = [
        _fit_adf_regression(counts, lags, n_common_obs) for lags in range(max_lags + 1)
    ]
    if not fits or None in fits:
        return DickeyFullerResult()
    aic = [
        n_common_obs * math.log(rss / n_common_obs) + 2 * lags
        for lags, (rss, _) in enumerate(fits)
    ]
    lags = aic.index(min(aic))
    final_fit = _fit_adf_regression(counts, lags, n - 1 - lags)
    if final_fit is None:
        return DickeyFullerResult()
    _, statistic = final_fit
    p_value = dickey_fuller_p_value(statistic)
    return DickeyFullerResult(
        lags, n - 1 - lags, statistic, statistic < ADF_CRITICAL_VALUE, p_value
    )


def _fit_adf_regression(
    counts: np.ndarray, lags: int, n_obs: int
) -> tuple[float, float] | None:
    """Fit the ADF regression to the last `n_obs` first differences.

    Returns the residual sum of squares and the t-statistic of the lagged level, or None if the
    fit is singular or perfect.
    """
    diff_windows = np.lib.stride_tricks.sliding_window_view(np.diff(counts), lags + 1)[
        -n_obs:
    ]
    matrix = np.column_stack([counts[-n_obs - 1 : -1], diff_windows])
    # Centring each column replaces the intercept and keeps large counts well scaled.
    matrix -= matrix.mean(axis=0)
    if np.linalg.matrix_rank(matrix, rtol=1e-11) < matrix.shape[1]:
        return None
    regressors, target = matrix[:, :-1], matrix[:, -1]
    pseudoinverse = np.linalg.pinv(regressors)
    coefficients = pseudoinverse @ target
    rss = float(np.sum((target - regressors @ coefficients) ** 2))
    variance = rss / (n_obs - lags - 2) * (pseudoinverse[0] @ pseudoinverse[0])
    return rss, float(coefficients[0] / math.sqrt(variance))
