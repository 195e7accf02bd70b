"""Check column expressions and features against hand-calculated results."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from swipesift.features.card_history import (
    compute_recent_activity,
    with_all_features,
    with_card_zscore,
)
from swipesift.features.gaps import interpolate
from swipesift.features.row_level import with_age, with_amount_digits, with_time
from swipesift.functions.geo import MAX_DISTANCE_KM, haversine_km
from swipesift.functions.numeric import digamma
from swipesift.operators.frames import create_local_table
from tests.made_up import make_dataframe, format_timestamp, transaction

# (cc_num, time, lat, long, amt, dob)
EXAMPLE_ROWS = (
    (1, "2020-01-06 10:00:00", 0.0, 0.0, 10.0, "2000-01-02"),
    (1, "2020-01-06 11:00:00", 0.0, 1.0, 20.5, "2000-01-02"),
    (1, "2020-01-06 11:00:00", 0.0, 1.0, 0.85, "2000-01-02"),
    (1, "2020-01-06 11:30:00", 0.0, 11.0, 100.0, "2000-01-02"),
    (2, "2020-01-05 23:15:00", 10.0, 20.0, 45.5, "bad"),
    (3, "2020-02-29 03:59:59", None, 5.0, 7.25, "2000-01-01"),
    (3, "2020-03-01 04:00:00", 5.0, 5.0, 7.25, "2000-1-5"),
    (4, "2020-12-31 22:00:00", 5.0, 5.0, 10000000.0, "1990-02-30"),
)
EXPECTED_FEATURES = {
    "hour_of_day": [10, 11, 11, 11, 23, 3, 4, 22],
    "day_of_week": [1, 1, 1, 1, 7, 6, 7, 4],
    "is_weekend": [0, 0, 0, 0, 1, 1, 1, 0],
    "is_night": [0, 0, 0, 0, 1, 1, 0, 1],
    "prev_unix_time": [
        None,
        1578304800,
        1578308400,
        1578308400,
        None,
        None,
        1582948799,
        None,
    ],
    "time_diff_hours": [None, 1.0, 0.0, 0.5, None, None, 24.000278, None],
    "transaction_distance_km": [None, 111.1949, 0.0, 1111.9493, None, None, None, None],
    "transaction_velocity_kmh": [
        None,
        111.1949,
        None,
        2223.8985,
        None,
        None,
        None,
        None,
    ],
    "impossible_velocity": [0, 0, 0, 1, 0, 0, 0, 0],
    "avg_amt": [32.8375] * 4 + [45.5, 7.25, 7.25, 10000000.0],
    "stddev_amt": [45.489071] * 4 + [None, 0.0, 0.0, None],
    "amt_zscore": [-0.502044, -0.271219, -0.703191, 1.476454, 0.0, 0.0, 0.0, 0.0],
    "first_digit": [1, 2, 0, 1, 4, 7, 7, 1],
    "first_significant_digit": [1, 2, 8, 1, 4, 7, 7, 1],
    "last_digit": [0, 5, 5, 0, 5, 5, 5, 0],
    "idade": [22, 22, 22, 22, None, 23, 22, None],
}


def _column_values(rows, column):
    return [row[column] for row in sorted(rows, key=lambda row: row.row_id)]


def test_features_match_hand_calculated_values(spark):
    columns = ("cc_num", "trans_date_trans_time", "lat", "long", "amt", "dob")
    rows = (
        transaction(i, **dict(zip(columns, row))) for i, row in enumerate(EXAMPLE_ROWS)
    )
    feature_rows = with_all_features(make_dataframe(spark, rows)).collect()
    for name, expected in EXPECTED_FEATURES.items():
        assert _column_values(feature_rows, name) == pytest.approx(
            expected, abs=1e-4
        ), name


def test_distance_is_symmetric_bounded_and_null_for_missing_coordinates(spark):
    points = [(0.0, 0.0, 0.0, 1.0), (5.5, 7.0, 5.5, 7.0), (None, 0.0, 0.0, 0.0)]
    points += [(lat / 10, 20.0, -lat / 10, -160.0) for lat in range(900)]
    lat1, lon1, lat2, lon2 = map(F.col, "abcd")
    df = create_local_table(spark, points, "a double, b double, c double, d double")
    forward, reverse = zip(
        *df.select(
            haversine_km(lat1, lon1, lat2, lon2), haversine_km(lat2, lon2, lat1, lon1)
        ).collect()
    )
    assert forward == reverse
    assert forward == pytest.approx(
        (111.1949, 0.0, None, *[MAX_DISTANCE_KM] * 900), abs=1e-3
    )
    assert max(forward[3:]) <= MAX_DISTANCE_KM


def test_amounts_are_formatted_without_exponent_or_signed_zero(spark):
    amounts = (1e7, 0.0, -0.0, -7.25, 0.05, 1.1, 4.35, None)
    result = with_amount_digits(
        make_dataframe(spark, (transaction(i, amt=a) for i, a in enumerate(amounts)))
    )
    result = result.collect()
    expected_strings = [
        "10000000.0",
        "0.0",
        "0.0",
        "-7.25",
        "0.05",
        "1.1",
        "4.35",
        None,
    ]
    assert _column_values(result, "amt_str") == expected_strings
    assert _column_values(result, "first_digit") == [1, 0, 0, None, 0, 1, 4, None]
    assert _column_values(result, "first_significant_digit") == [
        1,
        None,
        None,
        7,
        5,
        1,
        4,
        None,
    ]
    assert _column_values(result, "last_digit") == [0, 0, 0, 5, 5, 1, 5, None]


def test_age_increments_on_birthday(spark):
    birth_dates = ("1990-06-14", "1990-06-15", "1990-06-16", "2030-01-01")
    df = make_dataframe(
        spark, (transaction(i, dob=dob) for i, dob in enumerate(birth_dates))
    )
    ages = with_age(df, datetime.date(2021, 6, 15)).collect()
    assert _column_values(ages, "idade") == [31, 31, 30, -9]


def test_single_large_amount_is_flagged_as_outlier(spark):
    rows = (transaction(i, amt=100.0 if i == 10 else 1.0) for i in range(11))
    scored = with_card_zscore(make_dataframe(spark, rows)).collect()
    assert _column_values(scored, "amt_zscore")[-1] == pytest.approx(3.015113)
    assert _column_values(scored, "amt_is_outlier") == [0] * 10 + [1]


def test_stddev_is_numerically_stable_for_large_nearly_equal_amounts(spark):
    rows = (transaction(i, amt=(10**11 + i % 2) / 100) for i in range(100))
    scored = with_card_zscore(make_dataframe(spark, rows)).first()
    assert scored.stddev_amt == pytest.approx(0.005 * math.sqrt(100 / 99), rel=1e-12)


def test_interpolates_nulls_per_card_with_median_fallback(spark):
    amounts = [
        (1, None),
        (1, 1.0),
        (1, None),
        (1, 3.0),
        (1, None),
        (2, None),
        (3, 50.0),
    ]
    rows = (
        transaction(i, cc_num=card, amt=amt) for i, (card, amt) in enumerate(amounts)
    )
    filled = interpolate(with_time(make_dataframe(spark, rows))).collect()
    assert _column_values(filled, "amt") == [1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 50.0]


def test_interpolates_consecutive_nulls_across_slices(spark, as_if_large):
    rows = (transaction(i, amt=None if 10 < i < 90 else float(i)) for i in range(100))
    filled = interpolate(with_time(make_dataframe(spark, rows))).collect()
    assert _column_values(filled, "amt") == pytest.approx(list(range(100)))


def test_recent_activity_includes_window_start_and_excludes_current_second(spark):
    timestamps = (format_timestamp(seconds=offset) for offset in (0, 0, 86400, 86401))
    rows = (transaction(i, trans_date_trans_time=ts) for i, ts in enumerate(timestamps))
    activity = compute_recent_activity(with_time(make_dataframe(spark, rows))).collect()
    assert _column_values(activity, "n_24h") == [0, 0, 2, 1]
    assert _column_values(activity, "n_7d") == [0, 0, 2, 3]


def test_digamma_of_integers_matches_harmonic_sum_formula(spark):
    actual = spark.range(1, 40).select(digamma(F.col("id"))).collect()
    euler_gamma = 0.5772156649015329
    expected = [sum(1 / k for k in range(1, n)) - euler_gamma for n in range(1, 40)]
    assert [row[0] for row in actual] == pytest.approx(expected, abs=1e-10)
