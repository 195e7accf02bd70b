"""Check non-SQL statistics against brute force, and approximations against their error bounds."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from swipesift.analysis import queries, time_series
from swipesift.analysis.neighbours import estimate_knn_mutual_information
from swipesift.evaluation.duckdb_sql import MODEL_COMPARISON
from swipesift.evaluation.queries import approx_roc_auc
from swipesift.operators.frames import create_local_table
from tests.support import collect_by_key, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "uniform_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _read_non_null_values(data_dir, table, column):
    sql = f'SELECT "{column}" AS v FROM {table} WHERE v IS NOT NULL ORDER BY v'
    return run_sql(sql, data_dir)["v"].to_pylist()


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    estimates = collect_by_key(
        queries.approx_quantiles(spark, data_dir), "column_name", "percent"
    )
    assert len(estimates) == 21
    for (column, percent), row in estimates.items():
        values = _read_non_null_values(data_dir, "txn_train", column)
        n, q = len(values), percent / 100
        assert row.n == n
        if values:
            low = max(math.floor((q - 0.001) * n), 1)
            high = min(math.ceil((q + 0.001) * n) + 1, n)
            assert values[low - 1] <= row.value <= values[high - 1]
        else:
            assert row.value is None


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    tables = {
        "train": ["txn_train"],
        "test": ["txn_test"],
        "all": ["txn_train", "txn_test"],
    }
    estimates = collect_by_key(
        queries.approx_distinct_counts(spark, data_dir), "split", "column_name"
    )
    assert len(estimates) == 24
    for (split, column), row in estimates.items():
        values = [
            value
            for name in tables[split]
            for value in _read_non_null_values(data_dir, name, column)
        ]
        assert row.n == len(values)
        assert row.n_unique == pytest.approx(len(set(values)), rel=0.05)


def test_approx_roc_auc_is_accurate_for_tied_and_clustered_scores(spark, data_dir):
    estimates = collect_by_key(approx_roc_auc(spark, data_dir), "model")
    exact_rows = run_sql(MODEL_COMPARISON, data_dir).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        row = estimates[exact["model"]]
        assert (row.n_frauds, row.n_legit) == (
            exact["tp"] + exact["fn"],
            exact["fp"] + exact["tn"],
        )
        assert row.auc == pytest.approx(exact["auc"], abs=0.001)


def _make_daily_counts_df(spark, counts):
    days = (
        datetime.date(2021, 1, 1) + datetime.timedelta(2 * i)
        for i in range(len(counts))
    )
    return create_local_table(
        spark, list(zip(days, counts))[::-1], "day date, n bigint"
    )


def _make_seasonal_counts(n_days, drift):
    rng = np.random.default_rng(n_days)
    random_walk = np.cumsum(rng.normal(scale=drift, size=n_days))
    is_weekend = np.arange(n_days) % 7 > 4
    return (5000 + 60 * is_weekend + random_walk + rng.normal(0, 9, n_days)).astype(int)


@pytest.mark.parametrize("n_days", [2, 9, 200])
def test_autocorrelations_match_durbin_levinson_recursion(spark, n_days):
    counts = _make_seasonal_counts(n_days, drift=3)
    x = counts - counts.mean()
    lags = range(min(math.ceil(10 * math.log10(n_days)), n_days // 2) + 1)
    acf = [
        sum(x[i] * x[i + lag] for i in range(n_days - lag)) / sum(x * x) for lag in lags
    ]
    pacf, phi = [1.0], []
    for k in lags[1:]:
        predicted_acf = sum(
            weight * acf[k - j] for j, weight in enumerate(phi, start=1)
        )
        residual_variance = 1 - sum(
            weight * acf[j] for j, weight in enumerate(phi, start=1)
        )
        pacf.append((acf[k] - predicted_acf) / residual_variance)
        phi = [
            weight - pacf[-1] * reversed_weight
            for weight, reversed_weight in zip(phi, phi[::-1])
        ] + pacf[-1:]
    actual = time_series.autocorrelations(
        _make_daily_counts_df(spark, counts)
    ).collect()
    assert np.array(sorted(actual)) == pytest.approx(np.column_stack([lags, acf, pacf]))


@pytest.mark.parametrize(("n_days", "drift"), [(7, 0), (300, 0), (300, 80)])
def test_dickey_fuller_matches_reference_ols(spark, n_days, drift):
    counts = pd.Series(_make_seasonal_counts(n_days, drift), dtype=float)

    def fit_ols(lags, n_obs):
        lagged_terms = [
            counts.shift(1),
            *(counts.diff().shift(k) for k in range(1, lags + 1)),
        ]
        x = np.column_stack([np.ones(n_days), *lagged_terms])[-n_obs:]
        coefficients, (rss,), *_ = np.linalg.lstsq(x, counts.diff()[-n_obs:])
        variance = rss / (n_obs - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1]
        return n_obs * math.log(rss / n_obs) + 2 * lags, coefficients[1] / math.sqrt(
            variance
        )

    max_lags = min(math.ceil(12 * (n_days / 100) ** 0.25), n_days // 2 - 2)
    lags = min(
        range(max_lags + 1),
        key=lambda n_lags: fit_ols(n_lags, n_days - 1 - max_lags)[0],
    )
    statistic = fit_ols(lags, n_days - 1 - lags)[1]
    actual = time_series.check_stationarity(
        _make_daily_counts_df(spark, counts.astype(int))
    ).first()
    assert actual[:4] == (n_days, lags, n_days - 1 - lags, pytest.approx(statistic))
    assert actual.stationary == (statistic < -2.86)


@pytest.mark.parametrize("counts", [[], [5, 6, 7], [4] * 40, list(range(1, 41))])
def test_dickey_fuller_returns_nulls_for_short_constant_and_linear_series(
    spark, counts
):
    assert time_series.check_stationarity(
        _make_daily_counts_df(spark, counts)
    ).first() == (len(counts), *[None] * 5)


def test_autocorrelation_is_undefined_for_constant_and_empty_series(spark):
    assert (
        time_series.autocorrelations(_make_daily_counts_df(spark, [])).collect() == []
    )
    constant_result = time_series.autocorrelations(
        _make_daily_counts_df(spark, [3] * 4)
    ).collect()
    assert constant_result == [(lag, None, None) for lag in range(3)]


def test_p_values_match_published_critical_values():
    p_values = map(time_series.dickey_fuller_p_value, (-30, -3.43, -2.86, -2.57, 5))
    assert list(p_values) == pytest.approx([0, 0.01, 0.05, 0.10, 1], abs=0.002)


@pytest.mark.parametrize("n_frauds", [1, 2, 40])
def test_knn_mutual_information_matches_brute_force(spark, as_if_large, n_frauds):
    rng = np.random.default_rng(n_frauds)
    labels = (np.arange(200) < n_frauds).astype(int)
    features = {
        "shifted": rng.normal(size=200) + 3 * labels,
        "tied": rng.integers(0, 60, 200) + 20.0 * labels,
        "gappy": np.where(np.arange(200) % 3 == 2, np.nan, rng.normal(size=200)),
        "absent": np.full(200, np.nan),
    }

    def digamma(n):
        return sum(1 / k for k in range(1, n))

    def compute_reference_mi(values):
        samples = [(v, label) for v, label in zip(values, labels) if not np.isnan(v)]
        samples = [
            sample
            for sample in samples
            if sum(label == sample[1] for _, label in samples) > 1
        ]
        terms = []
        for value, label in samples:
            class_distances = sorted(
                abs(v - value) for v, other_label in samples if other_label == label
            )[1:]
            radius = class_distances[:3][-1]
            n_neighbours = sum(abs(v - value) <= radius for v, _ in samples) - 1
            n_same_class = sum(distance <= radius for distance in class_distances)
            terms.append(
                digamma(n_same_class)
                - digamma(len(class_distances) + 1)
                - digamma(n_neighbours)
            )
        return len(samples), (
            max(digamma(len(samples)) + np.mean(terms), 0) if samples else None
        )

    pdf = pd.DataFrame({"is_fraud": labels, **features}).astype(object)
    rows = pdf.where(pdf.notna(), None).itertuples(index=False)
    schema = ", ".join(["is_fraud int", *(f"{name} double" for name in features)])
    result_df = estimate_knn_mutual_information(
        create_local_table(spark, rows, schema), list(features), values_per_block=7
    )
    for name, row in collect_by_key(result_df, "feature").items():
        assert (row.n, row.mi) == pytest.approx(
            compute_reference_mi(features[name]), abs=1e-9
        )
