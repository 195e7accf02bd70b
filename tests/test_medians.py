"""Tests that sampling narrows the median search range without affecting the exact result."""

import numpy as np
import pytest

from swipesift.features.gaps import column_medians
from swipesift.operators import quantiles
from swipesift.operators.series import Series
from tests.support import LARGE_INPUT_CONF, session_settings, stop


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(30_000).selectExpr(
        "sin(id) * id AS spread",
        "if(id % 3 = 0 OR id = 1, NULL, sqrt(id)) AS gappy",
        "int(id % 50 = 0) AS rare",
        "id % 2 AS halves",
        "if(id < 3, id, NULL) AS few",
        "double(NULL) AS none",
    )


def reference_medians(df, columns):
    table = df.toArrow()
    return {name: np.median(table[name].drop_null()) for name in columns}


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF])
def test_median_of_large_column_searches_only_central_range(
    spark, rows, monkeypatch, settings
):
    monkeypatch.setattr(Series, "measure", stop)
    columns = ["spread", "gappy", "rare", "halves"]
    with session_settings(spark, settings):
        assert column_medians(rows, columns) == pytest.approx(
            reference_medians(rows, columns), rel=1e-15
        )


def test_medians_are_exact_with_unrepresentative_sample(rows, monkeypatch):
    monkeypatch.setattr(
        quantiles, "_middle_ranges", lambda *_: {"rare": (1, 1), "halves": (0, 0)}
    )
    columns = ["rare", "halves", "few"]
    assert column_medians(rows, [*columns, "none"]) == reference_medians(rows, columns)
