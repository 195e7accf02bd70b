"""Tests for the per-row cost of card history features and the exactness of their optimisations."""

import re

import pytest
from pyspark.sql import functions as F

from swipesift.features.card_history import (
    with_all_features,
    with_card_features,
    with_card_zscore,
)
from swipesift.features.spending import ZSCORE_COLUMNS
from swipesift.operators.frames import create_local_table
from swipesift.sources.tables import read_train
from tests.support import LARGE_INPUT_CONF, collect_by_key, session_settings


def test_card_features_use_single_window_operator(
    spark, awkward_dir, as_if_large, capsys
):
    with_all_features(read_train(spark, awkward_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\(\d+\) Window\b", plan)) == 1
    assert plan.count("RLIKE(trans_date_trans_time") == 1


@pytest.mark.parametrize("kept", [None, "row_id % 3 = 0"])
def test_codegen_methods_stay_below_jit_size_limit(
    spark, awkward_dir, as_if_large, capsys, kept
):
    raw_df = read_train(spark, awkward_dir)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with_all_features(raw_df, kept=F.expr(kept) if kept else None).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF])
def test_zscore_columns_are_exact_for_amounts_of_any_magnitude(spark, settings):
    amounts_by_card = [
        [0.01, 45.5, -3.2, None],
        [671_087.99, -671_087.99, 671_088.0, 671_088.65, 12.0],
        [9e13, 9e13 + 0.25, 9e13 + 0.5],
        [670_000.01, 670_000.02] * 1_200,
        [7.77] * 9,
        [None, None],
        [5.0],
    ]
    transactions = [
        (card, amount)
        for card, amounts in enumerate(amounts_by_card)
        for amount in amounts
    ] + [(None, 1.0)]
    rows = [
        (i, card, i, amount, 0.0, 0.0) for i, (card, amount) in enumerate(transactions)
    ]
    schema = (
        "row_id long, cc_num long, unix_time long, amt double, lat double, long double"
    )
    df = create_local_table(spark, rows, schema)
    with session_settings(spark, settings):
        actual, expected = (
            collect_by_key(transform(df).select("row_id", *ZSCORE_COLUMNS), "row_id")
            for transform in (with_card_features, with_card_zscore)
        )
    assert actual == expected
