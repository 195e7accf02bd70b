"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from swipesift.catalogue import QUERIES

ROW_LEVEL_QUERIES = (
    "temporal_features",
    "merchant_distance",
    "amount_digits",
    "customer_age",
)
FILTER_QUERIES = (
    "undersample_majority",
    "undersample_by_rate",
    "class_weights",
    "sigma_clip",
)


@pytest.fixture
def plan_of(spark, small_dir, as_if_large, capsys):
    def explain(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
        return plan

    return explain


@pytest.mark.parametrize("name", ROW_LEVEL_QUERIES + FILTER_QUERIES)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_scans_prune_columns_and_push_down_filters(plan_of):
    assert "ReadSchema: struct<trans_date_trans_time:string,is_fraud:int>" in plan_of(
        "fraud_rate_by_hour"
    )
    card_stats_plan = plan_of("card_spend_stats")
    assert "ReadSchema: struct<cc_num:bigint,amt:double>" in card_stats_plan
    assert "PushedFilters: [IsNotNull(cc_num)]" in card_stats_plan
