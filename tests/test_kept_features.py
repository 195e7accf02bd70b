"""Check that features for sampled rows are computed from the full card history."""

import re

import pytest
from pyspark.sql import functions as F

from swipesift.features.card_history import with_all_features
from swipesift.sources.tables import read_train
from tests.support import LARGE_INPUT_CONF, assert_same_table, session_settings


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF])
def test_sampled_row_features_use_full_card_history(
    spark, awkward_dir, settings, capsys
):
    raw_df = read_train(spark, awkward_dir)
    predicate = F.expr("row_id % 3 = 0 OR is_fraud = 1")
    with session_settings(spark, settings):
        sampled_df = with_all_features(raw_df, kept=predicate)
        sampled_df.explain("formatted")
        assert_same_table(
            sampled_df.toArrow(), with_all_features(raw_df).where(predicate).toArrow()
        )
    [exchange_node] = re.findall(r"\(\d+\) Exchange\nInput.*", capsys.readouterr().out)
    assert "amt#" in exchange_node and "job#" not in exchange_node
