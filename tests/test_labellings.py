"""Check that multiple label columns share one computation of the card history features."""

from unittest.mock import Mock

from pyspark.sql import functions as F

from swipesift.features import card_history
from swipesift.modelling.inputs import ModelInputs
from swipesift.sources.tables import read_train
from tests.support import assert_same_table


def test_card_features_are_computed_once_for_all_label_columns(
    spark, awkward_dir, monkeypatch
):
    raw_df = read_train(spark, awkward_dir)
    labels = {"given": F.col("is_fraud"), "other": F.expr("int(row_id % 41 = 0)")}
    card_features_spy = Mock(wraps=card_history.with_card_features)
    monkeypatch.setattr(card_history, "with_card_features", card_features_spy)
    actual = ModelInputs.of_each_labelling(raw_df.withColumns(labels), list(labels))
    assert card_features_spy.call_count == 1
    for name, label in labels.items():
        expected = ModelInputs.of_undersample(raw_df.withColumn("is_fraud", label))
        assert_same_table(
            actual[name].splits["train"].toArrow(), expected.splits["train"].toArrow()
        )
