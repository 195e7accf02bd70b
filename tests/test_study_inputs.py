"""Tests that a study materializes features only for the rows it trains on."""

from swipesift.plans import queries, studies
from swipesift.sources.tables import read_splits
from swipesift.sources.workspace import materialize
from tests.support import assert_same_table


def test_materializes_only_selected_training_rows(
    spark, awkward_dir, output, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    with output.new_version() as run:
        expected, _ = studies.build_matrix(read_splits(spark, awkward_dir), run)
    monkeypatch.setattr(studies, "materialize", materialize_spy)
    inputs = queries._get_unscaled_inputs(spark, awkward_dir)
    assert [df.count() for df in materialized_dfs] == [expected.splits["train"].count()]
    for split, expected_df in expected.splits.items():
        assert_same_table(inputs.splits[split].toArrow(), expected_df.toArrow())
