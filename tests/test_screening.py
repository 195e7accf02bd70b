"""Tests for two-stage screening: model quality, threshold selection and degenerate training data."""

from collections import Counter
from fractions import Fraction

import pytest

from swipesift.cli import main
from swipesift.errors import TrainingDataError
from swipesift.modelling import cascade
from swipesift.modelling.classifiers import Forest
from swipesift.operators.frames import create_local_table
from swipesift.plans import queries, screening
from swipesift.sources.tables import read_table
from swipesift.sources.versions import OutputFolder
from tests.made_up import make_dataframe, transaction
from tests.support import collect_by_key

STUMPS = Forest(trees=5, max_depth=1, max_features="all")
FAST_SETTINGS = cascade.CascadeSettings(STUMPS, STUMPS, n_folds=2)


def test_second_stage_clears_false_positives_and_keeps_frauds(
    spark, sample_dir, output, tmp_path
):
    rows = collect_by_key(
        queries.two_stage_screening(spark, sample_dir, output.root), "row_id"
    )
    assert len(rows) == read_table(spark, sample_dir, "txn_test").count()
    [threshold] = {row.threshold for row in rows.values()}
    for row in rows.values():
        assert 0 <= row.screen_score <= 1 and 0 <= (row.second_score or 0) <= 1
        if row.screen_score < threshold:
            assert (row.second_score, row.decision) == (None, "passed")
        else:
            assert row.decision == ("alert" if row.second_score > 0.5 else "cleared")

    legit, frauds = (
        Counter(r.decision for r in rows.values() if r.label == n) for n in (0, 1)
    )
    assert (
        frauds["passed"] <= 0.35 * frauds.total()
        and legit["passed"] >= 0.8 * legit.total()
    )
    assert (
        frauds["alert"] >= 0.5 * frauds.total() and legit["cleared"] > frauds["cleared"]
    )
    stages = collect_by_key(output.latest().read("stages"), "stage")
    assert stages["screen"].false_alarms == legit["alert"] + legit["cleared"]
    assert stages["second"].recall == frauds["alert"] / frauds.total()

    # The saved models must reproduce the same alerts without using the file's labels.
    alerts = collect_by_key(output.latest().read("alerts"), "row_id")
    rerun_dir = str(tmp_path / "again")
    assert set(alerts) == {
        row_id for row_id, row in rows.items() if row.decision == "alert"
    }
    source = f"{sample_dir}/txn_test.parquet"
    assert (
        main(
            [
                "screen",
                "--source",
                source,
                "--results",
                output.root,
                "--output",
                rerun_dir,
            ]
        )
        == 0
    )
    assert (
        collect_by_key(OutputFolder(spark, rerun_dir).latest().read("alerts"), "row_id")
        == alerts
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [([7], 7), (range(9), 0), (range(10), 1), ([0, *[3] * 19], 3)],
)
def test_selects_highest_threshold_meeting_target_recall(spark, scores, expected):
    scores_df = create_local_table(spark, zip(scores), "score double")
    assert cascade.find_threshold_for_recall(scores_df, Fraction(9, 10)) == expected


@pytest.mark.parametrize("n_frauds", [1, 20])
def test_emits_alerts_with_single_fraud_or_perfect_first_stage(spark, output, n_frauds):
    frauds = (transaction(n, amt=900.0, is_fraud=1) for n in range(n_frauds))
    df = make_dataframe(spark, [*frauds, *map(transaction, range(100, 140))])
    with output.new_version() as run:
        decisions_df = screening.train_and_screen(
            {"train": df, "test": df}, run, FAST_SETTINGS
        )
    assert decisions_df.count() == n_frauds + 40
    assert set(collect_by_key(run.read("alerts"), "row_id")) == set(range(n_frauds))


def test_training_requires_both_classes(spark, output):
    df = make_dataframe(spark, map(transaction, range(3)))
    with pytest.raises(
        TrainingDataError, match="0 frauds and 3"
    ), output.new_version() as run:
        screening.train_and_screen({"train": df, "test": df}, run)
