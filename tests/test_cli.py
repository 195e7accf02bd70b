"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from swipesift.catalogue import QUERIES
from swipesift.cli import COMMANDS, main
from swipesift.modelling.inputs import ModelInputs
from swipesift.plans import feedback, ingestion, stages
from swipesift.plans.feature_store import CardFeatureTable
from swipesift.sources.versions import OutputFolder
from swipesift.streaming.spending import OutlierAlerts
from tests import quick_models


def _run(command, **options):
    return main([command, *(f"--{name}={value}" for name, value in options.items())])


def _raw_file_paths(data_dir):
    return {split: f"{data_dir}/txn_{split}.parquet" for split in ("train", "test")}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_command_help_lists_options(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out


def test_list_queries_prints_every_query_with_description(capsys):
    assert main(["list-queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_missing_input_reports_single_line_error(spark, tmp_path, capsys):
    assert (
        _run("transform", processed=tmp_path / "absent", output=tmp_path / "out") == 1
    )
    assert capsys.readouterr().err == (
        f"swipesift: {tmp_path}/absent holds no finished output; run the job that writes it.\n"
    )
    assert not (tmp_path / "out").exists()


def test_stages_read_upstream_output_directories(spark, small_dir, tmp_path, capsys):
    raw_paths = _raw_file_paths(small_dir)
    assert _run("prepare", **raw_paths, output=tmp_path / "processed", ratio=5) == 0
    assert (
        _run("transform", processed=tmp_path / "processed", output=tmp_path / "inputs")
        == 0
    )
    inputs = ModelInputs.load(OutputFolder(spark, str(tmp_path / "inputs")).latest())
    with OutputFolder(spark, str(tmp_path / "trained")).new_version() as version:
        stages.train(inputs, version, [quick_models.FOREST])

    assert (
        _run(
            "export",
            results=tmp_path / "processed",
            item="test",
            output=tmp_path / "csv",
        )
        == 0
    )
    csv_path = capsys.readouterr().out.strip()
    assert (
        _run(
            "score",
            source=csv_path,
            results=tmp_path / "trained",
            output=tmp_path / "out",
        )
        == 0
    )
    scores_df = OutputFolder(spark, str(tmp_path / "out")).latest().read("scores")
    assert scores_df.count() == pq.read_metadata(raw_paths["test"]).num_rows


def test_maintenance_commands_update_stored_tables(spark, awkward_dir, tmp_path):
    train_path = _raw_file_paths(awkward_dir)["train"]
    reviews_path = f"{awkward_dir}/fraud_reviews.parquet"
    ingest_dir, labels_dir, features_dir = (
        str(tmp_path / name) for name in ("lines", "labels", "cards")
    )
    assert (
        _run("ingest", source=f"{awkward_dir}/csv_lines.parquet", output=ingest_dir)
        == 0
    )
    assert (
        _run(
            "merge-verdicts", train=train_path, reviews=reviews_path, output=labels_dir
        )
        == 0
    )
    assert (
        _run(
            "refresh-features", source=train_path, delivery="first", output=features_dir
        )
        == 0
    )
    assert not ingestion.quarantined(OutputFolder(spark, ingest_dir)).isEmpty()
    assert (
        not feedback.ReviewedTable(spark, labels_dir)
        .labels()
        .where("changed")
        .isEmpty()
    )
    assert CardFeatureTable(OutputFolder(spark, features_dir)).deliveries() == ["first"]


def test_outlier_stream_requires_card_history(spark, awkward_dir, tmp_path):
    options = {
        "job": "outlier-alerts",
        "source": f"{awkward_dir}/txn_feed.parquet",
        "output": tmp_path,
    }
    assert _run("stream", **options) == 1
    assert _run("stream", **options, train=f"{awkward_dir}/txn_train.parquet") == 0
    assert not OutlierAlerts(spark, str(tmp_path)).result().isEmpty()


def test_rerun_replaces_drift_report(small_dir, output):
    raw_paths = _raw_file_paths(small_dir)
    for test_path in raw_paths.values():
        assert (
            _run("drift", train=raw_paths["train"], test=test_path, output=output.root)
            == 0
        )
        periods = output.latest().read("drift").where("feature = 'amt'").collect()
        assert sum(row.n for row in periods) == pq.read_metadata(test_path).num_rows


def test_query_command_writes_result_table(small_dir, output):
    assert (
        _run("query", name="fraud_rate_by_weekday", data=small_dir, output=output.root)
        == 0
    )
    assert output.latest().read("result").count() == 7
