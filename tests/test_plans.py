"""Tests for multi-stage pipelines: outputs, idempotency and crash recovery."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from swipesift.analysis import duckdb_sql as analysis_sql
from swipesift.catalogue import QUERIES
from swipesift.errors import InputError
from swipesift.features import duckdb_sql as features_sql
from swipesift.modelling.balancing import ClassCounts
from swipesift.modelling.fraud_model import FraudModel
from swipesift.modelling.inputs import ModelInputs
from swipesift.operators.frames import create_local_table
from swipesift.plans import duckdb_sql, feedback, ingestion, queries, stages
from swipesift.plans.feature_store import CardFeatureTable
from swipesift.sources import files
from swipesift.sources.tables import read_splits, read_table, read_train, split_paths
from swipesift.sources.versions import OutputFolder
from tests import quick_models
from tests.made_up import VALID_CSV_LINE
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    collect_by_key,
    pairwise_roc_auc,
    run_sql,
    stop,
)


@pytest.fixture(scope="module")
def finished(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("stages"))
    return stages.run_all(
        spark, split_paths(spark, sample_dir), output_dir, quick_models.CLASSIFIERS
    )


def _split_features_sql(age_year):
    row_features_sql = features_sql.row_features(features_sql.BOTH_SPLITS, age_year)
    return features_sql.card_features(row_features_sql, within="split, cc_num")


def _assert_undersampled(df, label_col):
    counts = ClassCounts.of(df.where("split = 'train'"), label_col)
    sampled_df = df.where("split = 'train' AND kept")
    assert ClassCounts.of(sampled_df, label_col) == (
        counts.frauds,
        min(10 * counts.frauds, counts.legit),
    )
    assert sampled_df.where(F.isnull(label_col)).isEmpty()
    assert df.where("kept IS NULL OR split = 'test' AND NOT kept").isEmpty()


def test_ingestion_is_incremental_and_idempotent(spark, tmp_path, output):
    # The malformed lines and the invalid header are synthetic test data.
    landing_dir = tmp_path / "delivery"
    header = ingestion.EXPECTED_HEADER
    landing_dir.mkdir()
    with pytest.raises(InputError, match="no files"):
        ingestion.read_delivery(spark, str(landing_dir))
    lines_by_file = {
        "a.csv": [header, VALID_CSV_LINE, "", VALID_CSV_LINE],
        "b.csv": [
            header,
            '1,"open',
            VALID_CSV_LINE,
            VALID_CSV_LINE.replace("1.5", "$1"),
            "1,2",
        ],
        "c.csv": ["id,time", VALID_CSV_LINE],
    }
    for name, lines in [*lines_by_file.items(), ("a.csv", lines_by_file["a.csv"])]:
        (landing_dir / name).write_text("\n".join(lines))
        ingestion.ingest(ingestion.read_delivery(spark, str(landing_dir)), output)

    accepted_df = ingestion.accepted(output).select("file_name", "line_no", "amt")
    assert sorted(accepted_df.collect()) == [
        ("a.csv", 2, 1.5),
        ("a.csv", 4, 1.5),
        ("b.csv", 3, 1.5),
    ]
    assert sorted(ingestion.quarantined(output).collect()) == [
        ("b.csv", 2, "bad_line", "the quoting is broken", '1,"open'),
        ("b.csv", 4, "bad_line", "amt is not valid", lines_by_file["b.csv"][3]),
        ("b.csv", 5, "bad_line", "there are not 17 fields", "1,2"),
        (
            "c.csv",
            2,
            "bad_file",
            "the file's header is missing or different",
            VALID_CSV_LINE,
        ),
    ]
    expected_counts = [("a.csv", 2, 0, 0), ("b.csv", 1, 3, 0), ("c.csv", 0, 0, 1)]
    assert sorted(output.read_all("files").collect()) == expected_counts


def test_reingests_corrected_appended_or_replaced_file(spark, tmp_path, output):
    def ingest_and_get_amounts(header, *amounts):
        lines = [header, *(VALID_CSV_LINE.replace("1.5", amount) for amount in amounts)]
        (tmp_path / "delivery" / "a.csv").write_text("\n".join(lines))
        validated_df = ingestion.ingest(
            ingestion.read_delivery(spark, f"{tmp_path}/delivery"), output
        )
        assert validated_df.count() == len(amounts)
        return sorted(row.amt for row in ingestion.accepted(output).collect())

    # The invalid header and the malformed amount are synthetic test data.
    (tmp_path / "delivery").mkdir()
    header = ingestion.EXPECTED_HEADER
    assert ingest_and_get_amounts(header) == []
    assert output.latest().read("files").collect() == [("a.csv", 0, 0, 0)]
    assert ingest_and_get_amounts("id,time", "1", "2") == []
    assert ingest_and_get_amounts(header, "$", "1", "2") == [1, 2]
    assert ingest_and_get_amounts(header, "1", "2", "2", "3") == [1, 2, 2, 3]
    assert ingest_and_get_amounts(header, "1", "2", "2", "3") == [1, 2, 2, 3]
    assert ingest_and_get_amounts(header, "4") == [1, 2, 2, 3, 4]


def test_report_sections_match_individual_queries(spark, awkward_dir, output):
    sections = collect_by_key(
        queries.exploratory_report(spark, awkward_dir, output.root), "section"
    )
    assert len(sections) == 21
    for name, section in sections.items():
        sql = getattr(analysis_sql, name.upper(), None)
        expected = (
            run_sql(sql, awkward_dir)
            if sql
            else QUERIES[name](spark, awkward_dir).toArrow()
        )
        assert_same_table(output.latest().read(name).toArrow(), expected)
        assert (section.n_rows, section.n_columns) == expected.shape


@pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "uniform_dir", "empty_dir"]
)
def test_prepare_data_derives_features_per_split_and_writes_sampled_rows(
    spark, request, folder, output
):
    data_dir = request.getfixturevalue(folder)
    df = queries.prepare_data(spark, data_dir, output.root)
    expected = run_sql(f"FROM {_split_features_sql(2023)}", data_dir)
    assert_same_table(
        df.drop("kept").toArrow(), expected.select(df.drop("kept").columns)
    )
    _assert_undersampled(df, "is_fraud")
    for split, raw_df in read_splits(spark, data_dir).items():
        written_df = output.latest().read(split)
        sampled_df = df.where(f"split = '{split}' AND kept").drop("split", "kept")
        assert written_df.columns[:17] == raw_df.columns
        assert_same_table(
            written_df.select(sampled_df.columns).toArrow(), sampled_df.toArrow()
        )


@pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "uniform_dir", "empty_dir"]
)
def test_unscaled_matrix_uses_vocabulary_of_full_training_set(
    spark, request, folder, output
):
    data_dir = request.getfixturevalue(folder)
    matrix_df = queries.build_unscaled_matrix(spark, data_dir, output.root)
    numeric_casts = ", ".join(
        f'"{name}"::DOUBLE AS "{name}"' for name in matrix_df.columns[3:-2]
    )
    expected_sql = f"""
        WITH levels AS ({features_sql.ONE_HOT_VOCABULARY})
        SELECT split, row_id, is_fraud AS label, {numeric_casts}, (
            SELECT coalesce(string_agg(position, ' ' ORDER BY position), '') FROM levels
            WHERE level IS NOT DISTINCT FROM
                CASE column_name WHEN 'gender' THEN gender WHEN 'job' THEN job ELSE city END
        ) AS hot
        FROM {_split_features_sql(2021)} WHERE is_fraud IN (0, 1)
    """
    actual = matrix_df.drop("kept").withColumn("hot", F.concat_ws(" ", "hot"))
    assert_same_table(actual.toArrow(), run_sql(expected_sql, data_dir))
    _assert_undersampled(matrix_df, "label")
    saved = ModelInputs.load(output.latest())
    assert (
        sum(df.count() for df in saved.splits.values())
        == matrix_df.where("kept").count()
    )


def test_default_models_meet_held_out_metric_thresholds(spark, sample_dir, output):
    summary = queries.run_end_to_end(spark, sample_dir, output.root).first()
    expected_counts = run_sql(
        """SELECT count(*), (SELECT count(*) FROM txn_test), 11 * sum(is_fraud),
            (SELECT count(is_fraud) FROM txn_test), (SELECT sum(is_fraud) FROM txn_test)
        FROM txn_train""",
        sample_dir,
    )
    assert summary[1:6] == tuple(expected_counts.to_pylist()[0].values())
    assert summary.f1 >= 0.3
    assert summary.fpr == summary.fp / (summary.fp + summary.tn)

    training_run = OutputFolder(spark, f"{output.root}/trained").latest()
    metrics = collect_by_key(training_run.read("metrics"), "model")
    assert [name for name, row in metrics.items() if row.is_best] == [summary.model]
    assert summary.f1 == max(row.f1 for row in metrics.values())
    assert metrics.pop("logistic_regression").auc >= 0.8
    assert [row.auc >= 0.9 for row in metrics.values()] == [True] * 3
    assert (
        training_run.read("importances").where("feature = 'amt' AND rank <= 5").count()
        == 3
    )


def test_training_writes_curves_consistent_with_metrics(finished):
    points = finished.trained.read("roc_points").collect()
    for name, row in collect_by_key(finished.trained.read("metrics"), "model").items():
        curve = sorted(
            (point.fpr, point.tpr) for point in points if point.model == name
        )
        area = sum(
            (x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(curve, curve[1:])
        )
        assert area == pytest.approx(row.auc)
        assert finished.trained.has(f"models/{name}")
    assert finished.trained.read("pr_points").count() == len(points)


def test_resumed_run_matches_uninterrupted_run(
    spark, sample_dir, finished, tmp_path, monkeypatch
):
    def run(classifiers=quick_models.CLASSIFIERS):
        return stages.run_all(
            spark, split_paths(spark, sample_dir), str(tmp_path), classifiers
        )

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(FraudModel, "save", stop)
        run()
    monkeypatch.setattr(stages, "prepare", stop)
    monkeypatch.setattr(stages, "transform", stop)
    resumed = run()
    assert_same_table(resumed.summary().toArrow(), finished.summary().toArrow())
    assert run() == resumed
    assert run([quick_models.LOGISTIC]).summary().first().model == "logistic_regression"
    with pytest.raises(SimulatedCrash):
        stages.run_all(spark, split_paths(spark, sample_dir), str(tmp_path), seed=7)


def test_run_with_missing_inputs_fails_before_writing(spark, tmp_path):
    with pytest.raises(
        InputError, match="txn_train.* does not exist.*txn_test.* does not exist"
    ):
        queries.run_end_to_end(spark, str(tmp_path), str(tmp_path / "output"))
    assert list(tmp_path.iterdir()) == []


def test_training_can_be_limited_to_a_feature_list(spark, finished, output):
    selected_df = create_local_table(
        spark, zip(["amt", "hour_of_day"]), "feature string"
    )
    with output.new_version() as run:
        stages.train(
            ModelInputs.load(finished.transformed, selected_df),
            run,
            [quick_models.FOREST],
        )
    assert set(collect_by_key(run.read("importances"), "feature")) == {
        "amt",
        "hour_of_day",
    }


def test_batch_scoring_covers_every_input_row(spark, sample_dir):
    scored = collect_by_key(queries.score_transactions(spark, sample_dir), "row_id")
    rows = read_table(spark, sample_dir, "txn_test").collect()
    assert {key: row[1:3] for key, row in scored.items()} == {
        row.row_id: (row.cc_num, row.amt) for row in rows
    }
    labels, scores = zip(*((row.is_fraud, scored[row.row_id].score) for row in rows))
    assert pairwise_roc_auc(labels, scores) >= 0.8


def test_verdict_merge_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, output
):
    reviews_df = read_table(spark, awkward_dir, "fraud_reviews")
    reviewed = feedback.ReviewedTable(spark, output.root)
    for batch_filter in (
        "day(reviewed_at) = 22",
        "review_id < 250",
        "day(reviewed_at) < 22",
    ):
        reviewed.start_from(read_train(spark, awkward_dir))
        reviewed.merge(reviews_df.where(batch_filter))
    expected = run_sql(duckdb_sql.MERGE_REVIEW_VERDICTS, awkward_dir)
    assert_same_table(reviewed.labels().toArrow(), expected)
    unmatched_sql = (
        "SELECT DISTINCT * FROM fraud_reviews ANTI JOIN txn_train USING (row_id)"
    )
    assert_same_table(
        reviewed.unmatched.read().toArrow(), run_sql(unmatched_sql, awkward_dir)
    )


def test_retraining_uses_corrected_labels_and_saves_both_models(
    spark, awkward_dir, output
):
    labels_df = queries.merge_review_verdicts(
        spark, awkward_dir, f"{output.root}-reviewed"
    )
    reviewed = feedback.ReviewedTable(spark, f"{output.root}-reviewed")
    test_df = read_table(spark, awkward_dir, "txn_test")
    with output.new_version() as run:
        results = collect_by_key(
            feedback.retrain(reviewed, test_df, run, quick_models.FOREST), "variant"
        )
    assert results["before"].train_frauds != results["after"].train_frauds
    for variant, label_col in {"before": "old_label", "after": "is_fraud"}.items():
        counts = ClassCounts.of(labels_df, label_col).undersampled(10)
        held_out = ClassCounts.of(test_df)
        assert results[variant][1:5] == (
            counts.frauds,
            counts.total,
            held_out.total,
            held_out.frauds,
        )
        assert run.has(f"models/{variant}")


def test_feature_table_merge_is_atomic_and_idempotent(
    spark, awkward_dir, output, monkeypatch
):
    splits = read_splits(spark, awkward_dir)
    table = CardFeatureTable(output)
    table.merge("train", splits["train"])
    snapshot = table.read().toArrow()
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(files, "write_json", stop)
        table.merge("test", splits["test"])
    assert_same_table(table.read().toArrow(), snapshot)

    table.merge("test", splits["test"])
    actual = queries.refresh_card_features(spark, awkward_dir, output.root)
    assert table.deliveries() == ["train", "test"]
    assert_same_table(
        actual.toArrow(), run_sql(duckdb_sql.REFRESH_CARD_FEATURES, awkward_dir)
    )


def test_redelivered_batch_upserts_new_and_corrected_rows(spark, awkward_dir, output):
    splits = read_splits(spark, awkward_dir)
    table = CardFeatureTable(output)
    top_card = (
        splits["train"]
        .groupBy("cc_num")
        .count()
        .orderBy(F.desc("count"))
        .first()
        .cc_num
    )
    corrupted_cc_num = F.when(F.col("row_id") % 10 == 0, top_card).otherwise(
        F.col("cc_num")
    )
    table.merge(
        "train",
        splits["train"].where("row_id % 2 = 0").withColumn("cc_num", corrupted_cc_num),
    )
    table.merge("test", splits["test"])
    actual = queries.refresh_card_features(spark, awkward_dir, output.root)
    assert_same_table(
        actual.toArrow(), run_sql(duckdb_sql.REFRESH_CARD_FEATURES, awkward_dir)
    )
    assert output.next_number() == 3
