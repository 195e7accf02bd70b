"""Job entry points. Each query takes a Spark session and the path to a data directory.

Jobs write to `output_dir` (the shared workspace by default) and return their main table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.features.card_history import VELOCITY_COLUMNS
from swipesift.features.layouts import STANDARD
from swipesift.features.scaler import scaled_name
from swipesift.features.spending import ZSCORE_COLUMNS
from swipesift.features.vocabulary import slot_name
from swipesift.functions.labels import LABEL
from swipesift.modelling.classifiers import Forest
from swipesift.modelling.inputs import ModelInputs
from swipesift.modelling.training import train_models
from swipesift.operators.frames import union_with_source
from swipesift.plans import (
    exploration,
    feedback,
    ingestion,
    publishing,
    scoring,
    screening,
    stages,
    studies,
)
from swipesift.plans.feature_store import CardFeatureTable
from swipesift.sources.csv_files import write_csv
from swipesift.sources.schemas import TRANSACTIONS
from swipesift.sources.tables import (
    read_input,
    read_splits,
    read_table,
    read_train,
    split_paths,
)
from swipesift.sources.versions import start_run, resolve_output_folder
from swipesift.sources.workspace import new_scratch_path


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines and return each with its status and, if valid, its parsed fields."""
    store = resolve_output_folder(spark, output_dir, "ingested")
    return ingestion.ingest(read_table(spark, data_dir, "csv_lines"), store)


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training set as CSV files with headers and read them back losslessly."""
    csv_dir = f"{output_dir or new_scratch_path(spark, 'export')}/transactions.csv"
    write_csv(read_train(spark, data_dir), csv_dir)
    return read_input(spark, csv_dir, TRANSACTIONS)


def exploratory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 21 exploratory tables for the raw data and return their names and sizes."""
    with start_run(spark, output_dir, "report") as run:
        return exploration.write_report(read_splits(spark, data_dir), run)


def prepare_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the processed tables and return each row's features and `kept` sampling flag."""
    with start_run(spark, output_dir, "processed") as run:
        prepared_df = stages.prepare(read_splits(spark, data_dir), run)
    time_cols = [
        "transaction_timestamp",
        "hour_of_day",
        "day_of_week",
        "month",
        "unix_time",
    ]
    digit_cols = ["amt_str", "first_digit", "last_digit"]
    feature_cols = [
        *time_cols,
        "distance_km",
        *digit_cols,
        *VELOCITY_COLUMNS,
        *ZSCORE_COLUMNS,
        "idade",
    ]
    return prepared_df.select(
        "split", "row_id", "cc_num", "amt", LABEL, *feature_cols, "kept"
    )


def transform_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write model inputs for all rows and return their scaled columns and one-hot indices."""
    with start_run(spark, None, "processed") as processed:
        stages.prepare(read_splits(spark, data_dir), processed, ratio=None)
    with start_run(spark, output_dir, "transformed") as run:
        inputs = stages.transform(processed, run)
    return union_with_source(inputs.splits, "split").select(
        "split",
        "row_id",
        LABEL,
        *map(scaled_name, STANDARD.scaled),
        *map(slot_name, STANDARD.one_hot),
        F.lit(inputs.encoder.n_inputs).alias("n_inputs"),
    )


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the four classifiers. Return hold-out metrics with the best model flagged."""
    inputs = _load_saved_inputs(spark, data_dir)
    with start_run(spark, output_dir, "trained") as run:
        return stages.train(inputs, run)


def run_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the full pipeline and return a one-row summary of the best model."""
    root = resolve_output_folder(spark, output_dir, "end-to-end").root
    return stages.run_all(spark, split_paths(spark, data_dir), root).summary()


def build_unscaled_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unscaled model inputs and return the matrix for all labelled rows, sampled or not."""
    with start_run(spark, output_dir, "unscaled") as run:
        _, matrix = studies.build_matrix(read_splits(spark, data_dir), run)
    return matrix


def compare_unscaled_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the study's four baselines on unscaled inputs and return their hold-out metrics."""
    inputs = _get_unscaled_inputs(spark, data_dir)
    with start_run(spark, output_dir, "baselines") as run:
        return stages.train(inputs, run, studies.STUDY_CLASSIFIERS)


def tune_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the gradient-boosted model with cross-validation and compare it with the baseline."""
    inputs = _get_unscaled_inputs(spark, data_dir)
    with start_run(spark, output_dir, "study") as run:
        return studies.tune_and_compare(inputs, run)


def score_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then reload it and score every hold-out row."""
    raw_splits = read_splits(spark, data_dir)
    [model] = train_models(ModelInputs.of_undersample(raw_splits["train"]), [Forest()])
    with start_run(spark, output_dir, "scored") as run:
        model.save(run.path("model"))
        return scoring.score_file(
            raw_splits["test"].drop(LABEL), run.path("model"), run
        )


def two_stage_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen the hold-out set for high recall, then filter false positives with a second model."""
    with start_run(spark, output_dir, "screened") as run:
        decisions = screening.train_and_screen(read_splits(spark, data_dir), run)
    outcome_cols = ["screen_score", "threshold", "second_score", "decision"]
    return decisions.select("row_id", F.col(LABEL).alias("label"), *outcome_cols)


def export_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the study's tuned gradient-boosted model and publish it as a table of tree nodes."""
    with start_run(spark, output_dir, "trees") as run:
        return publishing.publish_trees(read_train(spark, data_dir), run)


def merge_review_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge analyst verdicts into a stored copy of the training table and return its labels."""
    return _reviewed(spark, data_dir, output_dir).labels()


def retrain_with_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare gradient-boosted models trained on the original and corrected labels."""
    reviewed_table = _reviewed(spark, data_dir, None)
    with start_run(spark, output_dir, "retrained") as run:
        return feedback.retrain(
            reviewed_table, read_table(spark, data_dir, "txn_test"), run
        )


def refresh_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store card features for the training set, then merge in the hold-out set as a new batch."""
    table = CardFeatureTable(resolve_output_folder(spark, output_dir, "card-features"))
    for split, transactions in read_splits(spark, data_dir).items():
        table.merge(split, transactions)
    features_df = table.read().select(
        "split", "row_id", *VELOCITY_COLUMNS, *ZSCORE_COLUMNS
    )
    return features_df.drop("prev_lat", "prev_long")


def _load_saved_inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    with start_run(spark, None, "processed") as processed:
        stages.prepare(read_splits(spark, data_dir), processed)
    with start_run(spark, None, "transformed") as run:
        stages.transform(processed, run)
    return ModelInputs.load(run)


def _get_unscaled_inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    with start_run(spark, None, "unscaled") as run:
        inputs, _ = studies.build_matrix(
            read_splits(spark, data_dir), run, only_kept=True
        )
    return inputs


def _reviewed(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> feedback.ReviewedTable:
    reviewed_table = feedback.ReviewedTable(
        spark, resolve_output_folder(spark, output_dir, "reviewed").root
    )
    reviewed_table.start_from(read_train(spark, data_dir))
    reviewed_table.merge(read_table(spark, data_dir, "fraud_reviews"))
    return reviewed_table
