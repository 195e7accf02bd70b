"""Evaluation queries over score logs. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from swipesift.evaluation import curves, metrics, trials
from swipesift.sources.tables import read_table
from swipesift.sources.versions import start_run

_PER_MODEL = ["model"]


def _read_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(read_table(spark, data_dir, "score_log"), _PER_MODEL)


def _read_trials(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trial_scores"), read_table(
        spark, data_dir, "trial_params"
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each model's confusion counts, classification metrics and exact ROC AUC."""
    metrics_df = metrics.metrics_from_counts(
        _read_threshold_counts(spark, data_dir), _PER_MODEL
    )
    with start_run(spark, output_dir, "model-comparison") as run:
        return run.report("metrics", metrics_df)


def best_model_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the best model's metrics, including recall and false positive rate."""
    metrics_df = metrics.metrics_from_counts(
        _read_threshold_counts(spark, data_dir), _PER_MODEL
    )
    with start_run(spark, output_dir, "best-model") as run:
        return run.report("best_model", metrics.best_model(metrics_df))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve, with a point at every distinct score."""
    return curves.roc_points(_read_threshold_counts(spark, data_dir), _PER_MODEL)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall curve, with a point at every distinct score."""
    return curves.precision_recall_points(
        _read_threshold_counts(spark, data_dir), _PER_MODEL
    )


def pr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's PR AUC, average precision and no-skill baseline."""
    return curves.precision_recall_areas(
        _read_threshold_counts(spark, data_dir), _PER_MODEL
    )


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's thresholds for the best F1 and for screening at 90% recall."""
    return curves.operating_points(_read_threshold_counts(spark, data_dir), _PER_MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC within 0.001, usually without shuffling its scores."""
    return curves.estimate_roc_auc(read_table(spark, data_dir, "score_log"), _PER_MODEL)


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten candidates from a logged hyperparameter search."""
    return trials.select_top_candidates(*_read_trials(spark, data_dir))


def select_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's best candidate and write the overall best with its hyperparameters."""
    with start_run(spark, output_dir, "final-model") as run:
        finalists_df = run.write(
            "finalists", trials.finalists(*_read_trials(spark, data_dir))
        )
        run.report("final_model", finalists_df.where("is_best").drop("is_best"))
    return finalists_df
