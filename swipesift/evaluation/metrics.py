"""Confusion matrix counts, classification metrics and model selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesift.evaluation.curves import roc_auc, threshold_counts
from swipesift.functions.labels import is_fraud, is_legit
from swipesift.functions.numeric import ratio_or_zero
from swipesift.operators.frames import create_local_table

# A score above this predicts fraud; a score equal to it does not.
DECISION_THRESHOLD = 0.5

CONFUSION = ("tp", "fp", "tn", "fn")
RATES = ("accuracy", "precision", "recall", "f1")
METRICS = (*RATES, "auc")

# Tie-break order for models with equal metrics; earlier entries are preferred.
MODEL_PREFERENCE = (
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
    "weighted_boosting",
)


def predicts_fraud(score_column: str = "score") -> Column:
    """Return true where the score is above the decision threshold."""
    return F.col(score_column) > DECISION_THRESHOLD


def confusion_counts() -> list[Column]:
    """Return aggregates for tp, fp, tn and fn, ignoring rows with a null score or label."""
    flagged = predicts_fraud()
    fraud = is_fraud("label")
    legit = is_legit("label")
    conditions = (flagged & fraud, flagged & legit, ~flagged & legit, ~flagged & fraud)
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION, conditions)
    ]


def with_rates(confusion_df: DataFrame) -> DataFrame:
    """Add the `RATES` columns for the fraud class, using 0 where the denominator is 0."""
    tp, fp, tn, fn = map(F.col, CONFUSION)
    return confusion_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + tn + fn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def false_alarm_rate() -> Column:
    """Return the false positive rate: the fraction of legitimate rows flagged as fraud."""
    return ratio_or_zero(F.col("fp"), F.col("fp") + F.col("tn"))


def metrics_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n`, the confusion counts and `METRICS` per key from `threshold_counts` output."""
    flagged = predicts_fraud("threshold")
    n_frauds = F.col("n_frauds")
    n_legit = F.col("n_legit")
    cases = (
        (flagged, n_frauds),
        (flagged, n_legit),
        (~flagged, n_legit),
        (~flagged, n_frauds),
    )
    sums = (
        F.sum(F.when(condition, n_rows).otherwise(0)) for condition, n_rows in cases
    )
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum(n_frauds + n_legit).alias("n"),
        *(total.alias(name) for name, total in zip(CONFUSION, sums)),
        roc_auc().alias("auc"),
    )
    return with_rates(totals_df).select(*keys, "n", *CONFUSION, *METRICS)


def classification_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n`, the confusion counts and `METRICS` per key from scored rows."""
    return metrics_from_counts(threshold_counts(scored_df, keys), keys)


def holdout_report(counts_df: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Return one row per name with its holdout row count, fraud count and metrics."""
    names_df = create_local_table(counts_df.sparkSession, zip(names), f"{key} string")
    report_df = names_df.join(metrics_from_counts(counts_df, [key]), key, "left")
    report_df = report_df.fillna(0, ["n", *CONFUSION, *RATES])
    n_frauds = (F.col("tp") + F.col("fn")).alias("n_frauds")
    return report_df.select(
        key, F.col("n").alias("n_test"), n_frauds, *CONFUSION, *METRICS
    )


def mean_metrics(names: Sequence[str] = METRICS) -> list[Column]:
    """Return `mean_NAME` aggregates that average each metric across folds, ignoring nulls."""
    return [F.avg(name).alias(f"mean_{name}") for name in names]


def model_rank_order(metric: Column) -> list[Column]:
    """Return the model sort order: `metric` descending, then `MODEL_PREFERENCE`, then name."""
    preference_rank = F.array_position(F.lit(list(MODEL_PREFERENCE)), F.col("model"))
    return [
        metric.desc_nulls_last(),
        F.nullif(preference_rank, F.lit(0)).asc_nulls_last(),
        F.asc("model"),
    ]


def with_best_model_flag(metrics_df: DataFrame, metric: Column) -> DataFrame:
    """Add `is_best`, true only for the top-ranked model. Expects one row per model."""
    rank = F.row_number().over(Window.orderBy(model_rank_order(metric)))
    return metrics_df.withColumn("is_best", rank == 1)


def best_model(metrics_df: DataFrame) -> DataFrame:
    """Return the row with the highest F1, adding recall, precision and FPR as percentages."""
    best_df = metrics_df.orderBy(model_rank_order(F.col("f1"))).limit(1)
    return best_df.withColumns(
        {
            "recall_pct": 100 * F.col("recall"),
            "precision_pct": 100 * F.col("precision"),
            "fpr_pct": 100 * false_alarm_rate(),
        }
    )
