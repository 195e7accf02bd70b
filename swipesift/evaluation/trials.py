"""Rank hyperparameter search candidates from their logged validation scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipesift.evaluation import metrics
from swipesift.operators.lookup import lookup_join
from swipesift.sources.workspace import checkpoint

LISTED_CANDIDATES = 10

# Round mean F1 before comparing so that floating-point summation order cannot break a tie.
COMPARISON_DECIMALS = 9


def select_top_candidates(
    scores_df: DataFrame, params_df: DataFrame, per_model: int = LISTED_CANDIDATES
) -> DataFrame:
    """Return each model's top candidates by mean F1 across folds; ties share a rank.

    A candidate with any null score is treated as failed: its F1 is null and it ranks last.
    """
    failed = F.bool_or(F.isnull("score")).alias("failed")
    folds_df = scores_df.groupBy("candidate_id", "fold").agg(
        *metrics.confusion_counts(), failed
    )
    all_folds_succeeded = ~F.bool_or("failed")
    by_candidate = metrics.with_rates(folds_df).groupBy("candidate_id")
    candidates_df = by_candidate.agg(
        F.count("*").cast("int").alias("n_folds"),
        F.when(all_folds_succeeded, F.avg("f1")).alias("mean_f1"),
        F.when(all_folds_succeeded, F.stddev_pop("f1")).alias("std_f1"),
    )
    f1_desc = F.round("mean_f1", COMPARISON_DECIMALS).desc_nulls_last()
    model_window = Window.partitionBy("model")
    row_number = F.row_number().over(model_window.orderBy(f1_desc, "candidate_id"))
    ranked_df = params_df.join(candidates_df, "candidate_id").withColumn(
        "place", row_number
    )
    top_df = ranked_df.where(F.col("place") <= per_model).drop("place")
    return top_df.withColumn("rank", F.rank().over(model_window.orderBy(f1_desc)))


def finalists(scores_df: DataFrame, params_df: DataFrame) -> DataFrame:
    """Return each model's best candidate with its mean metrics across folds and `is_best`."""
    best_df = select_top_candidates(scores_df, params_df, per_model=1).where(
        F.col("mean_f1").isNotNull()
    )
    best_df = checkpoint(best_df.select("model", "candidate_id", "params"))
    joined_df = lookup_join(
        scores_df, best_df.drop("params"), ["candidate_id"], spread_by="row_id"
    )
    fold_metrics_df = metrics.classification_metrics(
        joined_df.where(F.col("model").isNotNull()), ["candidate_id", "fold"]
    )
    means_df = fold_metrics_df.groupBy("candidate_id").agg(*metrics.mean_metrics())
    summary_df = best_df.join(means_df, "candidate_id").select(
        *best_df.columns, *means_df.columns[1:]
    )
    return metrics.with_best_model_flag(
        summary_df, F.round("mean_f1", COMPARISON_DECIMALS)
    )
