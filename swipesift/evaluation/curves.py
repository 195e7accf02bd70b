"""Exact ROC and precision-recall curves, AUC metrics and threshold selection.

These are derived from `threshold_counts`, which distributes even a single model's scores
across many tasks.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesift.functions.labels import class_counts, is_labelled
from swipesift.operators.frames import records
from swipesift.operators.lookup import semi_join
from swipesift.operators.tallies import compute_cumulative_counts
from swipesift.sources.workspace import checkpoint

SCREENING_RECALL = Fraction(9, 10)
AUC_TOLERANCE = 0.001

# A double's log-odds lie between -745 and 37, so a model has at most about 200,000 buckets.
BUCKETS_PER_LOG_ODDS = 256


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Return the rows that have both a score and a label."""
    return scored_df.where(F.col("score").isNotNull() & is_labelled("label"))


def threshold_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each class per key and distinct score (`threshold`), ranked descending as `point`.

    `n_frauds` and `n_legit` count rows with exactly this score, `tp` and `fp` count rows at or
    above it, and `n_frauds_total` and `n_legit_total` are the totals for the key.
    """
    counts_df = compute_cumulative_counts(
        filter_valid_scores(scored_df),
        keys,
        "score",
        class_counts("label"),
        descending=True,
    )
    return counts_df.withColumnsRenamed(
        {"score": "threshold", "n_frauds_through": "tp", "n_legit_through": "fp"}
    )


def roc_auc() -> Column:
    """Aggregate threshold counts into ROC AUC: the probability a fraud outranks a legitimate row.

    Ties count as 0.5. The result is null if either class is absent.
    """
    u_statistic = F.sum(F.col("n_legit") * (F.col("tp") - F.col("n_frauds") / 2))
    return F.try_divide(u_statistic, _n_pairs())


def roc_points(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the false and true positive rates at every threshold, starting at (0, 0)."""
    return _build_curve(
        counts_df, keys, fpr=F.try_divide("fp", "n_legit_total"), tpr=_recall()
    )


def precision_recall_points(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision and recall at every threshold, starting at precision 1 and recall 0."""
    return _build_curve(
        counts_df,
        keys,
        precision=_precision(F.col("tp"), F.col("fp")),
        recall=_recall(),
    )


def precision_recall_areas(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute trapezoidal PR AUC, average precision and the no-skill baseline per key."""
    tp, fp, n_frauds, n_legit = map(F.col, ("tp", "fp", "n_frauds", "n_legit"))
    precision = _precision(tp, fp)
    prev_precision = _precision(tp - n_frauds, fp - n_legit)
    return counts_df.groupBy(*keys).agg(
        F.sum(n_frauds + n_legit).alias("n"),
        F.sum(n_frauds).alias("n_frauds"),
        (F.sum(n_frauds) / F.sum(n_frauds + n_legit)).alias("no_skill"),
        F.try_divide(
            F.sum(n_frauds * (precision + prev_precision) / 2), F.sum(n_frauds)
        ).alias("pr_auc"),
        F.try_divide(F.sum(n_frauds * precision), F.sum(n_frauds)).alias(
            "average_precision"
        ),
    )


def operating_points(
    counts_df: DataFrame,
    keys: Sequence[str],
    screening_recall: Fraction = SCREENING_RECALL,
) -> DataFrame:
    """Select the best-F1 and high-recall screening thresholds for each key that has frauds.

    If several thresholds qualify, the highest is selected because it raises the fewest alerts.
    """
    tp = F.col("tp")
    fp = F.col("fp")
    total_frauds = F.col("n_frauds_total")
    f1 = 2 * tp / (tp + fp + total_frauds)
    point = F.struct(
        "threshold",
        tp,
        fp,
        (total_frauds - tp).alias("fn"),
        _precision(tp, fp).alias("precision"),
        _recall().alias("recall"),
        f1.alias("f1"),
    )
    meets_recall = (
        tp * screening_recall.denominator >= total_frauds * screening_recall.numerator
    )
    # Lowering the threshold to add only legitimate rows improves neither F1 nor recall.
    candidates = counts_df.where(F.col("n_frauds") > 0).groupBy(*keys)
    selected_df = candidates.agg(
        F.max_by(point, F.struct(f1, "threshold")).alias("best_f1"),
        F.max(F.when(meets_recall, point)).alias("screening"),
    )
    goals = records(
        {"goal": goal, "point": F.col(goal)} for goal in ("best_f1", "screening")
    )
    return selected_df.select(*keys, goals).select(*keys, "goal", "point.*")


def estimate_roc_auc(
    scored_df: DataFrame, keys: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Compute class counts and ROC AUC within `tolerance` per key, usually in a single scan.

    Scores are counted in narrow log-odds buckets. Only pairs in a bucket with multiple distinct
    scores can be misranked, which bounds the error. Keys whose error bound exceeds `tolerance`
    fall back to the exact computation.
    """
    score = F.col("score")
    n_frauds = F.col("n_frauds")
    n_legit = F.col("n_legit")
    bucket_index = F.floor((F.log(score) - F.log1p(-score)) * BUCKETS_PER_LOG_ODDS)
    bucket = (
        F.when(score <= 0, -(2**31))
        .when(score >= 1, 2**31)
        .otherwise(bucket_index)
        .alias("bucket")
    )
    is_mixed = (F.min(score) < F.max(score)).alias("is_mixed")
    buckets_df = (
        filter_valid_scores(scored_df)
        .groupBy(*keys, bucket)
        .agg(*class_counts("label"), is_mixed)
    )
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("bucket"))

    count_aggs = [F.sum(n_frauds).alias("n_frauds"), F.sum(n_legit).alias("n_legit")]
    auc_aggs = [*count_aggs, roc_auc().alias("auc")]
    max_pair_error = F.sum(
        F.when(F.col("is_mixed"), n_frauds / 2 * n_legit).otherwise(0)
    )
    exceeds_tolerance = (max_pair_error > tolerance * _n_pairs()).alias("too_coarse")
    cumulative_df = buckets_df.withColumn("tp", F.sum(n_frauds).over(descending_window))
    estimates_df = checkpoint(
        cumulative_df.groupBy(*keys).agg(*auc_aggs, exceeds_tolerance)
    )

    within_tolerance_df = estimates_df.where(~F.col("too_coarse")).drop("too_coarse")
    fallback_keys_df = estimates_df.where("too_coarse").select(*keys)
    if fallback_keys_df.isEmpty():
        return within_tolerance_df
    fallback_df = semi_join(
        scored_df, fallback_keys_df, spread_by=F.struct(*scored_df.columns)
    )
    return within_tolerance_df.unionByName(
        threshold_counts(fallback_df, keys).groupBy(*keys).agg(*auc_aggs)
    )


def _build_curve(
    counts_df: DataFrame, keys: Sequence[str], **axes: Column
) -> DataFrame:
    """Add a start point for each key and compute the `axes` columns from the counts."""
    start_flags = F.when(F.col("point") == 1, F.lit([True, False])).otherwise(
        F.lit([False])
    )
    start = {"point": 0, "threshold": None, "tp": 0, "fp": 0}
    points_df = counts_df.withColumn("is_start", F.explode(start_flags)).withColumns(
        {
            name: F.when(F.col("is_start"), value).otherwise(F.col(name))
            for name, value in start.items()
        }
    )
    return points_df.select(
        *keys, *start, *(axis.alias(name) for name, axis in axes.items())
    )


def _precision(tp: Column, fp: Column) -> Column:
    return F.coalesce(F.try_divide(tp, tp + fp), F.lit(1.0))


def _recall() -> Column:
    return F.try_divide("tp", "n_frauds_total")


def _n_pairs() -> Column:
    return F.sum("n_frauds").cast("double") * F.sum("n_legit")
