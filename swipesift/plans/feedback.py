"""Merge late-arriving analyst verdicts into the training labels and retrain on them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.evaluation import curves, metrics
from swipesift.features.card_history import with_all_features
from swipesift.features.layouts import STANDARD
from swipesift.functions.labels import LABEL, is_labelled
from swipesift.modelling.balancing import SEED, ClassCounts
from swipesift.modelling.classifiers import Classifier, WeightedBoosting
from swipesift.modelling.inputs import ModelInputs
from swipesift.modelling.training import to_score_log, train_models
from swipesift.operators.frames import create_local_table, union_with_source
from swipesift.operators.lookup import lookup_join, semi_join
from swipesift.session import run_concurrently_as_list, run_concurrently
from swipesift.sources.keyed_tables import KeyedTable
from swipesift.sources.versions import OutputFolder, OutputVersion
from swipesift.sources.workspace import materialize


class ReviewedTable:
    """A persisted copy of the training table, with labels updated from the latest verdicts.

    Each row stores its original label as `old_label`, plus the timestamp and ID of the applied
    review. Merges are therefore idempotent and independent of review order and batching.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.transactions = KeyedTable(
            OutputFolder(spark, f"{base_path}/transactions"), ["row_id"]
        )
        self.unmatched = KeyedTable(
            OutputFolder(spark, f"{base_path}/unmatched"), ["review_id"]
        )

    def start_from(self, train_df: DataFrame) -> None:
        """Initialize the table with the training rows as unreviewed, unless it already exists."""
        if not self.transactions.exists():
            review_defaults = {
                "old_label": F.col(LABEL),
                "reviewed_at": F.lit(None).cast("timestamp_ntz"),
                "review_id": F.lit(None).cast("long"),
            }
            self.transactions.upsert(train_df.withColumns(review_defaults))

    def merge(self, reviews: DataFrame) -> None:
        """Update rows that have a newer verdict, and store unmatched reviews separately."""
        verdicts_df = materialize(_get_latest_verdicts(reviews), "latest-verdicts")
        existing_df = self.transactions.read()
        matched_df = lookup_join(
            existing_df, verdicts_df, ["row_id"], spread_by="row_id"
        ).where("is_reviewed")
        matched_df = materialize(matched_df, "reviewed-rows")

        incoming_version = F.struct("latest_at", "latest_id")
        current_version = F.struct("reviewed_at", "review_id")
        is_newer = F.isnotnull("verdict") & (
            F.isnull("review_id") | (incoming_version > current_version)
        )
        source_columns = {
            LABEL: "verdict",
            "reviewed_at": "latest_at",
            "review_id": "latest_id",
        }
        columns = (
            F.col(source_columns.get(name, name)).alias(name)
            for name in existing_df.columns
        )
        self.transactions.upsert(matched_df.where(is_newer).select(*columns))

        unmatched_ids = verdicts_df.select("row_id").join(
            matched_df, "row_id", "left_anti"
        )
        self.unmatched.upsert(
            semi_join(reviews, unmatched_ids, spread_by="review_id").distinct()
        )

    def labels(self) -> DataFrame:
        """Return each row's original and current label, applied review ID and `changed` flag."""
        is_changed = ~F.col(LABEL).eqNullSafe(F.col("old_label"))
        df = self.transactions.read()
        return df.select(
            "row_id", "old_label", LABEL, "review_id", is_changed.alias("changed")
        )


def retrain(
    reviewed_table: ReviewedTable,
    raw_test_df: DataFrame,
    output: OutputVersion,
    classifier: Classifier = WeightedBoosting(),
    seed: int = SEED,
) -> DataFrame:
    """Train, save and compare models using the labels from `before` and `after` the reviews."""
    variants = {"before": F.col("old_label"), "after": F.col(LABEL)}

    def build_training_inputs() -> dict[str, ModelInputs]:
        df = reviewed_table.transactions.read().withColumns(variants)
        # The table is merge-on-read, so materialize it to avoid repeating the merge on every pass.
        df = materialize(df.select(*raw_test_df.columns, *variants), "labelled")
        return ModelInputs.of_each_labelling(df, list(variants), seed=seed)

    def build_holdout_set() -> DataFrame:
        df = with_all_features(raw_test_df).where(is_labelled())
        return materialize(
            df.select("row_id", LABEL, *STANDARD.source_columns), "hold-out"
        )

    inputs_by_variant, test_df = run_concurrently_as_list(
        output.spark, build_training_inputs, build_holdout_set
    )

    def train_and_score(variant: str) -> tuple[ClassCounts, DataFrame]:
        inputs = inputs_by_variant[variant]
        [model] = train_models(inputs, [classifier], seed)
        model.save(output.path(f"models/{variant}"))
        return ClassCounts.of(inputs.splits["train"]), to_score_log(
            model.score(test_df)
        )

    results = run_concurrently(
        output.spark, {name: partial(train_and_score, name) for name in variants}
    )
    sizes = [
        (variant, counts.frauds, counts.total)
        for variant, (counts, _) in results.items()
    ]
    scores_df = union_with_source(
        {variant: scored_df for variant, (_, scored_df) in results.items()}, "variant"
    )
    sizes_df = create_local_table(
        output.spark, sizes, "variant string, train_frauds bigint, fit_rows bigint"
    )
    counts = curves.threshold_counts(scores_df, ["variant"])
    metrics_df = metrics.holdout_report(counts, "variant", list(variants)).drop(
        "accuracy"
    )
    return output.report("comparison", sizes_df.join(metrics_df, "variant"))


def _get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a verdict for each reviewed row, or nulls if there is none."""
    decided_review = F.when(
        F.isnotnull("verdict"), F.struct("reviewed_at", "review_id", "verdict")
    )
    latest_review = F.max(decided_review)
    return reviews.groupBy("row_id").agg(
        latest_review["reviewed_at"].alias("latest_at"),
        latest_review["review_id"].alias("latest_id"),
        latest_review["verdict"].alias("verdict"),
        F.lit(True).alias("is_reviewed"),
    )
