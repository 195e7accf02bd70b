"""Two-stage fraud detection, from raw files to alerts for analyst review."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.evaluation import metrics
from swipesift.features.card_history import with_all_features
from swipesift.functions.labels import LABEL
from swipesift.modelling.balancing import SEED
from swipesift.modelling.cascade import Cascade, CascadeSettings
from swipesift.operators.frames import records
from swipesift.sources.versions import OutputVersion

# Decisions that count as a positive prediction after each stage.
_FLAGGED_DECISIONS_BY_STAGE = {"screen": ("alert", "cleared"), "second": ("alert",)}

# Transaction columns shown to analysts.
_REVIEW_COLUMNS = ("row_id", "trans_date_trans_time", "cc_num", "category", "amt")


def train_and_screen(
    raw_splits: Mapping[str, DataFrame],
    run: OutputVersion,
    settings: CascadeSettings = CascadeSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Fit the `cascade` on `train` and save it, then reload it to classify every `test` row.

    Writes `alerts` and the `stages` report, and returns the `decisions` table.
    """
    features_df = with_all_features(raw_splits["train"], settings.layout.age_as_of)
    Cascade.fit(features_df, settings, seed).save(run.path("cascade"))
    decisions = screen_file(raw_splits["test"], run.path("cascade"), run)
    run.report("stages", build_stage_report(decisions))
    return decisions


def screen_file(raw_df: DataFrame, cascade_dir: str, run: OutputVersion) -> DataFrame:
    """Write and return `decisions` for all input rows, and write `alerts` as a separate table.

    The label column, if present, is passed through and does not affect the decisions.
    """
    cascade = Cascade.load(run.spark, cascade_dir)
    layout = cascade.screen.encoder.layout
    output_cols = [name for name in raw_df.columns if name in (*_REVIEW_COLUMNS, LABEL)]
    model_only_cols = [
        name for name in layout.source_columns if name not in output_cols
    ]
    features_df = with_all_features(raw_df, layout.age_as_of).select(
        *output_cols, *model_only_cols
    )
    decisions = run.write(
        "decisions", cascade.decide(features_df).drop(*model_only_cols)
    )
    run.write(
        "alerts", decisions.where(F.col("decision") == "alert").drop(LABEL, "decision")
    )
    return decisions


def build_stage_report(decisions: DataFrame) -> DataFrame:
    """Compute precision, recall and false positives on the labelled rows after each stage."""
    stage_predictions = records(
        {
            "stage": stage,
            "score": F.col("decision").isin(*flagged_decisions).cast("double"),
        }
        for stage, flagged_decisions in _FLAGGED_DECISIONS_BY_STAGE.items()
    )
    by_stage = decisions.select(F.col(LABEL).alias("label"), stage_predictions).groupBy(
        "stage"
    )
    return metrics.with_rates(by_stage.agg(*metrics.confusion_counts())).select(
        "stage",
        "precision",
        "recall",
        F.col("tp").alias("frauds_found"),
        F.col("fp").alias("false_alarms"),
        metrics.false_alarm_rate().alias("false_alarm_rate"),
    )
