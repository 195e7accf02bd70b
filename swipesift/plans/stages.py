"""The prepare, transform and train stages, and the pipeline that runs them in order."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.analysis import profile
from swipesift.evaluation import curves, metrics
from swipesift.features import layouts
from swipesift.features.card_history import with_all_features
from swipesift.features.encoder import FeatureEncoder
from swipesift.modelling.balancing import (
    LEGIT_PER_FRAUD,
    SEED,
    ClassCounts,
    Undersample,
)
from swipesift.modelling.classifiers import STANDARD_CLASSIFIERS, Classifier
from swipesift.modelling.fraud_model import rank_feature_importances
from swipesift.modelling.inputs import ModelInputs
from swipesift.modelling.training import score_holdout, train_models
from swipesift.operators.frames import collect_as_local_table, union_with_source
from swipesift.session import run_concurrently_as_list
from swipesift.sources import files
from swipesift.sources.tables import read_transactions
from swipesift.sources.versions import OutputFolder, OutputVersion

log = logging.getLogger(__name__)

_PER_MODEL = ["model"]


def prepare(
    raw_splits: Mapping[str, DataFrame],
    run: OutputVersion,
    ratio: int | None = LEGIT_PER_FRAUD,
    seed: int = SEED,
) -> DataFrame:
    """Derive all features within each split and write the `train` and `test` tables.

    Features are computed before sampling so they use each card's full history. `train` is then
    undersampled to `ratio` legitimate rows per fraud, unless `ratio` is None. Returns all rows
    with `split` and `kept` columns.
    """

    def profile_and_sample() -> Column:
        profile_df = collect_as_local_table(profile.profile_splits(raw_splits))
        run.report("row_counts", profile.class_shares(profile_df))
        run.report("missing_values", profile.missing_values(profile_df))
        if ratio is None:
            return F.lit(True)
        counts = ClassCounts(
            *profile_df.where("split = 'train'").select("n_frauds", "n_legit").first()
        )
        sample = Undersample.of(raw_splits["train"], ratio, seed, counts)
        run.report("undersampling", sample.summary(run.spark))
        return sample.kept

    features_df, sample_filter, test_df = run_concurrently_as_list(
        run.spark,
        partial(with_all_features, raw_splits["train"]),
        profile_and_sample,
        lambda: run.write("test", with_all_features(raw_splits["test"])).withColumn(
            "kept", F.lit(True)
        ),
    )
    written_df = run.write("train", features_df.where(sample_filter))
    train_df = (written_df if ratio is None else features_df).withColumn(
        "kept", sample_filter
    )
    return union_with_source({"train": train_df, "test": test_df}, "split")


def transform(prepared: OutputVersion, run: OutputVersion) -> ModelInputs:
    """Fit scaling and one-hot encoding on the processed `train` table, and encode both splits."""
    splits = {split: prepared.read(split) for split in ("train", "test")}
    encoder = FeatureEncoder.fit(splits["train"], layouts.STANDARD)
    return ModelInputs.encode(encoder, splits).save(run)


def train(
    inputs: ModelInputs,
    run: OutputVersion,
    classifiers: Sequence[Classifier] = STANDARD_CLASSIFIERS,
    seed: int = SEED,
) -> DataFrame:
    """Train and save the classifiers, evaluate them on the hold-out set, and select the best.

    The hold-out set is scored once; all metrics and curves derive from the same threshold
    counts. The best model is also saved as `model`. Returns the `metrics` table.
    """
    models = {model.name: model for model in train_models(inputs, classifiers, seed)}
    counts = curves.threshold_counts(score_holdout(inputs, models, "model"), _PER_MODEL)
    holdout_metrics = metrics.holdout_report(counts, "model", list(models))
    metrics_df = run.report(
        "metrics", metrics.with_best_model_flag(holdout_metrics, F.col("f1"))
    )
    best_model = models[metrics_df.where("is_best").first().model]
    run_concurrently_as_list(
        run.spark,
        partial(best_model.save, run.path("model")),
        *(
            partial(model.save, run.path(f"models/{name}"))
            for name, model in models.items()
        ),
        partial(run.write, "roc_points", curves.roc_points(counts, _PER_MODEL)),
        partial(
            run.write, "pr_points", curves.precision_recall_points(counts, _PER_MODEL)
        ),
        partial(
            run.report, "pr_areas", curves.precision_recall_areas(counts, _PER_MODEL)
        ),
        partial(
            run.report, "best_model", metrics.best_model(metrics_df.drop("is_best"))
        ),
    )
    if any(model.has_trees for model in models.values()):
        run.write("importances", rank_feature_importances(models.values()))
    return metrics_df


class PipelineOutputs(NamedTuple):
    """The output version of each stage in a pipeline run."""

    processed: OutputVersion
    transformed: OutputVersion
    trained: OutputVersion

    def summary(self) -> DataFrame:
        """Return one row with the best model, its dataset sizes and its hold-out metrics."""
        n_rows = {
            row.split: row.n_frauds + row.n_legit + row.n_unlabelled
            for row in self.processed.read("row_counts").collect()
        }
        n_rows["fit"] = self.processed.read("train").count()
        sizes = {f"{split}_rows": n_rows[split] for split in ("train", "test", "fit")}
        return self.trained.read("best_model").select(
            "model",
            *(F.lit(size).cast("long").alias(name) for name, size in sizes.items()),
            "n_test",
            "n_frauds",
            *metrics.CONFUSION,
            *metrics.RATES,
            metrics.false_alarm_rate().alias("fpr"),
            "auc",
        )


def run_all(
    spark: SparkSession,
    paths: Mapping[str, str],
    output_dir: str,
    classifiers: Sequence[Classifier] = STANDARD_CLASSIFIERS,
    ratio: int = LEGIT_PER_FRAUD,
    seed: int = SEED,
) -> PipelineOutputs:
    """Run or resume the pipeline from the raw `train` and `test` files through model selection.

    Each completed stage records its inputs and parameters. If they are unchanged, its output is
    reused; otherwise the stage and all downstream stages are rerun.
    """

    def run_stage(
        name: str, write_outputs: Callable[[OutputVersion], Any], **lineage: Any
    ) -> OutputVersion:
        output = OutputFolder(spark, f"{output_dir}/{name}")
        if output.exists() and output.latest().note() == lineage:
            log.info("The stage '%s' is up to date", name)
        else:
            with output.new_version(lineage) as run:
                write_outputs(run)
        return output.latest()

    processed = run_stage(
        "processed",
        lambda run: prepare(read_transactions(spark, paths), run, ratio, seed),
        inputs={split: files.fingerprint(spark, path) for split, path in paths.items()},
        ratio=ratio,
        seed=seed,
    )
    transformed = run_stage(
        "transformed", partial(transform, processed), processed=processed.name
    )
    trained = run_stage(
        "trained",
        lambda run: train(ModelInputs.load(transformed), run, classifiers, seed),
        transformed=transformed.name,
        classifiers=list(map(repr, classifiers)),
    )
    return PipelineOutputs(processed, transformed, trained)
