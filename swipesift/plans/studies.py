"""Model studies on unscaled features, which keep tree split thresholds interpretable."""

import json
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.evaluation import curves, metrics
from swipesift.features.card_history import with_all_features
from swipesift.features.encoder import FEATURES, FeatureEncoder
from swipesift.features.layouts import UNSCALED
from swipesift.functions.labels import LABEL, is_labelled
from swipesift.modelling import classifiers, search
from swipesift.modelling.balancing import SEED, Undersample
from swipesift.modelling.folds import stratified
from swipesift.modelling.fraud_model import LISTED_FEATURES, rank_feature_importances
from swipesift.modelling.inputs import ModelInputs
from swipesift.modelling.search import SearchSpace
from swipesift.modelling.training import score_holdout, train_models
from swipesift.operators.frames import create_local_table, union_with_source
from swipesift.session import run_concurrently
from swipesift.sources.versions import OutputVersion
from swipesift.sources.workspace import materialize

STUDY_CANDIDATES = 10

# Baseline models: L1 logistic regression, random forest and two gradient boosting variants.
STUDY_CLASSIFIERS = (
    classifiers.Logistic(penalty="l1"),
    classifiers.Forest(),
    classifiers.GradientBoosting(learning_rate=0.01),
    classifiers.PLAIN_BOOSTING,
)

# Studies try fewer candidates than the tuning stage, so these hyperparameters use a coarser grid.
_COARSER_CHOICES = {
    "learning_rate": (0.01, 0.1, 0.2),
    "row_share": (0.8, 1.0),
    "column_share": (0.8, 1.0),
}
STUDY_SPACES = {
    baseline.name: replace(
        space,
        base=baseline,
        choices={
            name: _COARSER_CHOICES.get(name, values)
            for name, values in space.choices.items()
        },
        n_candidates=STUDY_CANDIDATES,
    )
    for baseline, space in zip(STUDY_CLASSIFIERS, search.STANDARD_SPACES)
}
DEFAULT_STUDY = classifiers.PLAIN_BOOSTING.name

# Hyperparameter aliases used in the comparison table.
_REPORTED_NAMES = {"learning_rate": "rate"}


def build_matrix(
    raw_splits: Mapping[str, DataFrame],
    run: OutputVersion,
    seed: int = SEED,
    only_kept: bool = False,
) -> tuple[ModelInputs, DataFrame]:
    """Write unscaled model inputs for the undersampled `train` split and labelled `test` rows.

    Returns the saved inputs and a DataFrame of all labelled rows with their features, one-hot
    indices (`hot`) and `kept` flag. With `only_kept`, it contains only the written rows; excluded
    rows still contribute to card history features.
    """

    def featurize_split(split: str) -> DataFrame:
        is_sampled = (
            Undersample.of(raw_splits[split], seed=seed).kept
            if split == "train"
            else F.lit(True)
        )
        row_filter = is_sampled if only_kept and split == "train" else None
        df = with_all_features(raw_splits[split], UNSCALED.age_as_of, row_filter).where(
            is_labelled()
        )
        df = df.select(
            "row_id", LABEL, *UNSCALED.source_columns, is_sampled.alias("kept")
        )
        return df if only_kept and split != "train" else materialize(df, "featured")

    splits = run_concurrently(
        run.spark, {split: partial(featurize_split, split) for split in raw_splits}
    )
    sampled_splits = {split: df.where("kept") for split, df in splits.items()}
    encoder = FeatureEncoder.fit(sampled_splits["train"], UNSCALED, raw_splits["train"])
    matrix = encoder.transform(union_with_source(splits, "split")).select(
        "split",
        "row_id",
        F.col(LABEL).alias("label"),
        *(F.col(name).cast("double") for name in UNSCALED.numeric_inputs),
        encoder.vocabulary.hot_positions().alias("hot"),
        "kept",
    )
    return ModelInputs.encode(encoder, sampled_splits).save(run), matrix


def tune_and_compare(
    inputs: ModelInputs,
    run: OutputVersion,
    search_space: SearchSpace = STUDY_SPACES[DEFAULT_STUDY],
    seed: int = SEED,
) -> DataFrame:
    """Tune a model on stratified folds and compare it with its baseline on the hold-out set.

    The tuned model is always the one saved: selecting on hold-out metrics would bias them.
    """
    folds_df, folds = stratified(inputs.splits["train"], seed=seed)
    vectors = inputs.encoder.assemble(folds_df).select(
        "row_id", LABEL, "fold", FEATURES
    )
    [result] = search.search(
        materialize(vectors, "dealt-vectors"), folds, [search_space], seed
    )
    baseline, tuned = train_models(
        inputs, [search_space.base, result.best.classifier], seed
    )
    tuned.save(run.path("model"))
    if tuned.has_trees:
        importances = rank_feature_importances([tuned])
        run.report("top_features", importances.where(F.col("rank") <= LISTED_FEATURES))

    models = {"baseline": baseline, "tuned": tuned}
    counts = curves.threshold_counts(
        score_holdout(inputs, models, "variant"), ["variant"]
    )
    variants = [
        ("baseline", _settings_to_json(search_space, baseline.classifier), None),
        (
            "tuned",
            _settings_to_json(search_space, tuned.classifier),
            result.best.mean_f1,
        ),
    ]
    variants_df = create_local_table(
        run.spark, variants, "variant string, params string, cv_f1 double"
    )
    holdout_metrics = metrics.holdout_report(counts, "variant", list(models))
    return run.report("comparison", variants_df.join(holdout_metrics, "variant"))


def _settings_to_json(
    search_space: SearchSpace, classifier: classifiers.Classifier
) -> str:
    params = search_space.settings_of(classifier)
    return json.dumps(
        {_REPORTED_NAMES.get(name, name): value for name, value in params.items()}
    )
