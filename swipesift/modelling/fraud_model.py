"""A trained classifier bundled with everything needed to score new transactions."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipesift.errors import InputError
from swipesift.evaluation.metrics import predicts_fraud
from swipesift.features.encoder import FEATURES, FeatureEncoder
from swipesift.modelling.classifiers import CLASSIFIER_TYPES, Classifier
from swipesift.modelling.fitted import Fitted, FittedTrees
from swipesift.modelling.sparse_rows import VectorParts, vector_parts
from swipesift.operators.frames import create_local_table, union_with_source
from swipesift.sources import files

LISTED_FEATURES = 20

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class FraudModel:
    """A classifier's hyperparameters, feature encoder and fitted model."""

    classifier: Classifier
    encoder: FeatureEncoder
    fitted: Fitted

    @property
    def name(self) -> str:
        """The name of the classifier type."""
        return self.classifier.name

    @property
    def has_trees(self) -> bool:
        """Whether the model is tree-based and therefore supports `importances`."""
        return isinstance(self.fitted, FittedTrees)

    def score(self, features_df: DataFrame, id_column: str = "row_id") -> DataFrame:
        """Add `score` and `prediction` to every row, including rows with missing values."""
        inputs_df, parts = prepare_scoring_inputs(
            self.encoder, self.encoder.transform(features_df, id_column)
        )
        return with_score(self.fitted, inputs_df, parts).select(
            *features_df.columns, "score", "prediction"
        )

    def importances(self) -> DataFrame:
        """Return (feature, importance) for every feature, as a fraction of total split gain."""
        shares = enumerate(self.fitted.gain_shares().tolist())
        nonzero_shares = [(position, share) for position, share in shares if share > 0]
        gains_df = create_local_table(
            self.encoder.spark, nonzero_shares, "position int, importance double"
        )
        joined_df = self.encoder.feature_list().join(gains_df, "position", "left")
        return joined_df.select(
            "feature", F.coalesce("importance", F.lit(0.0)).alias("importance")
        )

    def save(self, path: str) -> None:
        """Save the model, its transformers and its feature list to a new directory.

        The metadata file is written last, so a partially saved model cannot be loaded.
        """
        self.encoder.save(f"{path}/encoder")
        self.fitted.save(self.encoder.spark, f"{path}/classifier")
        metadata = {"name": self.name, "settings": asdict(self.classifier)}
        files.write_json(self.encoder.spark, f"{path}/{_METADATA_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load a model written by `save`, without refitting."""
        if not files.exists(spark, f"{path}/{_METADATA_FILE}"):
            raise InputError(f"There is no saved model in {path}.")
        metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
        classifier = CLASSIFIER_TYPES[metadata["name"]](**metadata["settings"])
        encoder = FeatureEncoder.load(spark, f"{path}/encoder")
        return cls(
            classifier, encoder, classifier.model_type.load(spark, f"{path}/classifier")
        )


def prepare_scoring_inputs(
    encoder: FeatureEncoder, transformed_df: DataFrame
) -> tuple[DataFrame, VectorParts]:
    """Return the DataFrame to score and the vector parts that hold its features.

    Vector assembly is expensive, so it only runs when the encoder has a feature selection.
    """
    if encoder.selected is None:
        return transformed_df, encoder.entries()
    return encoder.assemble(transformed_df), vector_parts()


def with_score(
    fitted: Fitted, vectors_df: DataFrame, parts: VectorParts | None = None
) -> DataFrame:
    """Replace the feature vector with `score` (the fraud probability) and `prediction`."""
    scored_df = fitted.with_probability(vectors_df, parts).drop(FEATURES)
    return scored_df.withColumn("prediction", predicts_fraud().cast("int"))


def rank_feature_importances(models: Iterable[FraudModel]) -> DataFrame:
    """Return (model, rank, feature, importance) for every feature of each tree-based model."""
    importances_df = union_with_source(
        {model.name: model.importances() for model in models if model.has_trees},
        "model",
    )
    rank_window = Window.partitionBy("model").orderBy(F.desc("importance"), "feature")
    rank = F.row_number().over(rank_window).alias("rank")
    return importances_df.select("model", rank, "feature", "importance")
