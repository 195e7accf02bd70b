"""Encode transaction features as vectors for model training."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.errors import InputError
from swipesift.features.gaps import column_medians
from swipesift.features.layouts import InputLayout
from swipesift.features.scaler import Scaler
from swipesift.features.vectors import FEATURES
from swipesift.features.vocabulary import Vocabulary, level_feature_name, slot_name
from swipesift.operators.frames import create_local_table
from swipesift.session import run_concurrently_as_list
from swipesift.sources import files

FEATURE_LIST = "feature_list"


@dataclass(frozen=True)
class FeatureEncoder:
    """Preprocessing state fitted on the training data, used to encode rows as feature vectors.

    `fill_values` are used to impute nulls, which the models do not accept. `selected` lists the
    indices of the selected features, or is None to use all features.
    """

    layout: InputLayout
    scaler: Scaler
    vocabulary: Vocabulary
    fill_values: dict[str, float]
    selected: list[int] | None = None

    @classmethod
    def fit(
        cls, train: DataFrame, layout: InputLayout, unbalanced: DataFrame | None = None
    ) -> "FeatureEncoder":
        """Fit the encoder on materialized training data, which may be a sample of `unbalanced`.

        Each numeric feature's fill value is its training median, or 0 if it has none.
        """
        use_unbalanced = layout.levels_before_balancing and unbalanced is not None
        scaler, vocabulary, medians = run_concurrently_as_list(
            train.sparkSession,
            partial(Scaler.fit, train, layout.scaled),
            partial(
                Vocabulary.fit, unbalanced if use_unbalanced else train, layout.one_hot
            ),
            partial(column_medians, train, [*layout.scaled, *layout.unscaled]),
        )
        medians |= scaler.transform_values(medians)
        fill_values = {name: medians.get(name, 0.0) for name in layout.numeric_inputs}
        return cls(layout, scaler, vocabulary, fill_values)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the vocabulary DataFrame."""
        return self.vocabulary.levels.sparkSession

    @property
    def n_inputs(self) -> int:
        """The length of the feature vector."""
        if self.selected is not None:
            return len(self.selected)
        return self.vocabulary.size + len(self.layout.numeric_inputs)

    @property
    def input_columns(self) -> list[str]:
        """The output columns of `transform` that `assemble` uses to build the vector."""
        return [*map(slot_name, self.layout.one_hot), *self.layout.numeric_inputs]

    def transform(self, df: DataFrame, id_column: str = "row_id") -> DataFrame:
        """Add the scaled columns and one-hot index columns, without imputing nulls."""
        return self.scaler.transform(self.vocabulary.transform(df, id_column))

    def assemble(self, transformed: DataFrame) -> DataFrame:
        """Add the sparse `features` vector to the output of `transform`. No rows are dropped."""
        imputed_columns = self._filled()
        df, one_hot_columns = self._with_one_hot_blocks(
            transformed.withColumns(imputed_columns)
        )
        df = VectorAssembler(
            inputCols=[*one_hot_columns, *imputed_columns], outputCol="_all"
        ).transform(df)
        vector = F.col("_all")
        if self.selected is not None:
            slicer = VectorSlicer(
                inputCol="_all", outputCol="_some", indices=self.selected
            )
            df, vector = slicer.transform(df), F.col("_some")
        # Keep only the vector length: per-feature metadata would bloat every query plan.
        metadata = {"ml_attr": {"num_attrs": self.n_inputs}}
        return df.select(
            *transformed.columns, vector.alias(FEATURES, metadata=metadata)
        )

    def entries(self) -> tuple[Column, Column]:
        """Return the index and value arrays of all features of transformed rows, ignoring `selected`.

        Each one-hot block has a single entry, whose value is 0 for an unseen level.
        """
        one_hot_indices = [
            F.col(slot_name(name)) + offset
            for name, offset in self.vocabulary.offsets.items()
        ]
        numeric_indices = range(
            self.vocabulary.size, self.vocabulary.size + len(self.fill_values)
        )
        indices = F.array(
            *(F.coalesce(index, F.lit(0)) for index in one_hot_indices),
            *map(F.lit, numeric_indices),
        )
        one_hot_values = (index.isNotNull().cast("double") for index in one_hot_indices)
        return indices, F.array(*one_hot_values, *self._filled().values())

    def feature_list(self) -> DataFrame:
        """Return (position, feature) for every vector element, with unique feature names.

        A level that would collide with a numeric feature, e.g. city "pop", is named `column=level`.
        """
        numeric_names = self.layout.numeric_inputs
        name = level_feature_name()
        name = F.when(
            name.isin(numeric_names), F.concat_ws("=", "column_name", "level")
        ).otherwise(name)
        one_hot_features = self.vocabulary.positions().select(
            "position", name.alias("feature")
        )
        numeric_features = enumerate(numeric_names, start=self.vocabulary.size)
        all_features = one_hot_features.unionByName(
            create_local_table(
                self.spark, numeric_features, "position int, feature string"
            )
        )
        if self.selected is None:
            return all_features
        index_mapping = create_local_table(
            self.spark, enumerate(self.selected), "moved_to int, position int"
        )
        return all_features.join(index_mapping, "position").select(
            F.col("moved_to").alias("position"), "feature"
        )

    def restricted_to(self, features: DataFrame) -> "FeatureEncoder":
        """Return a copy of the encoder that selects only the features in the `feature` column."""
        full_encoder = replace(self, selected=None)
        requested = (
            features.select("feature")
            .distinct()
            .join(full_encoder.feature_list(), "feature", "left")
        )
        n_requested, unknown_feature = requested.agg(
            F.count("*"), F.min(F.when(F.isnull("position"), F.col("feature")))
        ).first()
        if unknown_feature is not None:
            raise InputError(
                f"The feature list names '{unknown_feature}', which is not a model input."
            )
        if n_requested == full_encoder.n_inputs:
            return full_encoder
        return replace(
            self, selected=sorted(row.position for row in requested.collect())
        )

    def save(self, directory: str) -> None:
        """Save the encoder and its feature list to a new directory."""
        self.feature_list().write.parquet(f"{directory}/{FEATURE_LIST}")
        self.scaler.save(self.spark, directory)
        self.vocabulary.save(directory)
        payload = {
            "layout": self.layout.to_json(),
            "fill_values": self.fill_values,
            "selected": self.selected,
        }
        files.write_json(self.spark, f"{directory}/encoder.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "FeatureEncoder":
        """Load an encoder written by `save`."""
        if not files.exists(spark, f"{directory}/encoder.json"):
            raise InputError(f"There is no saved encoder in {directory}.")
        payload = files.read_json(spark, f"{directory}/encoder.json")
        return cls(
            InputLayout.from_json(payload["layout"]),
            Scaler.load(spark, directory),
            Vocabulary.load(spark, directory),
            payload["fill_values"],
            payload["selected"],
        )

    def _filled(self) -> dict[str, Column]:
        return {
            f"_filled_{name}": F.coalesce(F.col(name).cast("double"), F.lit(value))
            for name, value in self.fill_values.items()
        }

    def _with_one_hot_blocks(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add one-hot vectors. Unseen values get an extra index that is dropped, giving all zeros."""
        output_columns = []
        for name, block in self.vocabulary.blocks.items():
            if block.size == 0:
                continue
            index_column = f"_index_{name}"
            output_column = f"_block_{name}"
            metadata = {"ml_attr": {"type": "nominal", "num_vals": block.size + 1}}
            index = F.coalesce(slot_name(name), F.lit(block.size)).cast("double")
            df = df.select("*", index.alias(index_column, metadata=metadata))
            encoder = OneHotEncoder(
                inputCol=index_column, outputCol=output_column, dropLast=True
            )
            df = encoder.fit(df).transform(df)
            output_columns.append(output_column)
        return df, output_columns
