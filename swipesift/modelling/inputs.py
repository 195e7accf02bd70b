"""Encoded dataset splits and the feature encoder that defines their columns."""

import datetime
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.features.card_history import with_all_features
from swipesift.features.encoder import FEATURE_LIST, FeatureEncoder
from swipesift.features.layouts import STANDARD, InputLayout
from swipesift.functions.labels import LABEL, is_labelled
from swipesift.modelling.balancing import SEED, Undersample
from swipesift.session import run_concurrently
from swipesift.sources.versions import OutputVersion
from swipesift.sources.workspace import materialize

_ENCODER = "encoder"
_PASSTHROUGH_COLUMNS = ("row_id", LABEL, "unix_time")


@dataclass(frozen=True)
class ModelInputs:
    """The encoded `train` split and, except in training-only runs, the `test` split.

    Each one-hot feature is stored as a single index until a model needs the vector, so the stored
    tables have a few dozen scalar columns regardless of cardinality.
    """

    encoder: FeatureEncoder
    splits: Mapping[str, DataFrame]

    @classmethod
    def encode(
        cls, encoder: FeatureEncoder, feature_splits: Mapping[str, DataFrame]
    ) -> "ModelInputs":
        """Encode each split, keeping only the id, label, timestamp and model input columns."""
        columns = dict.fromkeys([*_PASSTHROUGH_COLUMNS, *encoder.input_columns])
        splits = {
            name: encoder.transform(df).select(*columns)
            for name, df in feature_splits.items()
        }
        return cls(encoder, splits)

    @classmethod
    def of_undersample(
        cls,
        raw_train_df: DataFrame,
        layout: InputLayout = STANDARD,
        seed: int = SEED,
        derive: Callable[
            [DataFrame, datetime.date, Column], DataFrame
        ] = with_all_features,
    ) -> "ModelInputs":
        """Undersample raw training data into a balanced `train` split, skipping the stage reports.

        `derive` receives all rows and a filter, and returns the matching rows with their features.
        """
        features_df = derive(
            raw_train_df, layout.age_as_of, Undersample.of(raw_train_df, seed=seed).kept
        )
        columns = dict.fromkeys([*_PASSTHROUGH_COLUMNS, *layout.source_columns])
        train_df = materialize(features_df.select(*columns), "undersample")
        return cls.encode(
            FeatureEncoder.fit(train_df, layout, raw_train_df), {"train": train_df}
        )

    @classmethod
    def of_each_labelling(
        cls,
        raw_train_df: DataFrame,
        label_columns: Sequence[str],
        layout: InputLayout = STANDARD,
        seed: int = SEED,
    ) -> dict[str, "ModelInputs"]:
        """Build the equivalent of `of_undersample` for each alternative label column.

        Features do not depend on the label, so card history is computed once for all labels.
        """

        def run_per_label(func: Callable[[str], Any]) -> dict[str, Any]:
            tasks = {label: partial(func, label) for label in label_columns}
            return run_concurrently(raw_train_df.sparkSession, tasks)

        sample_filters = run_per_label(
            lambda label: Undersample.of(raw_train_df, seed=seed, label=label).kept
        )
        features_df = with_all_features(
            raw_train_df, layout.age_as_of, reduce(or_, sample_filters.values())
        )
        columns = dict.fromkeys([*_PASSTHROUGH_COLUMNS, *layout.source_columns])
        samples_df = materialize(
            features_df.select(*columns, *label_columns), "undersamples"
        )

        def encode_for_label(label: str) -> "ModelInputs":
            train_df = (
                samples_df.where(sample_filters[label])
                .withColumn(LABEL, F.col(label))
                .select(*columns)
            )
            return cls.encode(
                FeatureEncoder.fit(train_df, layout, raw_train_df), {"train": train_df}
            )

        return run_per_label(encode_for_label)

    def vectors(self, split: str) -> DataFrame:
        """Return the labelled rows of a split with their assembled feature vectors."""
        return self.encoder.assemble(self.splits[split].where(is_labelled()))

    def save(self, version: OutputVersion) -> "ModelInputs":
        """Save the splits, encoder and feature list, and return inputs backed by the saved data."""
        write_tasks = {
            name: partial(version.write, name, df) for name, df in self.splits.items()
        }
        save_encoder = partial(self.encoder.save, version.path(_ENCODER))
        written = run_concurrently(
            version.spark, {**write_tasks, _ENCODER: save_encoder}
        )
        return ModelInputs(self.encoder, {name: written[name] for name in self.splits})

    @classmethod
    def load(
        cls,
        version: OutputVersion,
        feature_list_df: DataFrame | None = None,
        split_names: Sequence[str] = ("train", "test"),
    ) -> "ModelInputs":
        """Load the encoder and the named splits written by `save`.

        Models use the features in `feature_list_df`, falling back to the saved feature list and
        then to all features. The label is never used as a feature.
        """
        splits = {name: version.read(name) for name in split_names}
        encoder = FeatureEncoder.load(version.spark, version.path(_ENCODER))
        feature_list_path = f"{_ENCODER}/{FEATURE_LIST}"
        if feature_list_df is None and version.has(feature_list_path):
            feature_list_df = version.read(feature_list_path)
        return cls(
            (
                encoder
                if feature_list_df is None
                else encoder.restricted_to(feature_list_df)
            ),
            splits,
        )
