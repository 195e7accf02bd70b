"""Tests for encoding feature columns as vectors."""

import pytest

from swipesift.errors import InputError
from swipesift.features.encoder import FeatureEncoder
from swipesift.features.layouts import InputLayout
from swipesift.operators.frames import create_local_table

LAYOUT = InputLayout(
    ("gender", "city"), scaled=("city_pop", "zip", "lat"), unscaled=("amt",)
)
INPUT_SCHEMA = "row_id bigint, gender string, city string, city_pop int, zip int, lat double, amt double"
TRAIN_ROWS = [
    (1, "M", "pop_scaled", 10, 7, None, 1.0),
    (2, "F", None, 30, 7, None, 2.0),
    (3, "F", "Alton", None, 7, None, 90.0),
]
UNSEEN_ROWS = [
    (4, "f", None, 40, 9, 5.0, None),
    (5, None, "Newtown", None, None, None, 3.0),
]
FEATURE_NAMES = [
    *("gender_F", "gender_M", "city_Alton", "city=pop_scaled", "city"),
    *("city_pop_scaled", "zip_scaled", "lat_scaled", "amt"),
]
EXPECTED_VECTORS = {
    1: [0, 1, 0, 1, 0, -1, 0, 0, 1],
    2: [1, 0, 0, 0, 1, 1, 0, 0, 2],
    3: [1, 0, 1, 0, 0, 0, 0, 0, 90],
    4: [0, 0, 0, 0, 1, 2, 2, 0, 2],
    5: [0, 0, 0, 0, 0, 0, 0, 0, 3],
}


@pytest.fixture(scope="module")
def encoder(spark):
    return FeatureEncoder.fit(
        create_local_table(spark, TRAIN_ROWS, INPUT_SCHEMA), LAYOUT
    )


def _collect_feature_vectors(encoder):
    df = encoder.assemble(
        encoder.transform(
            create_local_table(encoder.spark, TRAIN_ROWS + UNSEEN_ROWS, INPUT_SCHEMA)
        )
    )
    return {row.row_id: row.features.toArray().tolist() for row in df.collect()}


def _names(encoder):
    return [name for _, name in sorted(encoder.feature_list().collect())]


def test_encodes_unseen_categories_as_zeros_and_imputes_training_median(encoder):
    assert _collect_feature_vectors(encoder) == EXPECTED_VECTORS


def test_encoding_is_unchanged_when_vocabulary_is_too_large_to_broadcast(
    encoder, as_if_large
):
    assert _collect_feature_vectors(encoder) == EXPECTED_VECTORS


def test_feature_names_are_unique(encoder):
    assert _names(encoder) == FEATURE_NAMES


def test_feature_selection_is_preserved_after_save_and_load(spark, encoder, tmp_path):
    selected_features_df = create_local_table(
        spark, zip(["amt", "gender_M", "amt"]), "feature string"
    )
    encoder.restricted_to(selected_features_df).save(str(tmp_path))
    reloaded = FeatureEncoder.load(spark, str(tmp_path))
    assert _names(reloaded) == ["gender_M", "amt"]
    assert _collect_feature_vectors(reloaded) == {
        row_id: [vector[1], vector[8]] for row_id, vector in EXPECTED_VECTORS.items()
    }


def test_feature_selection_rejects_label_column(spark, encoder):
    with pytest.raises(InputError, match="'is_fraud', which is not a model input"):
        encoder.restricted_to(
            create_local_table(spark, zip(["amt", "is_fraud"]), "feature string")
        )
