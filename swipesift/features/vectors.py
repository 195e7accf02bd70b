"""Helpers for the feature vector column.

Training and scoring tasks import this instead of the encoder, which would load MLlib and pandas
into every Python worker.
"""

from pyspark.sql import DataFrame

FEATURES = "features"


def vector_length(df: DataFrame) -> int:
    """Return the feature vector length from the metadata set by `FeatureEncoder.assemble`."""
    return df.schema[FEATURES].metadata["ml_attr"]["num_attrs"]
