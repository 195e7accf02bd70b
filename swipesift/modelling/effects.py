"""Feature effects on the odds of fraud, estimated by logistic regression on all labelled rows."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from swipesift.features.encoder import FEATURES
from swipesift.features.scaler import Scaler, scaled_name
from swipesift.functions.labels import LABEL, is_labelled
from swipesift.modelling.balancing import ClassCounts
from swipesift.operators.frames import create_local_table

EXPLAINED_FEATURES = (
    "amt",
    "hour_of_day",
    "day_of_week",
    "month",
    "distance_km",
    "city_pop",
    "lat",
    "long",
)

# The coefficients are the output here, so keep iterating well after the scores have converged.
_CONVERGENCE_PARAMS = {"tol": 1e-9, "maxIter": 1000}


def compute_standardised_effects(
    df: DataFrame, features: Sequence[str] = EXPLAINED_FEATURES
) -> DataFrame:
    """Return (term, coefficient) rows: log-odds change per standard deviation, and the intercept.

    Missing values are imputed with the feature mean. All coefficients are null if a class is absent.
    """
    labelled_df = df.where(is_labelled()).select(LABEL, *features)
    counts = ClassCounts.of(labelled_df)
    terms = [*features, "intercept"]
    coefficients = [None] * len(terms)
    if counts.has_both:
        input_cols = list(map(scaled_name, features))
        scaled_df = (
            Scaler.fit(labelled_df, features)
            .transform(labelled_df)
            .fillna(0.0, input_cols)
        )
        vectors_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES
        ).transform(scaled_df)
        # MLlib averages the loss, so 1 / n gives a regularisation strength of 1 on the summed loss.
        estimator = LogisticRegression(regParam=1 / counts.total, standardization=False)
        estimator.setParams(labelCol=LABEL, weightCol="weight", **_CONVERGENCE_PARAMS)
        model = estimator.fit(
            vectors_df.withColumn("weight", counts.balanced_weights().column())
        )
        coefficients = [*model.coefficients.toArray().tolist(), model.intercept]
    schema = "term string, coefficient double"
    return create_local_table(df.sparkSession, zip(terms, coefficients), schema)
