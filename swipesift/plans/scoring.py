"""Score a raw transaction file with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.features.card_history import with_all_features
from swipesift.modelling.fraud_model import FraudModel
from swipesift.sources.versions import OutputVersion


def score_file(raw_df: DataFrame, model_dir: str, run: OutputVersion) -> DataFrame:
    """Write and return a fraud score for every row. Card history features use only `raw_df`."""
    model = FraudModel.load(run.spark, model_dir)
    scored_df = model.score(with_all_features(raw_df, model.encoder.layout.age_as_of))
    output_cols = [
        "row_id",
        "cc_num",
        "amt",
        F.lit(model.name).alias("model"),
        "score",
        "prediction",
    ]
    return run.write("scores", scored_df.select(*output_cols))
