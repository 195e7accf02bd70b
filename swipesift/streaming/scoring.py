"""Score transactions as they arrive."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swipesift.features import spending
from swipesift.features.card_history import (
    HOLDER_POSITION,
    SHOP_POSITION,
    with_past_zscore,
)
from swipesift.features.layouts import LIVE
from swipesift.features.row_level import with_row_features, with_time
from swipesift.modelling.balancing import SEED
from swipesift.modelling.classifiers import Classifier, Forest
from swipesift.modelling.fraud_model import FraudModel
from swipesift.modelling.inputs import ModelInputs
from swipesift.modelling.training import train_models
from swipesift.sources.parts import AppendOnlyTable
from swipesift.sources.workspace import materialize
from swipesift.streaming.job import deduplicate_feed
from swipesift.streaming.spending import ProfiledJob

# Keep the forest small because it is sent to the executors again for every batch.
LIVE_CLASSIFIER = Forest(trees=50, max_depth=10)

_SCORING_INPUT_COLUMNS = (
    "trans_date_trans_time",
    "cc_num",
    "category",
    "amt",
    "dob",
    *HOLDER_POSITION,
    *SHOP_POSITION,
)


class LiveScoring(ProfiledJob):
    """Scores each transaction using only its own fields and its card's stored profile.

    Scores are therefore independent of the other rows in the batch and of arrival time.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, id_column: str = "txn_id"
    ) -> None:
        super().__init__(spark, output_dir)
        self._id_column = id_column
        self._scores = AppendOnlyTable(self.output("scores"))
        self._model_in_use: FraudModel | None = None

    def start_from(self, history: DataFrame) -> None:
        """Initialize the card profiles and train a model, unless they already exist."""
        super().start_from(history)
        if not self.output("model").exists():
            self.train(history)

    def train(
        self,
        history: DataFrame,
        classifier: Classifier = LIVE_CLASSIFIER,
        seed: int = SEED,
    ) -> None:
        """Train and save a new model version, which takes effect when the stream next starts."""
        inputs = ModelInputs.of_undersample(
            history, LIVE, seed, derive=_build_point_in_time_features
        )
        [model] = train_models(inputs, [classifier], seed)
        with self.output("model").new_version() as version:
            model.save(version.path("model"))

    def model(self) -> FraudModel:
        """Load the latest saved model."""
        return FraudModel.load(self.spark, self.output("model").latest().path("model"))

    def score(self, model: FraudModel, transactions: DataFrame) -> DataFrame:
        """Score raw transactions from a micro-batch or a static DataFrame."""
        profiles = self.profiles_for(transactions)
        enriched = spending.with_zscore_from_profiles(
            transactions, profiles, self._id_column
        )
        scored = model.score(
            with_row_features(enriched, LIVE.age_as_of), self._id_column
        )
        return scored.select(self._id_column, "cc_num", "amt", "score", "prediction")

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        self._model_in_use = self.model()
        return super().start(stream, every)

    def rows(self, stream: DataFrame) -> DataFrame:
        return deduplicate_feed(
            stream.select(self._id_column, *_SCORING_INPUT_COLUMNS), self._id_column
        )

    def take(self, batch: DataFrame, batch_id: int) -> None:
        # Stateful deduplication must run exactly once, even for a replayed batch that is skipped.
        transactions = materialize(batch, "arrivals")
        if self._scores.note().get("batch_id") != batch_id:
            self._scores.append(
                self.score(self._model_in_use, transactions), batch_id=batch_id
            )

    def result(self) -> DataFrame:
        """Return the score and prediction for every transaction."""
        return self._scores.read()


def _build_point_in_time_features(
    history: DataFrame, age_as_of: datetime.date, kept: Column
) -> DataFrame:
    """Build training features using only the card's prior spending, to match live scoring."""
    return with_row_features(with_past_zscore(with_time(history)), age_as_of).where(
        kept
    )
