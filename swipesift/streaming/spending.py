"""Running per-card spending statistics and amount outlier alerts for the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.features import spending
from swipesift.operators.lookup import semi_join
from swipesift.sources.workspace import materialize
from swipesift.streaming.job import MicroBatchJob, deduplicate_feed


class ProfiledJob(MicroBatchJob):
    """Base class for jobs that use card spending profiles built from pre-feed history."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._profiles = self.table("profiles", "cc_num")

    def start_from(self, history: DataFrame) -> None:
        """Initialize the card profiles from history, unless they already exist."""
        if not self._profiles.exists():
            self._profiles.upsert(spending.build_card_profiles(history))

    def profiles_for(self, batch: DataFrame) -> DataFrame:
        """Look up the profiles of the batch's cards without shuffling the full profile table."""
        batch_profiles = semi_join(
            self._profiles.read(), batch.select("cc_num"), spread_by="cc_num"
        )
        return materialize(batch_profiles, "profiles")


class CardStatistics(ProfiledJob):
    """Maintains each card's mean amount and standard deviation across its history and the feed.

    The stream aggregates each card's new amounts in exact cents, and a batch upserts only the
    cards whose sums changed. It writes cumulative totals, so replays are idempotent.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._cards = self.table("cards", "cc_num")

    def start_from(self, history: DataFrame) -> None:
        super().start_from(history)
        if not self._cards.exists():
            initial_profiles = self._profiles.read().withColumn(
                "n_new", F.lit(0).cast("long")
            )
            self._cards.upsert(_compute_card_statistics(initial_profiles))

    def rows(self, stream: DataFrame) -> DataFrame:
        transactions = deduplicate_feed(
            stream.select("txn_id", "cc_num", "amt").dropna(subset="cc_num")
        )
        return transactions.groupBy("cc_num").agg(*spending.moment_aggregates())

    def result(self) -> DataFrame:
        """Return each card's overall and feed-only amount counts, mean and standard deviation."""
        return self._cards.read()

    def take(self, batch: DataFrame, batch_id: int) -> None:
        feed_moments = materialize(batch, "fed-cards")
        joined = feed_moments.alias("fed").join(
            self.profiles_for(feed_moments).alias("known"), "cc_num", "left"
        )
        moment_sums = (
            (F.col(f"fed.{name}") + F.coalesce(f"known.{name}", F.lit(0))).alias(name)
            for name in spending.MOMENTS
        )
        totals = joined.select(
            "cc_num", F.col("fed.n_amounts").alias("n_new"), *moment_sums
        )
        self._cards.upsert(_compute_card_statistics(totals))


class OutlierAlerts(ProfiledJob):
    """Emits one alert per transaction more than three standard deviations from its card's mean.

    A duplicate or replayed row produces an identical alert, so only the alerts are deduplicated
    and the job keeps no state for other transactions.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._alerts = self.table("alerts", "txn_id")

    def rows(self, stream: DataFrame) -> DataFrame:
        return stream.select("txn_id", "cc_num", "amt").dropna()

    def result(self) -> DataFrame:
        """Return alerts with the card's mean and standard deviation and the amount's z-score."""
        return self._alerts.read()

    def take(self, batch: DataFrame, batch_id: int) -> None:
        enriched = spending.with_zscore_from_profiles(
            batch, self.profiles_for(batch), "txn_id"
        )
        outliers = enriched.where(F.col("amt_is_outlier") == 1)
        alerts = outliers.select(
            *batch.columns, "avg_amt", "stddev_amt", "amt_zscore"
        ).distinct()
        self._alerts.insert_new(alerts)


def _compute_card_statistics(moments: DataFrame) -> DataFrame:
    stats = spending.with_mean_and_stddev(moments)
    return stats.select("cc_num", "n_amounts", "n_new", "avg_amt", "stddev_amt")
