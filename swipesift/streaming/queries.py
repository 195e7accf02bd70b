"""Entry points for the streaming jobs. Each takes a Spark session and a data directory.

A query processes all available data and returns the job's output table. Calling it again with
the same `output_dir` resumes from the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from swipesift.sources.tables import read_train, stream_table
from swipesift.sources.workspace import new_scratch_path
from swipesift.streaming.landing import Landing
from swipesift.streaming.monitoring import ModelMonitor
from swipesift.streaming.scoring import LiveScoring
from swipesift.streaming.spending import CardStatistics, OutlierAlerts
from swipesift.streaming.velocity import VelocityAlerts
from swipesift.streaming.volume import HourlyVolume


def stream_land_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed exactly once and return each transaction with its status."""
    job = Landing(spark, output_dir or new_scratch_path(spark, "landing"))
    return job.catch_up(stream_table(spark, data_dir, "txn_feed")).select(
        "txn_id", "received_at", "transaction_timestamp", "cc_num", "amt", "status"
    )


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag consecutive feed transactions on a card that imply travel faster than 1000 km/h."""
    job = VelocityAlerts(
        spark, output_dir or new_scratch_path(spark, "velocity-alerts")
    )
    return job.catch_up(stream_table(spark, data_dir, "txn_feed"))


def stream_card_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each card's mean amount and standard deviation over the training set and feed."""
    job = CardStatistics(
        spark, output_dir or new_scratch_path(spark, "card-statistics")
    )
    job.start_from(read_train(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "txn_feed"))


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag feed amounts more than three standard deviations from the card's historical mean."""
    job = OutlierAlerts(spark, output_dir or new_scratch_path(spark, "outlier-alerts"))
    job.start_from(read_train(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "txn_feed"))


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the feed's transaction count and total amount per clock hour."""
    job = HourlyVolume(spark, output_dir or new_scratch_path(spark, "hourly-volume"))
    return job.catch_up(stream_table(spark, data_dir, "txn_feed"))


def stream_score_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model for live scoring, then score the holdout set as a stream."""
    job = LiveScoring(
        spark, output_dir or new_scratch_path(spark, "live-scores"), "row_id"
    )
    job.start_from(read_train(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "txn_test"))


def stream_model_monitoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's weekly precision, recall and F1, alerting when F1 drops by over half."""
    job = ModelMonitor(spark, output_dir or new_scratch_path(spark, "model-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "score_log"))
