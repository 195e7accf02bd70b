"""Transaction counts and totals per clock hour on the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.features.row_level import with_time
from swipesift.functions.clock import hour_start
from swipesift.functions.money import from_cents, to_cents
from swipesift.streaming.job import MicroBatchJob, deduplicate_feed


class HourlyVolume(MicroBatchJob):
    """Maintains one row per hour and updates it when late transactions arrive for that hour.

    Each batch writes cumulative totals rather than increments, so replays are idempotent.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._hours = self.table("hours", "hour_start")

    def rows(self, stream: DataFrame) -> DataFrame:
        hour = hour_start(F.col("transaction_timestamp")).alias("hour_start")
        timestamped = with_time(stream).dropna(subset="transaction_timestamp")
        total_amt = from_cents(F.coalesce(F.sum(to_cents(F.col("amt"))), F.lit(0)))
        hourly_groups = deduplicate_feed(
            timestamped.select("txn_id", hour, "amt")
        ).groupBy("hour_start")
        return hourly_groups.agg(F.count("*").alias("n"), total_amt.alias("total_amt"))

    def take(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch)

    def result(self) -> DataFrame:
        """Return (hour_start, n, total_amt) for every hour that has transactions."""
        return self._hours.read()
