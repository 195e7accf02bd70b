"""Exactly-once ingestion of the live feed into a landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from swipesift.features.row_level import with_time
from swipesift.sources.schemas import FEED
from swipesift.streaming.job import StreamJob, deduplicate_feed

_LANDED_SCHEMA = (
    StructType([*FEED])
    .add("transaction_timestamp", "timestamp_ntz")
    .add("status", "string")
    .add("area", "string")
)


class Landing(StreamJob):
    """Stores each transaction once, quarantining those missing a timestamp, card number or amount.

    Accepted and quarantined rows are partitions of one file sink, whose log commits each batch
    to both atomically.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        status = (
            F.when(F.isnull("transaction_timestamp"), "bad_time")
            .when(F.isnull("cc_num"), "no_card")
            .when(F.isnull("amt"), "no_amount")
            .otherwise("ok")
        )
        area = F.when(F.col("status") == "ok", "accepted").otherwise("quarantined")
        validated = (
            with_time(deduplicate_feed(stream))
            .withColumn("status", status)
            .withColumn("area", area)
        )
        sink = (
            validated.select(_LANDED_SCHEMA.names)
            .writeStream.format("parquet")
            .partitionBy("area")
        )
        return sink.option("path", f"{self.folder}/transactions")

    def result(self) -> DataFrame:
        """Return all ingested transactions with their validation `status`."""
        return self.spark.read.schema(_LANDED_SCHEMA).parquet(
            f"{self.folder}/transactions"
        )

    def accepted(self) -> DataFrame:
        """Return the transactions that passed validation, with all their data columns."""
        return self.result().where(F.col("area") == "accepted").drop("area", "status")

    def quarantined(self) -> DataFrame:
        """Return the transactions that failed validation, with the reason in `status`."""
        return self.result().where(F.col("area") == "quarantined").drop("area")
