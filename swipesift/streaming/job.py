"""Base classes and helpers for streaming jobs: output tables, checkpoints and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swipesift.sources import files
from swipesift.sources.keyed_tables import KeyedTable
from swipesift.sources.versions import OutputFolder
from swipesift.sources.workspace import temporary_scratch

# State is unbounded without a watermark, so keep it on disk with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that maintains tables in `folder` and resumes from its checkpoint on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at an interval such as "30 seconds"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _apply_state_store_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the `result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def output(self, name: str) -> OutputFolder:
        """Return the job's versioned output with the given name."""
        return OutputFolder(self.spark, f"{self.folder}/{name}")

    def table(self, name: str, *keys: str) -> KeyedTable:
        """Return the named output as a table with one row per key."""
        return KeyedTable(self.output(name), keys)


class MicroBatchJob(StreamJob):
    """A job that writes its tables with `foreachBatch`, deleting scratch data after each batch."""

    output_mode = "append"

    @abstractmethod
    def rows(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `take`."""

    @abstractmethod
    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. The last batch may be replayed after a restart."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.rows(stream).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self._take_and_tidy)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process available data. If none has ever arrived, an empty batch creates the tables."""
        self.start(stream).awaitTermination()
        if not files.list_names(self.spark, f"{self.folder}/progress/commits"):
            self._take_and_tidy(
                self.spark.createDataFrame([], self.rows(stream).schema), -1
            )
        return self.result()

    def _take_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch.sparkSession):
            self.take(batch, batch_id)


def deduplicate_feed(feed: DataFrame, id_column: str = "txn_id") -> DataFrame:
    """Drop redelivered transactions. Duplicates can arrive at any time, so all IDs stay in state.

    Streaming deduplication shuffles all rows with the same ID to one task. Deduplicating each
    Arrow batch before the shuffle prevents skew from a heavily duplicated transaction.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates([id_column])


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults to unset state store options for queries started inside the block."""
    unset = [
        name for name in _STATE_STORE_DEFAULTS if spark.conf.get(name, None) is None
    ]
    for name in unset:
        spark.conf.set(name, _STATE_STORE_DEFAULTS[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)
