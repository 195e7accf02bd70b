"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from swipesift.errors import ConfigurationError
from swipesift.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def prepare_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, made ready for checkpoints.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="swipesift-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    parent = (
        _temporary_folder.get() or f"{prepare_shared_folder(spark)}/swipesift-{app_id}"
    )
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, invalidating any DataFrames backed by them."""
    with files.temporary_folder(spark, prepare_shared_folder(spark)) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to scratch Parquet to avoid recomputation while still allowing column pruning."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage while preserving partitioning and row order."""
    prepare_shared_folder(rows.sparkSession)
    return rows.checkpoint()
