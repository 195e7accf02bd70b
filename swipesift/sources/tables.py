"""Batch and streaming readers for the input tables, with validation before processing starts."""

import posixpath
from collections.abc import Callable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipesift.errors import InputError
from swipesift.session import run_concurrently
from swipesift.sources import files, schemas
from swipesift.sources.csv_files import csv_columns, read_csv, read_numbered_csv

V = TypeVar("V")

SPLIT_TABLES = {"train": "txn_train", "test": "txn_test"}
_CSV_EXTENSIONS = (".csv", ".csv.gz")


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path: `NAME.parquet`, or `NAME.csv` if only that exists."""
    parquet = f"{data_dir}/{name}.parquet"
    csv = f"{data_dir}/{name}.csv"
    return (
        csv
        if not files.exists(spark, parquet) and files.exists(spark, csv)
        else parquet
    )


def split_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the paths of the training and holdout files in `data_dir`, keyed by split."""
    return {
        split: table_path(spark, data_dir, name) for split, name in SPLIT_TABLES.items()
    }


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet or CSV file or folder with `schema`, ignoring extra columns."""
    if _is_csv(path):
        return read_csv(
            spark, path, _validate_columns(spark, path, schema, as_csv=True), schema
        )
    _validate_columns(spark, path, schema, as_csv=False)
    return spark.read.schema(schema).parquet(path)


def read_transactions(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read multiple transaction files, reporting all validation failures in a single error."""
    return _read_all(paths, partial(read_input, spark, schema=schemas.TRANSACTIONS))


def read_raw_files(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Parse one transaction CSV file per split, regardless of extension, and add `record_no`.

    All headers are validated before any record is read.
    """
    schema = schemas.TRANSACTIONS
    columns = _read_all(
        paths, partial(_validate_columns, spark, schema=schema, as_csv=True)
    )
    read_tasks = {
        split: partial(read_numbered_csv, spark, path, columns[split], schema)
        for split, path in paths.items()
    }
    return run_concurrently(spark, read_tasks)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `schemas.TABLES` from `data_dir`."""
    return read_input(spark, table_path(spark, data_dir, name), schemas.TABLES[name])


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled training file from `data_dir`."""
    return read_table(spark, data_dir, SPLIT_TABLES["train"])


def read_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the training and holdout files from `data_dir`, keyed by split."""
    return read_transactions(spark, split_paths(spark, data_dir))


def read_feature_list(spark: SparkSession, path: str) -> DataFrame:
    """Read feature names from a text file, one per line, into a `feature` column."""
    _require_path_exists(spark, path)
    return spark.read.text(path).toDF("feature").where("feature != ''")


def stream_input(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, or replay a single file."""
    _require_path_exists(spark, path)
    if files.is_file(spark, path):
        # The file source accepts a folder or a glob pattern, but not a plain file path.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `schemas.TABLES` as a stream."""
    return stream_input(spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name])


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(_CSV_EXTENSIONS)


def _validate_columns(
    spark: SparkSession, path: str, schema: StructType, as_csv: bool
) -> dict[str, str]:
    """Check that the input has all `schema` columns and return its headers by column name."""
    _require_path_exists(spark, path)
    try:
        if as_csv:
            columns = csv_columns(spark, path)
        else:
            columns = {name: name for name in spark.read.parquet(path).columns}
    except AnalysisException as error:
        raise InputError(f"Input {path} holds no readable files.") from error
    missing = [name for name in schema.names if name not in columns]
    if missing:
        raise InputError(f"Input {path} lacks the columns {', '.join(missing)}.")
    return columns


def _read_all(paths: Mapping[str, str], read: Callable[[str], V]) -> dict[str, V]:
    results, errors = {}, []
    for split, path in paths.items():
        try:
            results[split] = read(path)
        except InputError as error:
            errors.append(str(error))
    if errors:
        raise InputError(" ".join(errors))
    return results


def _require_path_exists(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise InputError(f"Input {path} does not exist.")
