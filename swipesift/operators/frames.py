"""Helpers for reshaping DataFrames and building small, bounded tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Upper bound on the number of partitions in a Spark shuffle.
_MAX_PARTITIONS = 2**24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[Any, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames, tagging each row with its source name in a new first column."""
    return union_all(
        df.select(F.lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def records(entries: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column with one row per entry. Entries map names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in entry.items()))
        for entry in entries
    ]
    return F.inline(F.array(*structs))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing rows or partitions.

    Spark fuses a chain of projections into one Java method, and the JVM interprets any method over
    8,000 bytes instead of JIT-compiling it. A no-op coalesce breaks the chain.
    """
    return df.coalesce(_MAX_PARTITIONS)


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `rank`. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Embed driver-side rows in the plan as a local relation, which needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def collect_as_local_table(summary_df: DataFrame) -> DataFrame:
    """Eagerly collect a summary into a local relation so that it is never recomputed.

    Use only for results whose size is fixed by the query, such as one row per column or slice.
    """
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )
