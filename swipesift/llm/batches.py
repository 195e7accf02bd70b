"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from swipesift.llm.tables import unique_column_name
from swipesift.operators import arrays
from swipesift.shipping import ship_library

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 4 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

# Batches to shuffle, as (bucket id per record, record columns) pairs.
ShuffleBatches = Iterator[tuple[np.ndarray, Columns]]


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in `ddl`. Only `inputs` are serialized to Python.

    `compute` takes one Arrow array per input. The first input must be a non-null string or
    binary column; its size in bytes determines how batches are sliced.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in arrays.batch_slices(
                pc.binary_length(columns[0]).to_numpy(), slice_bytes
            ):
                computed = compute(*(column[row_slice] for column in columns))
                yield _to_record_batch(computed, arrow_schema).to_struct_array()

    def compute_with_cleanup(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(compute_slices(batches))

    # The UDF is pure, but marking it nondeterministic stops a downstream filter re-evaluating it.
    compute_udf = F.arrow_udf(compute_with_cleanup, schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input{index}") for index, column in enumerate(inputs))
    )
    result_col = unique_column_name(df, "computed")
    fields = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns(fields)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `work` to the non-empty Arrow batches of each partition.

    `work` yields mappings of column name to values that match `schema`.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(
        lambda batches: _release_memory_after(process_partition(batches)), schema
    )


def slice_by_bytes(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches to at most `max_bytes` of `column`. An oversized row gets its own slice."""
    for batch in batches:
        for row_slice in arrays.batch_slices(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def slice_by_rows(batches: Batches, max_rows: int) -> Batches:
    """Slice batches to at most `max_rows` rows each."""
    return (
        batch[i : i + max_rows]
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


def shuffle_records(
    df: DataFrame,
    mappers: Sequence[Callable[[Batches], ShuffleBatches]],
    record_ddl: str,
    reducer: Callable[[Batches], Iterable[Columns]],
    result_ddl: str,
) -> DataFrame:
    """Run one shuffle per mapper, packing small records into one Spark row per batch and bucket.

    The first mapper reads the partitions of `df`. Each subsequent mapper, and finally `reducer`,
    is called once per bucket with the records assigned to that bucket.
    """
    record_schema = StructType.fromDDL(record_ddl)
    arrow_schema = to_arrow_schema(record_schema)
    array_fields = [
        StructField(field.name, ArrayType(field.dataType)) for field in record_schema
    ]

    def pack_records(
        mapper: Callable[[Batches], ShuffleBatches], batches: Batches
    ) -> Iterator[Columns]:
        for buckets, columns in mapper(batches):
            order = np.argsort(buckets, kind="stable")
            starts, lengths = arrays.find_runs(arrays.mark_run_starts(buckets[order]))
            offsets = arrays.lengths_to_offsets(lengths).astype(np.int32)
            records = _to_record_batch(columns, arrow_schema).take(order)
            fields = {
                name: pa.ListArray.from_arrays(offsets, records[name])
                for name in record_schema.names
            }
            yield fields | {"bucket": buckets[order[starts]]}

    for stage, mapper in enumerate(mappers):
        work = partial(pack_records, partial(_map_buckets, mapper) if stage else mapper)
        packed_df = map_batches(
            df, work, StructType([*array_fields]).add("bucket", "long")
        )
        df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(df, partial(_map_buckets, reducer), result_ddl)


def _map_buckets(work: Callable[[Batches], Iterable], batches: Batches) -> Iterator:
    def unpack_records() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            buckets, packed = batch["bucket"].to_numpy(), batch.drop_columns(["bucket"])
            for start, length in zip(
                *arrays.find_runs(arrays.mark_run_starts(buckets))
            ):
                fields = [
                    column.flatten() for column in packed.slice(start, length).columns
                ]
                yield buckets[start], pa.record_batch(fields, packed.schema.names)

    for _, group in groupby(unpack_records(), lambda entry: entry[0]):
        yield from work(records for _, records in group)


def _release_memory_after(results: Iterator) -> Iterator:
    """Yield `results`, then release freed memory to the OS.

    Otherwise each idle worker would stay at its peak memory usage.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    # NumPy allocates through libc rather than the Arrow memory pool.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)
