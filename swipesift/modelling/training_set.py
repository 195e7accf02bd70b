"""Training data partitioned for repeated passes, with each pass shared by multiple model fits.

A pass is one Spark job. Each task computes partial sums for every fit, and only aggregates whose
size is independent of the row count are collected. Passes run on an RDD of NumPy blocks because
there are thousands of them, and query planning would take longer than the pass itself.
"""

import gc
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from operator import add
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from swipesift.features.vectors import FEATURES, vector_length
from swipesift.functions.labels import LABEL
from swipesift.modelling.balancing import ClassCounts
from swipesift.modelling.sparse_rows import SparseRows, vector_parts
from swipesift.session import run_concurrently_as_list
from swipesift.shipping import ship_library
from swipesift.sources.workspace import checkpoint

TRAINING_TASKS_SETTING = "spark.swipesift.trainingTasks"

# Default rows per task, sized for passes that read only non-zero features. Once every core has a
# task, task size grows instead of task count, because each task adds overhead to every pass.
_ROWS_PER_TASK = 50_000
_MOST_ROWS_PER_TASK = 1_000_000

# Maximum skew when all cores are in use: the largest task's row count divided by the average.
_MOST_IMBALANCE = 1.1

# Task startup costs about as much as processing this many rows, counting each row once per fit.
_VISITS_PER_TASK = 40_000
_BLOCK_ROWS = 4096
_UPDATES_PER_CHECKPOINT = 8

# States are already pickled. A serialized storage level would add deserialization to every pass.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Partial sums are merged before collection if their combined size could exceed this limit.
_MOST_FETCHED_BYTES = 128 << 20

# Spark ends a task's input with a small packet, which TCP delays for 40 ms unless the worker has
# sent data. That would double the duration of a short pass, so zero padding is sent once.
_FILLER_BYTES = 1 << 16
_KEPT_HEAP_BYTES = 30 << 20

# Both take the dataset index first. SummarizeFn maps a state to keyed partial sums, and FinalizeFn
# maps a key's total to its result.
SummarizeFn = Callable[[int, Any], Iterable[tuple[Hashable, Any]]]
FinalizeFn = Callable[[int, Any, Any], Any]


class Block(NamedTuple):
    """A batch of training rows within a task. Tree models replace `inputs` with binned features."""

    row_ids: np.ndarray
    labels: np.ndarray
    inputs: SparseRows


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors prepared for repeated passes by one or more fits."""

    vectors: DataFrame
    counts: ClassCounts
    n_tasks: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "TrainingSet":
        """Repartition by row ID, sort within partitions, and checkpoint.

        The partition count is derived from the row count unless `spark.swipesift.trainingTasks`
        is set. Fitted trees do not depend on it.
        """
        return cls.of_each([vectors])[0]

    @classmethod
    def of_each(cls, folds: Sequence[DataFrame]) -> list["TrainingSet"]:
        """Like `of`, for datasets that share passes. Cores are allocated by dataset size."""
        spark = folds[0].sparkSession
        configured_tasks = int(spark.conf.get(TRAINING_TASKS_SETTING, "0"))
        counts = run_concurrently_as_list(
            spark, *(partial(ClassCounts.of, vectors) for vectors in folds)
        )
        sizes = [fold_counts.total for fold_counts in counts]
        n_cores = spark.sparkContext.defaultParallelism
        task_counts = task_shares(sizes, n_cores)
        partition_counts = plan_partition_counts(sizes, n_cores)

        def prepare_fold(number: int) -> "TrainingSet":
            df = folds[number].select("row_id", LABEL, FEATURES)
            partitioned_df = df.repartition(
                configured_tasks or partition_counts[number], "row_id"
            )
            checkpointed_df = checkpoint(partitioned_df.sortWithinPartitions("row_id"))
            return cls(
                checkpointed_df, counts[number], configured_tasks or task_counts[number]
            )

        return run_concurrently_as_list(
            spark, *(partial(prepare_fold, number) for number in range(len(folds)))
        )

    @property
    def n_inputs(self) -> int:
        """The length of the feature vectors."""
        return vector_length(self.vectors)

    def blocks(self, n_rows: int = _BLOCK_ROWS) -> RDD:
        """Return `Block`s of at most `n_rows` rows, without creating per-row Python objects."""
        ship_library(self.vectors.sparkSession)
        df = self.vectors.select("row_id", LABEL, *vector_parts())
        blocks_df = df.mapInArrow(partial(_pack_blocks, n_rows), "block binary")
        return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def task_shares(
    sizes: Sequence[int], n_cores: int, rows_per_task: int = _ROWS_PER_TASK
) -> list[int]:
    """Return the task count for each dataset, balancing the combined load across cores."""
    n_tasks = n_cores * math.ceil(sum(sizes) / (n_cores * _MOST_ROWS_PER_TASK))
    row_counts = np.array(sizes)
    task_counts = np.ones(len(sizes), int)
    while (
        task_counts.sum() < n_tasks
        and (row_counts / task_counts).max() >= rows_per_task
    ):
        task_counts[(row_counts / task_counts).argmax()] += 1
    return task_counts.tolist()


def plan_partition_counts(sizes: Sequence[int], n_cores: int) -> list[int]:
    """Return each dataset's partition count, giving every task the same number of partitions.

    A pass is only as fast as its largest task. When whole tasks cannot balance the load, as with
    five equal folds on eight cores, the datasets get more partitions and a task may span two
    datasets.
    """
    row_counts = np.array(sizes)
    partition_counts = np.array(task_shares(sizes, n_cores))
    n_tasks = partition_counts.sum()
    if n_tasks < n_cores or partition_counts.max() == 1:
        return partition_counts.tolist()
    while (
        row_counts / partition_counts
    ).max() > _MOST_IMBALANCE * row_counts.sum() / partition_counts.sum():
        for _ in range(n_tasks):
            partition_counts[(row_counts / partition_counts).argmax()] += 1
    return partition_counts.tolist()


def repartition_across_cores(
    datasets: Sequence[TrainingSet], rows_per_task: int
) -> list[TrainingSet]:
    """Repartition into smaller tasks for compute-heavy passes, unless task count is configured."""
    spark = datasets[0].vectors.sparkSession
    sizes = [dataset.counts.total for dataset in datasets]
    if int(spark.conf.get(TRAINING_TASKS_SETTING, "0")) > 0:
        return list(datasets)
    task_counts = task_shares(
        sizes, spark.sparkContext.defaultParallelism, rows_per_task
    )
    return [
        (
            replace(
                dataset,
                vectors=dataset.vectors.repartition(n_tasks, "row_id"),
                n_tasks=n_tasks,
            )
            if n_tasks > dataset.n_tasks
            else dataset
        )
        for dataset, n_tasks in zip(datasets, task_counts)
    ]


class Passes:
    """Cached per-block state for several training sets, each identified by its list index.

    Small datasets are coalesced into shared tasks based on the cost of `n_fits` fits per dataset.
    Lost partitions are recomputed from the last checkpoint. Use as a context manager.
    """

    def __init__(
        self,
        datasets: Sequence[TrainingSet],
        init_states: Callable[[int, Iterable[Block]], Iterable[Any]],
        n_fits: int,
    ) -> None:
        spark = datasets[0].vectors.sparkSession

        def build_state_rdd(number: int) -> RDD:
            states = (
                datasets[number].blocks().mapPartitions(partial(init_states, number))
            )
            return states.map(lambda state: (number, state))

        self._needs_merging = any(dataset.n_tasks > 1 for dataset in datasets)
        self._n_rows = sum(dataset.counts.total for dataset in datasets)
        states = spark.sparkContext.union(
            list(map(build_state_rdd, range(len(datasets))))
        )
        if (
            n_tasks := sum(dataset.n_tasks for dataset in datasets)
        ) < states.getNumPartitions():
            states = states.coalesce(n_tasks)
        self._states = self._in_few_tasks(states, n_fits).persist(_STORAGE)
        self._outdated: list[RDD] = []
        self._n_updates = 0

    def __enter__(self) -> "Passes":
        return self

    def __exit__(self, *_: object) -> None:
        for states in (*self._outdated, self._states):
            states.unpersist()

    def update(self, update_state: Callable[[int, Any], Any], n_fits: int) -> None:
        """Update every state for the `n_fits` remaining fits. Evaluated lazily on the next pass."""
        self._outdated.append(self._states)
        states = self._in_few_tasks(self._states, n_fits)
        self._states = states.map(lambda entry: (entry[0], update_state(*entry)))
        self._states.persist(_STORAGE)
        self._n_updates += 1
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            self._states.checkpoint()

    def run(
        self, summarize: SummarizeFn, finish: FinalizeFn
    ) -> dict[tuple[int, Any], Any]:
        """Aggregate by dataset and key, apply `finish` to each total, and collect the results."""
        return dict(self._pass(summarize, finish, self._needs_merging))

    def subtotals(
        self,
        summarize: SummarizeFn,
        max_task_bytes: int,
        pack: FinalizeFn | None = None,
    ) -> dict[tuple[int, Any], list]:
        """Collect partial sums by dataset and key, applying `pack` to each if given.

        `max_task_bytes` bounds the size of one task's sums. Small results skip the shuffle.
        """
        exceeds_limit = (
            max_task_bytes * self._states.getNumPartitions() > _MOST_FETCHED_BYTES
        )
        partial_sums: dict[tuple[int, Any], list] = {}
        for key, sums in self._pass(
            summarize, pack, self._needs_merging and exceeds_limit
        ):
            partial_sums.setdefault(key, []).append(sums)
        return partial_sums

    def totals(
        self, summarize: SummarizeFn, max_task_bytes: int
    ) -> dict[tuple[int, Any], Any]:
        """Sum the `subtotals` for each dataset and key."""
        partial_sums = self.subtotals(summarize, max_task_bytes)
        return {key: reduce(add, sums) for key, sums in partial_sums.items()}

    def _pass(
        self, summarize: SummarizeFn, finish: FinalizeFn | None, merge: bool
    ) -> list[tuple]:
        if merge:
            partial_sums = self._states.mapPartitions(
                partial(_aggregate_partition, summarize)
            )
            totals = partial_sums.reduceByKey(add, partitionFunc=hash)
            results = totals.mapPartitions(partial(_finished, finish)).collect()
        else:
            results = self._states.mapPartitions(
                partial(_aggregate_and_finalize, summarize, finish)
            ).collect()
        while self._outdated:
            self._outdated.pop().unpersist()
        return [(key, result) for key, result in results if key]

    def _in_few_tasks(self, states: RDD, n_fits: int) -> RDD:
        n_tasks = 1 + self._n_rows * n_fits // _VISITS_PER_TASK
        should_coalesce = (
            not self._needs_merging and n_tasks < states.getNumPartitions()
        )
        return states.coalesce(n_tasks) if should_coalesce else states


def _accumulate_sums(
    totals: dict[tuple, Any], summarize: SummarizeFn, number: int, state: Any
) -> None:
    _prepare_worker()
    for key, sums in summarize(number, state):
        if totals.setdefault((number, key), sums) is not sums:
            totals[number, key] += sums


def _aggregate_partition(
    summarize: SummarizeFn, states: Iterable[tuple[int, Any]]
) -> Iterator[tuple[tuple, Any]]:
    totals: dict[tuple, Any] = {}
    for state in states:
        _accumulate_sums(totals, summarize, *state)
    return iter(totals.items())


def _finished(
    finish: FinalizeFn | None, totals: Iterable[tuple]
) -> Iterator[tuple[tuple, Any]]:
    return ((key, finish(*key, sums) if finish else sums) for key, sums in totals)


def _aggregate_and_finalize(
    summarize: SummarizeFn, finish: FinalizeFn | None, states: Iterable[tuple[int, Any]]
) -> Iterator[tuple[tuple, Any]]:
    """Aggregate and finalize one partition, for sums that are not merged on the executors."""
    totals: dict[tuple, Any] = {}
    for index, state in enumerate(states):
        if index == 0:
            yield (), bytes(_FILLER_BYTES)
        _accumulate_sums(totals, summarize, *state)
    yield from _finished(finish, totals.items())


@cache
def _prepare_worker() -> None:
    """Avoid two per-task worker overheads, each comparable to the cost of a short pass.

    Freezing objects excludes them from the garbage collection that follows each task. Allocating
    one larger array stops the allocator from returning working arrays to the OS and then
    page-faulting them back in.
    """
    gc.freeze()
    np.empty(_KEPT_HEAP_BYTES, np.uint8)


def _pack_blocks(
    n_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        row_ids, labels, *parts = rows.columns
        block = Block(
            np.array(row_ids), np.array(labels, np.int8), SparseRows.of(*parts)
        )
        return pa.record_batch({"block": [pickle.dumps(block)]})

    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= n_rows:
            yield serialize_block(buffer[:n_rows])
            buffer = buffer[n_rows:]
    if buffer:
        yield serialize_block(buffer)
