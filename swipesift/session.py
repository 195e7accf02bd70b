"""SparkSession setup for the CLI and concurrent submission of Spark jobs."""

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K", bound=Hashable)
V = TypeVar("V")

PARALLEL_JOBS_SETTING = "spark.swipesift.parallelJobs"

# About this many small model fits saturate the scheduler. Higher concurrency is no faster and
# accumulates broadcast variables faster than Spark cleans them up, slowing the whole session.
DEFAULT_PARALLEL_JOBS = 6

# Results never depend on these settings; any Spark 4 session can run the library.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job reuses more distinct query plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("swipesift")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    tasks: Mapping[K, Callable[[], V]],
    max_workers: int | None = None,
) -> dict[K, V]:
    """Submit independent Spark work to a thread pool in order and return the results by key.

    A model fit is a long sequence of short jobs with most executors idle in between,
    so running several fits concurrently improves cluster utilization.
    """
    parallelism = int(spark.conf.get(PARALLEL_JOBS_SETTING, str(DEFAULT_PARALLEL_JOBS)))
    pool = ThreadPoolExecutor(min(parallelism, max_workers or parallelism))
    try:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(task)
            )
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently_as_list(
    spark: SparkSession, *tasks: Callable[[], Any]
) -> list[Any]:
    """Run tasks with `run_concurrently` and return their results in argument order."""
    return list(run_concurrently(spark, dict(enumerate(tasks))).values())
