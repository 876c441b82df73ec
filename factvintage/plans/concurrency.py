"""Run independent Spark jobs concurrently so that small jobs do not wait in a queue."""

from collections.abc import Callable
from concurrent.futures import Executor, Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(
    pool: Executor, spark: SparkSession, func: Callable, *args: object
) -> Future:
    """Run ``func`` in a thread that inherits the caller's job group and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run all jobs and return their results. Exceptions are raised after all jobs finish."""
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [submit(pool, spark, job) for job in jobs]
    return [future.result() for future in futures]
