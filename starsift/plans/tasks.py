"""Helpers for sizing tasks and running independent Spark actions concurrently."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
# At full parallelism, tasks grow to this multiple of their target workload before more are added.
MAX_TASK_LOAD = 100
MAX_TASKS = 200_000


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the number of shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def task_count(
    spark: SparkSession, total_work: float, work_per_task: float, width: int = 0
) -> int:
    """Return the partition count for a compute-bound stage.

    Adaptive execution sizes partitions by bytes and would run such a stage in too few tasks.
    A nonzero ``width`` overrides ``get_parallelism``.
    """
    target_tasks = int(total_work // work_per_task) + 1
    return max(
        min(target_tasks, width or get_parallelism(spark)),
        min(target_tasks // MAX_TASK_LOAD, MAX_TASKS),
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with its tasks, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Modules pickled by value import the function above, so this module must be pickled by value too.
register_pickle_by_value(__name__)
