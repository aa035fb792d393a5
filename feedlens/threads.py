"""Concurrent execution of a job's independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions in separate threads and return their results in order.

    Cores left idle by one action's low-parallelism stages are available to the others.

    All actions finish before the first error is raised, so none is still writing during a retry.
    They inherit the caller's job group, so cancelling the group cancels them.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
