"""Run slow test cases concurrently, since their small Spark jobs leave most cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, run_case: Callable, cases: Iterable
) -> dict[object, Future]:
    """Run all cases and return a completed future for each. `result()` re-raises any exception."""
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(inheritable_thread_target(spark)(run_case), case)
            for case in cases
        }
