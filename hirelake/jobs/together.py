"""Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, names: Collection[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``action`` concurrently for each name in the caller's job group; return all results."""
    with ThreadPoolExecutor(max_workers=max(len(names), 1)) as pool:
        futures = {
            n: pool.submit(inheritable_thread_target(spark)(action), n) for n in names
        }
    return {name: future.result() for name, future in futures.items()}
