"""Submit independent Spark jobs concurrently, so straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, func: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Call ``func`` concurrently for each name and return the results keyed by name.

    The calls inherit the caller's job group and scheduler pool. If one fails, its error is raised
    after the others have finished, so no writes continue in the background.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
