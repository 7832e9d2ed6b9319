"""Run independent Spark jobs concurrently so that small tables are not blocked by large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``job`` on all items concurrently and return the results by item. Errors are raised after all jobs finish."""
    items = list(items)
    if len(items) < 2:
        return {item: job(item) for item in items}
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
