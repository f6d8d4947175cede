"""Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


class SparkThreadPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_ACTIONS)
        self._spark = spark

    def submit(
        self, action: Callable[..., Result], /, *args, **kwargs
    ) -> Future[Result]:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call `action` on every item concurrently and return the results in input order."""
    with SparkThreadPool(spark) as pool:
        return list(pool.map(action, items))
