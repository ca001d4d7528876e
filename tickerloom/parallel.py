"""Submit independent Spark jobs concurrently, so that short jobs don't leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


class JobPool(ThreadPoolExecutor):
    """Thread pool whose tasks inherit the caller's job group, tags and scratch scope."""

    def __init__(self, spark: SparkSession, max_workers: int = 5) -> None:
        super().__init__(max_workers)
        self._spark = spark

    def submit(
        self, func: Callable[..., Result], /, *args: Any, **kwargs: Any
    ) -> Future[Result]:
        thread_target = inheritable_thread_target(self._spark)(func)
        return super().submit(copy_context().run, thread_target, *args, **kwargs)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item concurrently and return the results in input order."""
    with JobPool(spark) as pool:
        return list(pool.map(func, items))
