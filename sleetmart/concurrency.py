"""Helpers for submitting independent Spark jobs concurrently to make use of idle cores."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently, inheriting the caller's job group and tags, and return their results in order.

    If a step fails, the others run to completion before the first exception is raised.
    """
    first_step, *remaining_steps = steps
    with ThreadPoolExecutor(max(len(remaining_steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step))
            for step in remaining_steps
        ]
        first_result = first_step()
    return [first_result, *(future.result() for future in futures)]


class locked_cached_property(cached_property):
    """A thread-safe cached property. Concurrent callers block on a lock instead of recomputing the value."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
