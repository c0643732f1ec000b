"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 12


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run actions concurrently, so that one action's straggler tasks do not leave the cluster idle.

    The actions inherit the caller's job group. If one fails, its exception is raised after all have finished.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def once(method: Callable[..., T]) -> Callable[..., T]:
    """Memoize a method per instance and arguments. Other callers wait for the first call's result or exception."""

    @wraps(method)
    def wrapper(self, *args):
        new_future = Future()
        cached_future = (
            vars(self)
            .setdefault("_outcomes", {})
            .setdefault((method, args), new_future)
        )
        if cached_future is new_future:
            try:
                new_future.set_result(method(self, *args))
            except BaseException as error:
                new_future.set_exception(error)
        return cached_future.result()

    return wrapper
