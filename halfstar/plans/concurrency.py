"""Helpers for running independent Spark actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 6

# Reference count and original value of each config override, keyed by (session, config key).
_HOLDERS = Counter()
_ORIGINALS = {}
_SETTINGS_LOCK = Lock()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results in order.

    Overlapping jobs keeps the cluster busy while straggler tasks finish. The actions inherit the
    caller's job group, scheduler pool and scratch scope. If one fails, its exception is raised
    after the others have finished.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def memoize[T](compute: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that runs ``compute`` on first call and caches the result."""
    cached, lock = cache(compute), Lock()

    def get() -> T:
        with lock:
            return cached()

    return get


@contextmanager
def holding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session config values, restoring them when the last concurrent caller exits."""
    with _SETTINGS_LOCK:
        for name, value in settings.items():
            _ORIGINALS.setdefault((spark, name), spark.conf.get(name))
            _HOLDERS[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in settings:
                _HOLDERS[spark, name] -= 1
                if not _HOLDERS[spark, name]:
                    del _HOLDERS[spark, name]
                    spark.conf.set(name, _ORIGINALS.pop((spark, name)))
