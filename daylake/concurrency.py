"""Helpers for running independent Spark actions concurrently and isolating failures."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from daylake.errors import DaylakeError

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 8

# Exceptions raised by a failed Spark job, file operation or library check.
JOB_FAILURES = (PySparkException, Py4JJavaError, DaylakeError)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to the items concurrently, so one job's straggler tasks don't leave the cluster idle.

    Waits for all items to finish before raising the first failure.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(min(MAX_THREADS, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_with_bisect_retry(
    action: Callable[[Sequence[Item]], object], items: Sequence[Item]
) -> list[Item]:
    """Process all items as one batch; on failure, recursively retry each half to isolate the failing items.

    Returns the items that fail individually. A failed `action` must leave no partial output.
    """
    if not items:
        return []
    try:
        action(items)
        return []
    except JOB_FAILURES as error:
        if len(items) == 1:
            log.error("%s failed: %s", items[0], error)
            return list(items)
    mid = len(items) // 2
    return run_with_bisect_retry(action, items[:mid]) + run_with_bisect_retry(
        action, items[mid:]
    )
