"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_WORKERS = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], workers: int = DEFAULT_WORKERS
) -> list[Any]:
    """Run the actions, at most ``workers`` at a time, and return their results in order.

    The actions inherit the caller's job group and scheduler pool, so cancelling the group cancels them too.
    After an error, running actions finish and pending ones are cancelled.
    """
    if workers == 1 or len(actions) <= 1:
        return [action() for action in actions]
    pool = ThreadPoolExecutor(max_workers=workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = DEFAULT_WORKERS,
) -> dict[Item, Result]:
    """Apply ``action`` to every item using :func:`run_concurrently`, and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(
                spark, *(partial(action, item) for item in items), workers=workers
            ),
        )
    )
