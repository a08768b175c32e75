"""Run independent Spark actions concurrently so that small stages do not leave cores idle."""

from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


class ConcurrentActionRunner:
    """Runs actions in background threads. Exiting the ``with`` block waits for all of them.

    Actions inherit the caller's job group, so cancelling the caller's jobs also cancels theirs.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._threads = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
        self._started: list[Future] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._threads.shutdown()

    def start(self, action: Callable[[], object]) -> None:
        """Submit ``action`` without blocking."""
        self._started.append(
            self._threads.submit(inheritable_thread_target(self._spark)(action))
        )

    def results(self) -> list:
        """Wait for all actions and return results in submission order. Raises the first error."""
        return [future.result() for future in self._started]


def map_concurrently[T](
    spark: SparkSession, names: Collection[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Run ``action`` concurrently over a small collection of names and return results by name.

    Errors propagate only after all actions have finished.
    """
    with ConcurrentActionRunner(spark) as runner:
        for name in names:
            runner.start(partial(action, name))
        return dict(zip(names, runner.results()))
