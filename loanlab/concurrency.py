"""Helpers that improve executor utilization by running actions concurrently and repartitioning expensive work."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 8
_ROW_GROUP_BYTES = 128 * 2**20


class CachedRowLimiter:
    """Limits the total rows cached by concurrent actions so they do not evict each other's data."""

    def __init__(self):
        self._held = 0
        self._released = threading.Condition()

    @contextmanager
    def holding(self, row_count: int, limit: int) -> Iterator[None]:
        """Block until ``row_count`` rows can be reserved within ``limit``. An oversized action runs alone."""
        with self._released:
            self._released.wait_for(
                lambda: self._held == 0 or self._held + row_count <= limit
            )
            self._held += row_count
        try:
            yield
        finally:
            with self._released:
                self._held -= row_count
                self._released.notify_all()


class SharedContext(Generic[Item]):
    """A reference-counted context manager, opened by the first concurrent user and closed by the last."""

    def __init__(self, context_factory: Callable[[], AbstractContextManager[Item]]):
        self._open = context_factory
        self._opened = ExitStack()
        self._lock = threading.Lock()
        self._users = 0
        self._value = None

    def __enter__(self) -> Item:
        with self._lock:
            if not self._users:
                self._value = self._opened.enter_context(self._open())
            self._users += 1
            return self._value

    def __exit__(self, *_) -> None:
        with self._lock:
            self._users -= 1
            if not self._users:
                self._opened.close()


class BatchedAction(Generic[Item, Result]):
    """Combines single-item calls from multiple threads into batched calls to an action.

    Batches run serially. Each waits ``linger_seconds`` before starting and includes all calls queued by then.
    """

    def __init__(
        self,
        action: Callable[[Sequence[Item]], Sequence[Result]],
        linger_seconds: float,
    ):
        self._action = action
        self._patience = linger_seconds
        self._joining = threading.Lock()
        self._running = threading.Lock()
        self._next: tuple[list[Item], Future] = [], Future()

    def __call__(self, item: Item) -> Result:
        with self._joining:
            batch, future = self._next
            index = len(batch)
            batch.append(item)
        if index == 0:
            try:
                future.set_result(self._run(batch))
            except BaseException as error:
                future.set_exception(error)
        return future.result()[index]

    def _run(self, batch: Sequence[Item]) -> Sequence[Result]:
        with self._running:
            time.sleep(self._patience)
            with self._joining:
                self._next = [], Future()
            return self._action(batch)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    A model fit is hundreds of short jobs with the executors idle in between, and a report table is too small to
    saturate them. Concurrent submission uses that idle capacity. The threads inherit the caller's job group.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, **actions: Callable[[], Result]
) -> dict[str, Result]:
    """Run the actions concurrently and return their results keyed by name."""
    return dict(
        zip(
            actions,
            map_concurrently(spark, lambda action: action(), actions.values()),
            strict=True,
        )
    )


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its files would use fewer than half of them.

    Use before expensive per-row work. Spark splits even small files, but only one task reads each Parquet row group.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    estimated_row_groups = max(len(df.inputFiles()), size_bytes // _ROW_GROUP_BYTES)
    return df.repartition(num_cores) if estimated_row_groups < num_cores / 2 else df


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count for expensive per-row work. AQE would coalesce by data size alone."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
