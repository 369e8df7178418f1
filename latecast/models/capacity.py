"""Limit concurrent model fits to what the executors can cache in memory.

Each boosted fit caches its own binned copy of the training data and scans it once per tree level. Copies that spill
to disk are reread on every scan, which is much slower than waiting for another fit to finish.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from statistics import median_low

from pyspark.sql import SparkSession

# A cached row stores one integer per feature, even for sparse vectors, plus its label, weight and residuals.
_BYTES_PER_FEATURE = 4
_BYTES_PER_ROW = 200

# Leave headroom for joins, sorts and uneven partition placement across executors.
_CACHE_FRACTION = 0.7


def estimate_cache_bytes(rows: int, features: int) -> int:
    """Estimate the executor memory, in bytes, that a boosted fit of this size uses while it runs."""
    return rows * (_BYTES_PER_ROW + _BYTES_PER_FEATURE * features)


def get_cache_budget(spark: SparkSession) -> int:
    """Return the total bytes that running fits may cache on the current executors."""
    executor_infos = spark._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [info.totalOnHeapStorageMemory() for info in executor_infos]
    # One entry is the driver, which caches rows only in local mode, where it is the only entry.
    return int(
        _CACHE_FRACTION
        * median_low(storage_bytes or [0])
        * max(len(storage_bytes) - 1, 1)
    )


class MemoryBudget:
    """A memory budget shared across threads. A request larger than the budget is granted once nothing else is held."""

    def __init__(self) -> None:
        self._changed = threading.Condition()
        self._held = 0

    @contextmanager
    def hold(self, num_bytes: int, get_budget: Callable[[], int]) -> Iterator[None]:
        """Wait until ``num_bytes`` are free and reserve them for the ``with`` block. The budget may vary over time."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._held or self._held + num_bytes <= get_budget()
            )
            self._held += num_bytes
        try:
            yield
        finally:
            with self._changed:
                self._held -= num_bytes
                self._changed.notify_all()


_FIT_MEMORY_BUDGET = MemoryBudget()


@contextmanager
def room_to_fit(spark: SparkSession, rows: int, features: int) -> Iterator[None]:
    """Reserve executor cache memory for a fit of this size, blocking until it is available."""
    with _FIT_MEMORY_BUDGET.hold(
        estimate_cache_bytes(rows, features), lambda: get_cache_budget(spark)
    ):
        yield
