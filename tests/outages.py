"""Inject failures between table writes to verify that jobs can be safely retried."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar
from unittest import mock

from pyspark.errors import StreamingQueryException

from runrate.sources.warehouse import Table, Warehouse

T = TypeVar("T")

_permitted_writes: dict[str, Iterator[int]] = {}


class Outage(Exception):
    """Raised to simulate a cluster failure."""


@contextmanager
def interruptible_writes() -> Iterator[None]:
    """Patch table writes so ``outage_after`` can fail them. Active for the whole test session."""
    original_add_folder = Table._add_folder

    def add_folder_or_fail(table: Table, *args):
        for root, permits in list(_permitted_writes.items()):
            if table.path.startswith(f"{root}/") and next(permits, None) is None:
                raise Outage
        return original_add_folder(table, *args)

    with mock.patch.object(Table, "_add_folder", add_folder_or_fail):
        yield


@contextmanager
def outage_after(warehouse: Warehouse, writes: int) -> Iterator[None]:
    """Allow the given number of writes to ``warehouse``, then fail all subsequent writes."""
    _permitted_writes[warehouse.root] = iter(range(writes))
    try:
        yield
    finally:
        del _permitted_writes[warehouse.root]


def run_with_outages(
    warehouse: Warehouse, job: Callable[[], T], writes_per_attempt: int = 1
) -> T:
    """Retry a job until it succeeds, allowing only ``writes_per_attempt`` writes each time."""
    for attempt in range(20):
        try:
            with outage_after(warehouse, writes_per_attempt):
                result = job()
        except (Outage, StreamingQueryException) as error:
            assert isinstance(error, Outage) or Outage.__name__ in str(error)
        else:
            assert attempt, "the job finished before the first outage"
            return result
    raise AssertionError("the job makes no progress between outages")
