"""Fault injection helpers for testing that an interrupted job recovers when it is rerun."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from wayledger.sources.tables import DatePartitionedTable


@contextmanager
def stopped_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Inject a failure right after `method` completes `calls` times, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, call_then_fail)
        yield


@contextmanager
def stopped_while_swapping_days() -> Iterator[None]:
    """Inject a failure during a date partition overwrite, and assert that the block raises it.

    The first affected partition is left with only one row.
    """
    original = DatePartitionedTable._swap_days

    def fail_after_partial_write(table, df):
        original(table, df.limit(1))
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DatePartitionedTable, "_swap_days", fail_after_partial_write)
        yield
