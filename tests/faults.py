"""Fault injection helpers for simulating mid-run job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) the nth call to a method and assert the job fails."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise SimulatedFailure("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(
            (SimulatedFailure, StreamingQueryException), match="stopped by the test"
        ):
            yield
