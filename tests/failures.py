"""Failure injection for simulating a job crash at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the nth call to a method and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield
