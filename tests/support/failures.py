"""Fault injection helpers for failing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: type,
    method: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Inject a failure into calls to ``method`` that match ``when``, and assert that the block raises it.

    If ``after`` is true, the original method runs before the failure is raised.
    """
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        should_fail = when(*args)
        result = original(*args, **kwargs) if after or not should_fail else None
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield
