"""Run parametrized test cases concurrently. Each is a small query that spends most of its time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

MAX_WORKERS = 6


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[pytest.Item, Future]]:
    """Submit `run_case` with the parameters of every selected test that uses the requesting fixture."""
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_WORKERS)
    try:
        yield {case: pool.submit(run_case, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
