"""Run small Spark checks concurrently, since running them sequentially would leave most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_together(
    request: pytest.FixtureRequest, check: Callable[[str, str], object]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check(job, folder)`` for each selected test in the module parametrized by ``job`` and ``tables``."""
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    )
    cases = [
        (test.callspec.params["job"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            (job, tables): pool.submit(check, job, request.getfixturevalue(tables))
            for job, tables in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
