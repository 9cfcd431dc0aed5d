"""Run the Spark jobs of parametrized tests concurrently, since small tables would otherwise leave most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_early(
    request: pytest.FixtureRequest, test: Callable, work: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``work`` with the parameters of each selected case of ``test`` and yield the futures by node id."""
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {case.nodeid: pool.submit(work, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
