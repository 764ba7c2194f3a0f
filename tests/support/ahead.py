"""Run parametrized test cases concurrently, since a small Spark job leaves cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest


def prefetch_results(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` with the parameters of each selected test case that uses the calling fixture.

    Yield a function that takes a case's parameters, waits for its future and returns the result.
    """
    cases = (
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    futures = {case: pool.submit(run_case, *case) for case in cases}
    yield lambda *case: futures.pop(case).result()
    pool.shutdown(cancel_futures=True)
