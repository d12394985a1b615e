"""Run slow parametrized tests concurrently, since one small Spark job leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected_cases(
    request: pytest.FixtureRequest,
    test_func: Callable,
    make_check: Callable[..., Callable[[], None]],
) -> dict[str, Future]:
    """Run checks concurrently for the selected cases of ``test_func`` and wait for all of them.

    ``make_check`` builds a check from a case's parameters. Returns completed futures keyed by
    pytest node ID, so that each case can report its own result.
    """
    cases = [item for item in request.session.items if item.function is test_func]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return {
            case.nodeid: pool.submit(make_check(**case.callspec.params))
            for case in cases
        }
