"""Run independent Spark actions at the same time.

Building several tables that do not depend on each other (the entity tables
of the normalized model, the dimensions of the star) submits each one's
jobs from its own thread, so the scheduler can fill idle cores with tasks of
another table instead of waiting for the slowest task of each stage.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]], *, max_workers: int = 8) -> dict[str, T]:
    """Call every task, concurrently, and return their results by name.
    The first failure is re-raised once all tasks have finished."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
