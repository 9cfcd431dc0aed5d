"""Helpers for logging the outcome of job steps and running independent steps concurrently."""

import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the start and the outcome of a stage. Exceptions are logged and re-raised so that the job fails."""
    log.info("Started: %s", name)
    try:
        yield
    except Exception:
        log.exception("Failed: %s", name)
        raise
    log.info("Finished: %s", name)


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], fn: Callable[[Item], Result]
) -> list[Result]:
    """Submit the Spark jobs of a few independent steps concurrently, so small tables don't leave the cluster idle.

    Results are returned in the order of ``items``. If a step fails, the others finish before its exception is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn), item) for item in items
        ]
    return [future.result() for future in futures]
