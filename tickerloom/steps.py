"""Helpers for running independent job steps concurrently and retrying failed steps."""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class StepsFailedError(RuntimeError):
    """Raised when one or more job steps fail. ``errors`` maps step names to their exceptions."""

    def __init__(self, errors: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the steps concurrently and wait for all of them to finish, even if some fail."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inherit_job_group(step)) for name, step in steps.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        raise StepsFailedError(errors) from next(iter(errors.values()))
    return {name: future.result() for name, future in futures.items()}


def retry_once(step: Callable[[], Result], delay_seconds: float = 0) -> Result:
    """Run an idempotent step, retrying once on failure. A second failure propagates."""
    try:
        return step()
    except Exception:
        log.warning(
            "A step failed and is tried again in %s s", delay_seconds, exc_info=True
        )
    time.sleep(delay_seconds)
    return step()
