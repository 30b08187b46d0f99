"""Retry logic for failed jobs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException, IllegalArgumentException

log = logging.getLogger(__name__)

Result = TypeVar("Result")

MAX_RETRIES = 3

# These indicate invalid arguments or bugs in the job, so retrying cannot help.
_NON_RETRYABLE_ERRORS = (
    AnalysisException,
    IllegalArgumentException,
    AttributeError,
    LookupError,
    TypeError,
    ValueError,
)


def run_with_retries(
    job: Callable[[], Result], retries: int = MAX_RETRIES, delay_seconds: float = 0
) -> Result:
    """Call `job`, retrying up to `retries` times; raise the last error if every attempt fails.

    A job that reuses its load id resumes where it stopped. Non-retryable errors are raised immediately.
    """
    for attempt in range(1, retries + 1):
        try:
            return job()
        except _NON_RETRYABLE_ERRORS:
            raise
        except Exception as error:
            log.warning("Attempt %d of %d failed: %s", attempt, retries + 1, error)
            time.sleep(delay_seconds)
    return job()
