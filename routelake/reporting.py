"""Logging and error reporting for jobs."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame

log = logging.getLogger("routelake")

_ROWS_PER_LOG_LINE = 100


class StepFailed(RuntimeError):
    """Raised when a named job step fails, with the original error chained as the cause."""

    def __init__(self, step_name: str, cause: Exception):
        super().__init__(f"step '{step_name}' failed: {cause}")
        self.step_name = step_name


@contextmanager
def step(name: str) -> Iterator[None]:
    """Run a job step, wrapping any error in a ``StepFailed`` that names the step."""
    log.info("starting step '%s'", name)
    try:
        yield
    except StepFailed:
        raise
    except Exception as error:
        raise StepFailed(name, error) from error


def get_rejection_reason(error: Exception) -> str | None:
    """Return the message a query raised to reject its input, or None for any other error."""
    match = re.search(r"\[USER_RAISED_EXCEPTION] (.*?) SQLSTATE", str(error), re.DOTALL)
    return match and match[1]


def log_rejected_rows(rejected_df: DataFrame, reason: str) -> None:
    """Log every row of a rejected-input report, without truncation."""
    formatted_rows = (", ".join(map(str, row)) for row in rejected_df.toLocalIterator())
    while line := "; ".join(islice(formatted_rows, _ROWS_PER_LOG_LINE)):
        log.warning("%s (%s): %s", reason, ", ".join(rejected_df.columns), line)


def log_rejected_count(rejected_df: DataFrame, reason: str, table: str) -> None:
    """Log the number of rejected rows, if any, and the table that lists them."""
    if count := rejected_df.count():
        log.warning("%d %s, all listed in %s", count, reason, table)
