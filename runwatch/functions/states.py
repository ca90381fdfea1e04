"""Predicates on a run's ``state``. Matching is case- and whitespace-sensitive; other values are unknown states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheduler states that trigger an alert, and the subset in which the task itself failed.
FAILURE_STATES = ("FAILED", "FAILED_AND_AUTO_SUSPENDED", "CANCELLED", "SKIPPED")
ERROR_STATES = ("FAILED", "FAILED_AND_AUTO_SUSPENDED")
PENDING_STATES = ("SCHEDULED", "EXECUTING")
SUCCEEDED = "SUCCEEDED"


def has_state(*states: str) -> Column:
    return F.col("state").isin(*states)


def is_failure() -> Column:
    return has_state(*FAILURE_STATES)


def is_error() -> Column:
    return has_state(*ERROR_STATES)


def is_success() -> Column:
    return has_state(SUCCEEDED)


def is_finished() -> Column:
    return has_state(SUCCEEDED, *FAILURE_STATES)
