"""Builders for sandboxed jobs that read a data folder and write only to scratch workspaces."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from runwatch.config import (
    CompletionLocations,
    CompletionRules,
    FailureLocations,
    FailureRules,
)
from runwatch.jobs.completion_notifier import CompletionNotifier
from runwatch.jobs.failure_notifier import FailureNotifier
from runwatch.sources.tables import DataFolder
from runwatch.storage.scratch import new_workspace_path
from runwatch.storage.tables import StoredTable

# Next scheduled poll for a data folder: 23:00 Los Angeles time on the second workday of December.
AS_OF = datetime(2024, 12, 4, 7, tzinfo=timezone.utc)

COPY = "copy"
LOAD = "load"


def is_new(label: str) -> bool:
    """Return whether the label identifies a new ledger write rather than the initial copy."""
    return label != COPY


def create_scratch_table(spark: SparkSession, schema: StructType) -> StoredTable:
    return StoredTable(spark, new_workspace_path(spark), schema)


def build_failure_notifier(
    data: DataFolder,
    rules: FailureRules = FailureRules(),
    mapping_path: str | None = None,
) -> FailureNotifier:
    """Build a failure notifier with an empty outbox, a ledger copy and, by default, the folder's mapping."""
    workspace = new_workspace_path(data.spark)
    locations = FailureLocations(
        history=data.location("task_history"),
        mapping=mapping_path or data.location("team_mapping_raw"),
        routes=data.location("team_routes"),
        ledger=f"{workspace}/ledger",
        outbox=f"{workspace}/outbox/failure",
        quarantine=f"{workspace}/quarantine",
    )
    notifier = FailureNotifier(data.spark, locations, rules)
    notifier.ledger.append(data.failure_ledger, COPY, check_widths=False)
    return notifier


def build_completion_notifier(
    data: DataFolder, rules: CompletionRules = CompletionRules()
) -> CompletionNotifier:
    """Build a completion notifier with an empty outbox and a copy of the folder's ledger."""
    workspace = new_workspace_path(data.spark)
    locations = CompletionLocations(
        history=data.location("task_history"),
        calendar=data.location("workday_calendar"),
        graphs=data.location("watched_graphs"),
        ledger=f"{workspace}/ledger",
        outbox=f"{workspace}/outbox/success",
    )
    notifier = CompletionNotifier(data.spark, locations, rules)
    notifier.ledger.append(data.success_ledger, COPY, check_widths=False)
    return notifier
