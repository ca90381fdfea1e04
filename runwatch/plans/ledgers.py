"""Ledger maintenance, ledger audits and failure poll coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.jobs.ledger_upkeep import (
    compact_failure_ledger,
    initialize_ledger,
    summarize_load_outcomes,
)
from runwatch.jobs.summaries import ReportedIdFilter
from runwatch.plans.sandbox import COPY, LOAD
from runwatch.reports import audits, coverage
from runwatch.sources.tables import DataFolder
from runwatch.storage.ledgers import Ledger, failure_ledger, success_ledger
from runwatch.storage.scratch import new_workspace_path


def ledger_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize both ledgers from existing records, twice to exercise idempotency, and return row counts."""
    data = DataFolder(spark, folder)
    workspace = new_workspace_path(spark)

    def initialize_twice(kind: str, ledger: Ledger, records_df: DataFrame) -> DataFrame:
        quarantine = ledger.quarantine_at(f"{workspace}/{kind}_quarantine")
        initialize_ledger(ledger, quarantine, records_df)
        initialize_ledger(ledger, quarantine, records_df)
        return summarize_load_outcomes(ledger, quarantine).select(
            F.lit(kind).alias("ledger"), "*"
        )

    failure_table = failure_ledger(spark, f"{workspace}/failure_ledger")
    success_table = success_ledger(spark, f"{workspace}/success_ledger")
    return initialize_twice("failure", failure_table, data.failure_ledger).union(
        initialize_twice("success", success_table, data.success_ledger)
    )


def failure_ledger_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a copy of the failure ledger, deduplicating by run and team."""
    ledger = failure_ledger(spark, new_workspace_path(spark))
    ledger.append(DataFolder(spark, folder).failure_ledger, COPY, check_widths=False)
    return compact_failure_ledger(ledger)


def ledger_membership_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Check failed run IDs against a persisted Bloom filter built from the ledger."""
    data = DataFolder(spark, folder)
    bloom_filter = ReportedIdFilter(spark, new_workspace_path(spark))
    bloom_filter.rebuild(data.failure_ledger, LOAD)
    return bloom_filter.screen(data.history)


def success_ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each recorded notice against the workday calendar and task history."""
    data = DataFolder(spark, folder)
    return audits.audit_notices(data.success_ledger, data.history, data.calendar)


def ledger_null_id_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the daily failures that ``NOT IN`` drops once the ledger contains a null ID."""
    data = DataFolder(spark, folder)
    return coverage.null_id_impact(data.history, data.failure_ledger)


def unalerted_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return failed runs missing from the ledger, with the reason the polls missed each one."""
    data = DataFolder(spark, folder)
    return coverage.find_unalerted_failures(
        data.history, data.sheet, data.failure_ledger
    )


def poll_hours_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute failure coverage and detection delay for every twice-daily poll schedule."""
    return coverage.poll_schedule_coverage(DataFolder(spark, folder).history)


def alert_latency_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Compute failure-to-alert latency per team and week."""
    return coverage.alert_latency(DataFolder(spark, folder).failure_ledger)
