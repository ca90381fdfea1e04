"""Queries that run the failure alert job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.config import FailureRules
from runwatch.functions.times import HOUR, instant
from runwatch.jobs.failure_notifier import FailureNotifier
from runwatch.jobs.mapping import MALFORMED_LINES, refresh_mapping
from runwatch.operators.alerts import ALERT_KEY
from runwatch.operators.messages import COLUMN_BY_MESSAGE_KEY
from runwatch.operators.runs import with_completion_date
from runwatch.plans.sandbox import (
    AS_OF,
    build_failure_notifier,
    is_new,
    create_scratch_table,
)
from runwatch.reports.coverage import poll_statuses
from runwatch.sources.sheet_files import UploadFolder, mapping_table
from runwatch.sources.tables import DataFolder
from runwatch.storage.scratch import new_workspace_path


def failure_alert_job(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one poll: send and record today's unreported failures, and list them oldest first."""
    return build_failure_notifier(DataFolder(spark, folder)).poll(as_of).alerts


def failure_message_export(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export a message for every unreported failure of any date, and read the outbox back."""
    notifier = build_failure_notifier(DataFolder(spark, folder))
    notifier.export_backlog(as_of)
    return notifier.outbox.read().withColumnsRenamed(COLUMN_BY_MESSAGE_KEY)


def scheduled_failure_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Replay twice-daily polls over the full history, recording the alerts and counting them per poll."""
    return poll_statuses(
        build_failure_notifier(DataFolder(spark, folder)).replay_schedule()
    )


def failure_alert_backfill(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    lookback_days: int | None = None,
) -> DataFrame:
    """Backfill the failures that same-day polling missed, numbered within each day."""
    notifier = build_failure_notifier(DataFolder(spark, folder))
    recorded = with_completion_date(
        notifier.backfill(as_of, lookback_days), notifier.rules.zone
    )
    return recorded.select("local_date", "id", *ALERT_KEY)


def failure_job_restart(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Simulate crash recovery: interrupt a poll after sending, rerun it twice, and count the stored rows.

    The restarted job is told to resend the batch. For each task, the number of new ledger rows must
    still equal the number of distinct message ids in the outbox.
    """
    interrupted = build_failure_notifier(DataFolder(spark, folder))
    interrupted.send(interrupted.prepare(as_of))

    restarted = FailureNotifier(spark, interrupted.locations)
    restarted.poll(as_of, resend=True)
    restarted.poll(as_of, resend=True)

    task_key = ["database_name", "schema_name", "task_name"]
    ledger_counts = (
        restarted.ledger.read(is_new)
        .groupBy(*task_key)
        .agg(F.count("*").alias("ledger_rows"))
    )
    message_counts = (
        restarted.outbox.read()
        .groupBy("dbName", "schemaName", "taskName")
        .agg(F.count_distinct("messageId"))
        .toDF(*task_key, "message_ids")
    )
    return ledger_counts.join(message_counts, task_key, "full").fillna(0)


def refreshed_mapping_polls(
    spark: SparkSession,
    folder: str,
    polls: Sequence[datetime] = (AS_OF, AS_OF + 17 * HOUR),
    rules: FailureRules = FailureRules(),
) -> DataFrame:
    """Run each poll after refreshing the mapping from the CSV files uploaded by that time."""
    data = DataFolder(spark, folder)
    upload_folder = UploadFolder(spark, new_workspace_path(spark))
    mapping = mapping_table(spark, new_workspace_path(spark))
    quarantine = create_scratch_table(spark, MALFORMED_LINES)
    notifier = build_failure_notifier(data, rules, mapping.path)
    pending_uploads = data.uploads
    for i, poll_time in enumerate(polls):
        is_uploaded = F.col("uploaded_time") <= instant(poll_time)
        label = f"poll-{i}"
        upload_folder.publish(pending_uploads.filter(is_uploaded), label)
        pending_uploads = pending_uploads.filter(~is_uploaded)
        refresh_mapping(
            upload_folder.lines(rules.dialect),
            label,
            mapping,
            quarantine,
            rules.teams,
            rules.dialect,
        )
        notifier.poll(poll_time)
    return notifier.ledger.read(is_new).select("load_time", *ALERT_KEY)
