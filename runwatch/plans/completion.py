"""Queries that run the completion job and report on the graphs it watches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runwatch import schemas
from runwatch.config import CompletionRules
from runwatch.functions.times import DAY, HOUR
from runwatch.jobs.calendar import validate_calendar
from runwatch.operators.completion import GRAPH_DAY_KEY, completion_status
from runwatch.operators.messages import COLUMN_BY_MESSAGE_KEY
from runwatch.operators.runs import with_completion_date
from runwatch.plans.sandbox import (
    AS_OF,
    LOAD,
    build_completion_notifier,
    create_scratch_table,
)
from runwatch.reports import graphs
from runwatch.sources.tables import DataFolder


def completion_notice_job(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one check: send and record a notice for each watched graph with exactly eight successes today."""
    return build_completion_notifier(DataFolder(spark, folder)).check(as_of)


def success_message_export(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export a message for every unsent month-start notice, and read the outbox back.

    The payload contains neither the graph nor the date, so both are read from the file path.
    """
    notifier = build_completion_notifier(DataFolder(spark, folder))
    notifier.export_backlog(as_of)
    return notifier.outbox.read().withColumnsRenamed(COLUMN_BY_MESSAGE_KEY)


def repeated_completion_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Replay hourly checks over the full history and record which check sends each graph's notice."""
    notifier = build_completion_notifier(DataFolder(spark, folder))
    recorded = with_completion_date(
        notifier.replay_schedule(every=HOUR), notifier.rules.zone
    )
    return recorded.select(*GRAPH_DAY_KEY, "day", "completed_time", "load_time")


def completion_notice_backfill(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill missed notices using the safer threshold of at least eight distinct tasks."""
    rules = CompletionRules(distinct_tasks=True, at_least=True)
    return build_completion_notifier(DataFolder(spark, folder), rules).backfill(
        as_of, lookback_days=None
    )


def completion_status_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 3
) -> DataFrame:
    """Report per graph why a check at this time of day sends a notice or not, for the last ``days`` days."""
    data = DataFolder(spark, folder)
    check_times = [as_of - days_ago * DAY for days_ago in range(days)]
    status = completion_status(
        data.history, data.calendar, data.graphs, data.success_ledger, check_times
    )
    return status.drop("check_time")


def month_start_workdays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's first two workdays, along with any calendar gaps and conflicts."""
    quarantine = create_scratch_table(spark, schemas.WORKDAY_CALENDAR)
    return validate_calendar(DataFolder(spark, folder).calendar, LOAD, quarantine)


def graph_success_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the successes of each watched graph, most recent first."""
    data = DataFolder(spark, folder)
    return graphs.rank_successes(data.history, data.graphs)


def graph_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each graph run across its retries as clean, recovered, failed or still open."""
    return graphs.graph_run_outcomes(DataFolder(spark, folder).history)


def month_start_missing_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """List the tasks missing from each watched graph on a month's first or second workday."""
    data = DataFolder(spark, folder)
    return graphs.missing_tasks(data.history, data.calendar, data.graphs)


def month_start_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each watched graph's completion time and notice latency on month-start workdays."""
    data = DataFolder(spark, folder)
    return graphs.notice_timeliness(
        data.history, data.calendar, data.graphs, data.success_ledger
    )
