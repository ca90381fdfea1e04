"""Reports on task failure rates, errors and failure patterns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runwatch.config import BUSINESS_TIMEZONE
from runwatch.jobs.summaries import FailingTaskSketches
from runwatch.plans.sandbox import AS_OF, LOAD
from runwatch.reports import errors, noise, reliability, timelines
from runwatch.sources.tables import DataFolder
from runwatch.storage.scratch import new_workspace_path


def failure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up failure rates by task, schema and database, with a grand total."""
    return reliability.failure_rates(DataFolder(spark, folder).history)


def team_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's daily failure count and rolling 7-day failure rate."""
    data = DataFolder(spark, folder)
    return reliability.team_trend(data.history, data.sheet)


def slow_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful runs that took more than three times their task's median duration."""
    return reliability.find_slow_successes(DataFolder(spark, folder).history)


def approx_run_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate median and tail quantiles of run duration per graph."""
    return reliability.duration_quantiles(DataFolder(spark, folder).history)


def approx_failing_task_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and weekly distinct failing tasks per database from persisted daily sketches."""
    sketches = FailingTaskSketches(spark, new_workspace_path(spark))
    sketches.add(DataFolder(spark, folder).history, LOAD, BUSINESS_TIMEZONE)
    return sketches.estimates()


def failure_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group each task's consecutive failures into incidents and compute time to recovery."""
    return timelines.build_incidents(DataFolder(spark, folder).history)


def flaky_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Find tasks that frequently alternate between success and failure."""
    return timelines.compute_flakiness(DataFolder(spark, folder).history)


def overdue_tasks(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find tasks that have stopped running, for example after an automatic suspension."""
    return timelines.find_stale_tasks(DataFolder(spark, folder).history, as_of)


def alert_storms(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of closely spaced failures within a graph."""
    return noise.detect_failure_bursts(DataFolder(spark, folder).history)


def alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle alerts to one per task every six hours and report the failures each one suppresses."""
    return noise.apply_alert_cooldown(DataFolder(spark, folder).history)


def error_spike_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hours in which an error code affected far more tasks than in the preceding week."""
    return errors.detect_error_spikes(DataFolder(spark, folder).history)


def top_failing_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 procedures by failure count in each schema."""
    return errors.worst_procedures(DataFolder(spark, folder).history)


def error_signature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Group failures by error code and normalized message, and flag new errors."""
    return errors.signature_catalog(DataFolder(spark, folder).history)


def frequent_error_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalized error messages that each account for at least 0.5% of all errors."""
    return errors.frequent_signatures(DataFolder(spark, folder).history)
