"""Replay a data folder through the streaming jobs in arrival order, restarting between loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runwatch.operators.alerts import ALERT_KEY, route_recipients
from runwatch.operators.completion import GRAPH_DAY_KEY
from runwatch.operators.runs import with_completion_date
from runwatch.plans.sandbox import (
    build_completion_notifier,
    build_failure_notifier,
    is_new,
)
from runwatch.schemas import TASK
from runwatch.sources.tables import DataFolder
from runwatch.storage.scratch import new_workspace_path
from runwatch.streaming.alerts import start_failure_alerts, filter_streamed_alerts
from runwatch.streaming.completion import start_completion_notices
from runwatch.streaming.deadlines import AlertDeadlineMonitor
from runwatch.streaming.dedup import FailureDeduplicator
from runwatch.streaming.deliveries import DeliveryTracker
from runwatch.streaming.health import TaskHealthMonitor
from runwatch.streaming.rates import FailureRateMonitor
from runwatch.streaming.replay import ReplayFeed, replay
from runwatch.streaming.runner import StreamOptions
from runwatch.streaming.stuck import StuckRunMonitor


def _build_history_feed(data: DataFolder, *extra_columns: str) -> ReplayFeed:
    """Build a replay feed of all task history with the columns every stream reads plus ``extra_columns``."""
    history_df = data.history.select(
        *TASK, "state", "completed_time", "loaded_time", *extra_columns
    )
    return ReplayFeed(history_df, "loaded_time")


def _build_stream_options(spark: SparkSession) -> StreamOptions:
    """Build options with a new checkpoint and state partitions set to the current default parallelism."""
    return StreamOptions(
        new_workspace_path(spark),
        state_partitions=spark.sparkContext.defaultParallelism,
    )


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on failed runs as they arrive, once per run and team."""
    data = DataFolder(spark, folder)
    notifier = build_failure_notifier(data)
    history_feed = _build_history_feed(
        data, "query_id", "query_text", "error_code", "error_message"
    )
    replay(
        partial(
            start_failure_alerts,
            notifier=notifier,
            options=_build_stream_options(spark),
        ),
        history_feed,
    )
    alerts_df = route_recipients(filter_streamed_alerts(notifier.ledger), data.routes)
    return alerts_df.select(*ALERT_KEY, "emails")


def stream_daily_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Emit a notice for each watched graph in the micro-batch containing its eighth success of a workday."""
    data = DataFolder(spark, folder)
    notifier = build_completion_notifier(data)
    history_feed = _build_history_feed(data, "root_task_id")
    replay(
        partial(
            start_completion_notices,
            notifier=notifier,
            options=_build_stream_options(spark),
        ),
        history_feed,
    )
    notices_df = with_completion_date(notifier.ledger.read(is_new), notifier.rules.zone)
    return notices_df.select(*GRAPH_DAY_KEY, "day", "count_task")


def stream_dedup_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate failed runs, quarantining rows that arrive at least 48 hours late."""
    job = FailureDeduplicator(spark, new_workspace_path(spark))
    history_feed = _build_history_feed(DataFolder(spark, folder), "query_id")
    replay(partial(job.start, options=_build_stream_options(spark)), history_feed)
    return job.read()


def stream_failure_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each schema's failure rate over a one-hour window sliding every 15 minutes."""
    job = FailureRateMonitor(spark, new_workspace_path(spark))
    replay(
        partial(job.start, options=_build_stream_options(spark)),
        _build_history_feed(DataFolder(spark, folder)),
    )
    return job.read()


def stream_task_health(spark: SparkSession, folder: str) -> DataFrame:
    """Track each task's last success, last failure and failure count since its last success."""
    job = TaskHealthMonitor(spark, new_workspace_path(spark))
    replay(
        partial(job.start, options=_build_stream_options(spark)),
        _build_history_feed(DataFolder(spark, folder)),
    )
    return job.read()


def stream_stuck_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect runs that were observed executing and either finished over an hour later or never finished."""
    job = StuckRunMonitor(spark, new_workspace_path(spark))
    history_feed = _build_history_feed(
        DataFolder(spark, folder), "scheduled_time", "query_start_time"
    )
    replay(partial(job.start, options=_build_stream_options(spark)), history_feed)
    return job.read()


def stream_alert_deadline(spark: SparkSession, folder: str) -> DataFrame:
    """Match each failed run to its first ledger entry within 12 hours, if any."""
    data = DataFolder(spark, folder)
    job = AlertDeadlineMonitor(spark, new_workspace_path(spark))
    ledger_feed = ReplayFeed(
        data.failure_ledger.select("query_id", "load_time"), "load_time"
    )
    replay(
        partial(job.start, options=_build_stream_options(spark)),
        _build_history_feed(data, "query_id"),
        ledger_feed,
    )
    return job.read()


def stream_outbox_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Track one delivery per failure message and recipient, ignoring duplicates in the outbox."""
    job = DeliveryTracker(spark, new_workspace_path(spark))
    outbox_feed = ReplayFeed(DataFolder(spark, folder).outbox_files, "written_time")
    replay(partial(job.start, options=_build_stream_options(spark)), outbox_feed)
    return job.read()
