"""Streaming failure alerts, which cover the late-arriving runs that same-day polling misses."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch.functions.times import instant
from runwatch.jobs.batches import Batch
from runwatch.jobs.failure_notifier import ALERT_IDENTITY, FailureNotifier
from runwatch.operators.alerts import (
    ALERT_KEY,
    deduplicate_alerts,
    get_unreported_alerts,
)
from runwatch.operators.joins import lookup_join, prefilter_by_keys
from runwatch.operators.runs import failed_runs, filter_not_null
from runwatch.storage.ledgers import Ledger
from runwatch.storage.scratch import snapshot_with_metrics, snapshot
from runwatch.streaming.runner import StreamOptions, for_each_batch

SOURCE = "stream"


def filter_streamed_alerts(ledger: Ledger) -> DataFrame:
    """Return the ledger rows written by this job since the last compaction."""
    return ledger.read(lambda label: label.startswith(SOURCE))


def build_alert_batch(
    runs: DataFrame, notifier: FailureNotifier, now: datetime
) -> Batch:
    """Build the new alerts for one micro-batch using the current mapping.

    A ledger row written by a poll suppresses all alerts for its run. A row written by the stream
    suppresses only the same alert, so the result does not depend on micro-batch boundaries.
    """
    polled_alerts = notifier.ledger.read(lambda label: not label.startswith(SOURCE))
    unreported_alerts = get_unreported_alerts(
        runs, notifier.sheet(), polled_alerts, instant(now), notifier.rules
    )
    completed_micros = F.unix_micros("completed_time")
    alerts, metrics = snapshot_with_metrics(
        deduplicate_alerts(unreported_alerts),
        size=F.count("*"),
        start=F.min(completed_micros),
        end=F.max(completed_micros),
    )
    if metrics.size:
        bounds = [
            F.timestamp_micros(F.lit(bound)) for bound in (metrics.start, metrics.end)
        ]
        alerts_in_range = filter_streamed_alerts(notifier.ledger).filter(
            F.col("completed_time").between(*bounds)
        )
        sent_alerts = prefilter_by_keys(
            alerts_in_range, alerts, ALERT_KEY, metrics.size
        )
        alerts = snapshot(lookup_join(alerts, sent_alerts, ALERT_KEY, "left_anti"))
    return Batch.of(alerts, ALERT_IDENTITY, SOURCE)


def start_failure_alerts(
    runs: DataFrame,
    notifier: FailureNotifier,
    options: StreamOptions,
    since: datetime | None = None,
) -> list[StreamingQuery]:
    """Send and record one alert per failed run and team, however late the run arrives.

    The ledger is the job's only state. Set ``since`` to skip runs that completed before that time, so
    that the first start does not alert on historical failures.
    """
    failures = filter_not_null(
        failed_runs(runs, notifier.rules.scope), "completed_time"
    )
    if since is not None:
        failures = failures.filter(F.col("completed_time") >= instant(since))

    def send_alerts(batch_df: DataFrame, _label: str) -> None:
        with notifier.ledger.listed_once():
            batch = build_alert_batch(batch_df, notifier, datetime.now(timezone.utc))
            notifier.send(batch)
            notifier.record(batch, check_widths=False)

    return [for_each_batch(failures, send_alerts, options)]
