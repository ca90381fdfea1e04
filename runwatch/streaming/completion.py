"""Streaming completion notices, sent as soon as a graph's last expected success arrives."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch import schemas
from runwatch.jobs.completion_notifier import CompletionNotifier
from runwatch.operators.completion import (
    GRAPH_DAY_KEY,
    summarize_completion,
    get_unsent_notices,
    get_workday_successes,
)
from runwatch.operators.joins import prefilter_by_keys
from runwatch.operators.runs import filter_completed_between
from runwatch.storage.scratch import snapshot_with_metrics
from runwatch.storage.tables import KeyedTable
from runwatch.streaming.runner import StreamOptions, for_each_batch

TASK_DAY_KEY = [*GRAPH_DAY_KEY, "day", "name"]
FINISHED_TASKS = schemas.build_schema(
    root_task_id=schemas.STRING,
    local_date=schemas.DATE,
    day=schemas.STRING,
    name=schemas.STRING,
    completed_time=schemas.TIMESTAMP,
)


def start_completion_notices(
    runs: DataFrame, notifier: CompletionNotifier, options: StreamOptions
) -> list[StreamingQuery]:
    """Count successes per graph and workday, and notify when a monitored graph reaches its expected count.

    A single batch can push a count past the expected value, so the threshold check is always "at least".
    Other dates are filtered out first, which limits the state to two rows per graph and month.
    The calendar is read once at startup, and the monitored graphs are reloaded for every batch.

    Structured Streaming does not support distinct counts. To count distinct tasks, the state holds one row
    per task. These rows are mirrored to a table next to the checkpoint and recounted for updated graphs.
    """
    rules = replace(notifier.rules, at_least=True)
    successes = get_workday_successes(runs, notifier.calendar(), rules)
    task_table = KeyedTable(
        notifier.spark, options.part("tasks").checkpoint, FINISHED_TASKS, TASK_DAY_KEY
    )

    def send_notices(batch_df: DataFrame, label: str) -> None:
        updates, metrics = snapshot_with_metrics(
            batch_df,
            size=F.count("*"),
            start=F.min("local_date"),
            end=F.max("local_date"),
        )
        if not metrics.size:
            return
        summaries = updates
        if rules.distinct_tasks:
            task_table.upsert(updates, label)
            in_date_range = F.col("local_date").between(metrics.start, metrics.end)
            finished_tasks = task_table.read_keys(
                lambda df: prefilter_by_keys(
                    df.filter(in_date_range), updates, GRAPH_DAY_KEY, metrics.size
                )
            )
            summaries = summarize_completion(finished_tasks, rules)
        now = datetime.now(timezone.utc)
        with notifier.ledger.listed_once():
            ledger = filter_completed_between(
                notifier.ledger.read(), metrics.start, metrics.end, rules.zone
            )
            notices = notifier.batch_of(
                get_unsent_notices(summaries, notifier.graphs(), ledger, now, rules)
            )
            notifier.send(notices)
            notifier.record(notices)

    if rules.distinct_tasks:
        aggregates = successes.groupBy(*TASK_DAY_KEY).agg(
            F.max("completed_time").alias("completed_time")
        )
    else:
        aggregates = summarize_completion(successes, rules)
    return [for_each_batch(aggregates, send_notices, options, "update")]
