"""Alert noise reports: failure burst detection and cooldown simulation."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions.states import is_failure
from runwatch.functions.times import floor_time, micros, micros_between
from runwatch.operators.graph import traverse_chains
from runwatch.operators.groups import apply_by_group_size
from runwatch.operators.joins import lookup_join
from runwatch.operators.ordered import min_before, sum_before, with_running_aggregates
from runwatch.operators.runs import filter_not_null
from runwatch.schemas import TASK
from runwatch.storage.scratch import snapshot


def detect_failure_bursts(
    history: DataFrame,
    max_gap: timedelta = timedelta(minutes=30),
    min_failures: int = 5,
) -> DataFrame:
    """Sessionize each graph's failures into bursts, with at most ``max_gap`` between consecutive failures.

    Failures in the same time bucket of length ``max_gap`` always share a burst. Sessionization therefore
    runs on buckets, whose count is bounded by the time range regardless of a graph's failure volume.
    """
    period_key = ["root_task_id", "period"]
    burst_key = ["root_task_id", "burst"]
    task_failures = (
        filter_not_null(history.filter(is_failure()), "root_task_id", "completed_time")
        .groupBy(
            "root_task_id",
            floor_time("completed_time", max_gap).alias("period"),
            "name",
        )
        .agg(
            F.min("completed_time").alias("first_time"),
            F.max("completed_time").alias("last_time"),
            F.count_distinct("completed_time").alias("failures"),
        )
    )
    time_range_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    graph_window = Window.partitionBy("root_task_id").orderBy("period")
    exceeds_gap = micros_between(
        F.lag("last_time").over(graph_window), "first_time"
    ) > micros(max_gap)
    bursts = (
        task_failures.groupBy(*period_key)
        .agg(*time_range_aggs)
        .withColumn("starts_burst", exceeds_gap)
        .select(
            *period_key, F.count_if("starts_burst").over(graph_window).alias("burst")
        )
    )
    return (
        lookup_join(task_failures, bursts, period_key)
        .groupBy(*burst_key)
        .agg(
            *time_range_aggs,
            F.sum("failures").alias("failure_count"),
            F.count_distinct("name").alias("task_count"),
        )
        .filter(F.col("failure_count") >= min_failures)
        .drop("burst")
    )


def apply_alert_cooldown(
    history: DataFrame,
    wait: timedelta = timedelta(hours=6),
    max_folded: int = 1_000_000,
) -> DataFrame:
    """Return the alerts sent under a per-task cooldown of ``wait``, and how many failures each suppresses.

    Each alert depends on the previous one. Tasks with at most ``max_folded`` failures are processed
    in one pass over a sorted array. Larger tasks use an equivalent join-based implementation.
    """
    failures = (
        filter_not_null(history.filter(is_failure()), "completed_time")
        .select(*TASK, F.unix_micros("completed_time").alias("time"))
        .distinct()
    )
    alerts = apply_by_group_size(
        failures,
        TASK,
        max_folded,
        small=partial(_fold_cooldown, wait=micros(wait)),
        large=partial(_traverse_cooldown, wait=micros(wait)),
    )
    return alerts.select(
        *TASK,
        F.timestamp_micros("time").alias("alert_time"),
        (F.col("sent_before").cast("long") + 1).alias("alert_number"),
        F.col("silenced_count").cast("long"),
    )


def _fold_cooldown(failures: DataFrame, wait: int) -> DataFrame:
    times = F.col("times")
    sent_indices = F.col("sent")
    sent_indices_expr = F.aggregate(
        F.sequence(F.lit(0), F.size(times) - 1),
        F.array(F.lit(0)),
        lambda acc, i: F.when(
            times[i] >= times[F.element_at(acc, -1)] + wait, F.array_append(acc, i)
        ).otherwise(acc),
    )
    alerts = F.transform(
        sent_indices,
        lambda i, alert_index: F.struct(
            times[i].alias("time"),
            alert_index.alias("sent_before"),
            (
                F.coalesce(F.get(sent_indices, alert_index + 1), F.size(times)) - i - 1
            ).alias("silenced_count"),
        ),
    )
    return (
        failures.groupBy(*TASK)
        .agg(F.sort_array(F.collect_list("time")).alias("times"))
        .withColumn("sent", sent_indices_expr)
        .select(*TASK, F.inline_outer(alerts))
    )


def _traverse_cooldown(failures: DataFrame, wait: int) -> DataFrame:
    """Link each failure to the first one past its cooldown, then traverse from each task's first failure."""
    time = F.col("time")
    is_failure_event = F.col("is_end") == 0
    events = failures.select(
        "*", F.posexplode(F.array(time, time + wait)).alias("is_end", "mark")
    )
    running_aggregates = with_running_aggregates(
        events,
        TASK,
        [F.desc("mark"), "is_end"],
        later_failures=sum_before(is_failure_event.cast("int")),
        next_failure=min_before(F.when(is_failure_event, time)),
    )
    later_failures = F.col("later_failures")
    links = snapshot(
        running_aggregates.groupBy(*TASK, time.alias("source")).agg(
            F.max(F.when(~is_failure_event, F.col("next_failure"))).alias("target"),
            F.sum(
                F.when(is_failure_event, later_failures).otherwise(-later_failures)
            ).alias("silenced_count"),
        )
    )
    start_nodes = links.groupBy(*TASK).agg(F.min("source").alias("node"))
    return (
        traverse_chains(start_nodes, filter_not_null(links, "target"), TASK)
        .select(
            *TASK, F.col("node").alias("source"), F.col("hops").alias("sent_before")
        )
        .join(links, [*TASK, "source"])
        .select(*TASK, F.col("source").alias("time"), "sent_before", "silenced_count")
    )
