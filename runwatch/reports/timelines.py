"""Task run timeline reports: incidents, flakiness and staleness."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runwatch.functions.states import (
    has_state,
    is_error,
    is_failure,
    is_finished,
    is_success,
)
from runwatch.functions.times import DAY, floor_time, instant, seconds_between
from runwatch.operators.groups import estimate_shuffle_partitions
from runwatch.operators.joins import lookup_join
from runwatch.operators.ordered import max_before, with_running_aggregates
from runwatch.operators.runs import filter_not_null
from runwatch.schemas import RUN_KEY, TASK


def build_incidents(history: DataFrame, period: timedelta = DAY) -> DataFrame:
    """Group a task's failures up to its next success into one incident. Open incidents have no recovery time.

    Runs are sorted within each ``period``, so a high-volume task is spread across partitions. Failures
    at the end of a period are then resolved by the first success in any later period.
    """
    num_partitions = estimate_shuffle_partitions(history)
    completed_time = F.col("completed_time")
    # Like groupBy, this deduplicates before the shuffle, but it also sorts, which greatly improves compression.
    row_number = F.row_number().over(
        Window.partitionBy(*TASK, "failure", "success").orderBy("failure")
    )
    outcomes = (
        filter_not_null(history.filter(is_finished()), "completed_time")
        .select(
            *TASK,
            F.when(is_failure(), completed_time).alias("failure"),
            F.when(is_success(), completed_time).alias("success"),
        )
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .withColumn("period", floor_time(F.coalesce("failure", "success"), period))
        .repartition(num_partitions, *TASK, "period")
    )
    following_window = _following_rows_window([*TASK, "period"], "failure", "success")
    full_window = following_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earliest_success = F.min("success")
    # Keep a segment for each period's first success even without failures, as it may close an earlier incident.
    segments = (
        outcomes.withColumns(
            {
                "recovered_time": earliest_success.over(following_window),
                "first_success": earliest_success.over(full_window),
            }
        )
        .filter("failure IS NOT NULL OR success = first_success")
        .groupBy(*TASK, "period", "recovered_time", "first_success")
        .agg(
            F.min("failure").alias("first"),
            F.max("failure").alias("last"),
            F.count("failure").alias("failures"),
        )
    )
    # Segments between two successes in one period are complete. Only the rest, at most two per period, need merging.
    complete_in_period = F.when(
        F.col("recovered_time") > F.col("first_success"), F.col("period")
    )
    merge_key = [*TASK, "complete_in"]
    return (
        segments.withColumn("complete_in", complete_in_period)
        .repartition(num_partitions, *merge_key)
        .withColumn(
            "recovered_time",
            F.min("recovered_time").over(
                _following_rows_window(merge_key, "last", "recovered_time")
            ),
        )
        .filter("failures > 0")
        .groupBy(*merge_key, "recovered_time")
        .agg(
            F.min("first").alias("first_failed_time"),
            F.max("last").alias("last_failed_time"),
            F.sum("failures").alias("failure_count"),
        )
        .select(
            *TASK,
            "first_failed_time",
            "last_failed_time",
            "failure_count",
            "recovered_time",
        )
        .withColumn(
            "recovery_seconds", seconds_between("first_failed_time", "recovered_time")
        )
    )


def _following_rows_window(
    partition_cols: list[str], failure_col: str, success_col: str
) -> WindowSpec:
    """Build a window over the current row and all chronologically later rows.

    Rows are ordered by ``success_col``, falling back to ``failure_col``. On a tie, the failure counts as later.
    """
    return Window.partitionBy(*partition_cols).orderBy(
        F.coalesce(success_col, failure_col).desc(), F.asc_nulls_first(success_col)
    )


def compute_flakiness(history: DataFrame, period: timedelta = DAY) -> DataFrame:
    """Find tasks that flip between success and error, and compute their flip rates.

    Errors with the same running success count form a streak. A streak adds one flip if a success
    precedes it and one if a success follows. Successes are counted within each ``period``, then streaks
    at period boundaries are merged using one summary row per task and period.

    Timestamps are nearly unique, so deduplicating with groupBy would hold a whole file in a hash table.
    Duplicates are instead dropped during the sort, with errors taking precedence, so more data means
    more Spark tasks rather than larger ones.
    """
    num_partitions = estimate_shuffle_partitions(history)
    period_window = Window.partitionBy(*TASK, "period").orderBy("completed_time")
    outcomes = (
        filter_not_null(history.filter(is_success() | is_error()), "completed_time")
        .select(*TASK, "completed_time", is_success().alias("succeeded"))
        .withColumn("period", floor_time("completed_time", period))
        .repartition(num_partitions, *TASK, "period")
        .withColumn(
            "previous",
            F.lag("completed_time").over(
                period_window.orderBy("completed_time", "succeeded")
            ),
        )
        .filter("previous IS DISTINCT FROM completed_time")
    )
    prior_successes = F.col("before")
    total_successes = F.col("total")
    streak_length = F.col("streak")
    inner_streak_length = F.when(
        (prior_successes > 0)
        & (prior_successes < total_successes)
        & (streak_length > 0),
        streak_length,
    )
    period_summaries = (
        outcomes.withColumns(
            _running_success_counts(F.col("succeeded").cast("long"), period_window)
        )
        .groupBy(*TASK, "period", prior_successes, total_successes)
        .agg(F.count_if(~F.col("succeeded")).alias("streak"))
        .groupBy(*TASK, "period")
        .agg(
            F.max(total_successes).alias("successes"),
            F.sum(F.when(prior_successes == 0, streak_length)).alias("leading"),
            F.sum(
                F.when(
                    (prior_successes == total_successes) & (total_successes > 0),
                    streak_length,
                )
            ).alias("trailing"),
            F.sum(inner_streak_length).alias("inner_errors"),
            F.count(inner_streak_length).alias("inner_streaks"),
            F.max(inner_streak_length).alias("longest_inner"),
        )
    )
    # A period's inner streaks are already complete, so emit them as one row with a null "before" value.
    streak_segments = F.expr(
        """stack(3, before - successes, leading, 0L, NULL, before, trailing, 0L, NULL,
                    NULL, inner_errors, inner_streaks, longest_inner)"""
    ).alias("before", "errors", "inner_streaks", "longest_inner")
    flip_count = F.coalesce(
        (prior_successes > 0).cast("long")
        + (prior_successes < total_successes).cast("long"),
        2 * F.sum("inner_streaks"),
    )
    error_count = F.sum("errors")
    return (
        period_summaries.repartition(num_partitions, *TASK)
        .withColumns(
            _running_success_counts(
                F.col("successes"), Window.partitionBy(*TASK).orderBy("period")
            )
        )
        .select(*TASK, total_successes, streak_segments)
        .filter("errors > 0 AND total > 0")
        .groupBy(*TASK, prior_successes, total_successes)
        .agg(
            error_count.alias("errors"),
            flip_count.alias("flips"),
            F.coalesce(F.max("longest_inner"), error_count).alias("streak"),
        )
        .groupBy(*TASK)
        .agg(
            (F.max(total_successes) + error_count).alias("outcome_count"),
            error_count.alias("failure_count"),
            F.sum("flips").alias("flip_count"),
            (F.sum("flips") / (F.max(total_successes) + error_count - 1)).alias(
                "flip_rate"
            ),
            F.max(streak_length).alias("longest_failure_streak"),
        )
    )


def _running_success_counts(successes: Column, window: WindowSpec) -> dict[str, Column]:
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "before": F.sum(successes).over(window),
        "total": F.sum(successes).over(full_window),
    }


def find_stale_tasks(history: DataFrame, now: datetime, min_runs: int = 3) -> DataFrame:
    """Find tasks that have gone unscheduled for longer than their longest previous gap between runs.

    These tasks are not running, so they produce no failures to alert on.
    """
    history_to_date = history.filter(F.col("scheduled_time") <= instant(now))
    # The mean gap between rows is a lower bound on the longest gap, which rules out most tasks cheaply.
    candidates = (
        history_to_date.groupBy(*TASK)
        .agg(
            F.count("*").alias("row_count"),
            seconds_between(F.min("scheduled_time"), F.max("scheduled_time")).alias(
                "active"
            ),
            seconds_between(F.max("scheduled_time"), instant(now)).alias("silent"),
        )
        .filter(
            (F.col("row_count") >= min_runs)
            & F.expr("ceil(silent) * (row_count - 1) >= active")
        )
    )
    runs = (
        lookup_join(history_to_date, candidates, TASK, "left_semi")
        .groupBy(*RUN_KEY)
        .agg(
            (F.count_if(has_state("FAILED_AND_AUTO_SUSPENDED")) > 0).alias("suspended")
        )
    )
    runs_with_previous = with_running_aggregates(
        runs, TASK, ["scheduled_time"], previous=max_before("scheduled_time")
    )
    return (
        runs_with_previous.groupBy(*TASK)
        .agg(
            F.count("*").alias("run_count"),
            F.max("scheduled_time").alias("last_scheduled_time"),
            F.max(seconds_between("previous", "scheduled_time")).alias(
                "longest_gap_seconds"
            ),
            seconds_between(F.max("scheduled_time"), instant(now)).alias(
                "silent_seconds"
            ),
            F.max_by("suspended", "scheduled_time").alias("was_suspended"),
        )
        .filter(
            (F.col("run_count") >= min_runs)
            & F.expr("silent_seconds > longest_gap_seconds")
        )
    )
