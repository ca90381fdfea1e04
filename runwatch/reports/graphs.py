"""Task graph run reports, mainly for the workdays on which completion notifications are sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.config import CompletionRules
from runwatch.functions.states import is_failure, is_success
from runwatch.functions.times import local_date, seconds_between
from runwatch.operators.calendar import join_workdays
from runwatch.operators.completion import (
    GRAPH_DAY_KEY,
    get_notified_days,
    is_complete,
    filter_to_workdays,
    get_workday_successes,
)
from runwatch.operators.joins import lookup_join
from runwatch.operators.ordered import sum_before, with_running_aggregates
from runwatch.operators.runs import (
    filter_not_null,
    filter_in_scope,
    filter_by_graphs,
    filter_successful_runs,
)
from runwatch.storage.scratch import snapshot


def rank_successes(
    history: DataFrame, graphs: DataFrame, rules: CompletionRules = CompletionRules()
) -> DataFrame:
    """Rank the successful runs in each monitored graph, most recent first. Ties share a rank."""
    rank_key = ["root_task_id", "completed_time"]
    runs = filter_successful_runs(history, rules.scope)
    ranks = with_running_aggregates(
        filter_by_graphs(runs.groupBy(*rank_key).count(), graphs),
        ["root_task_id"],
        [F.desc_nulls_last("completed_time")],
        later=sum_before("count"),
    ).select(*rank_key, (F.col("later") + 1).alias("recency_rank"))
    return lookup_join(runs, ranks, rank_key).select(
        "root_task_id",
        "recency_rank",
        "query_id",
        "name",
        "database_name",
        "schema_name",
        "state",
        "completed_time",
        "scheduled_time",
    )


def graph_run_outcomes(history: DataFrame) -> DataFrame:
    """Return one row per graph run, with its ``outcome`` across all attempts.

    FAILED: a task failed and never succeeded. OPEN: a task has neither failed nor succeeded.
    RECOVERED: a task failed but succeeded on retry. CLEAN: all tasks succeeded without failures.
    """
    run_id = F.col("graph_run_id")
    task_name = F.col("name")
    attempt = F.col("attempt_number")
    # Grouping sets produce each run's per-task and per-attempt rows in a single scan.
    aggregates = (
        filter_not_null(history, "graph_run_id")
        .groupingSets(
            [[run_id, task_name], [run_id, attempt]], run_id, task_name, attempt
        )
        .agg(
            (F.count_if(is_success()) > 0).alias("succeeded"),
            (F.count_if(is_failure()) > 0).alias("failed"),
            F.min("scheduled_time").alias("scheduled_time"),
            F.max("completed_time").alias("completed_time"),
        )
    )
    is_task_row = task_name.isNotNull()
    succeeded = F.col("succeeded")
    failed = F.col("failed")
    outcome = (
        F.when(F.bool_or(is_task_row & failed & ~succeeded), "FAILED")
        .when(F.bool_or(is_task_row & ~succeeded), "OPEN")
        .when(F.bool_or(failed), "RECOVERED")
        .otherwise("CLEAN")
    )
    return aggregates.groupBy(run_id).agg(
        F.count(task_name).alias("task_count"),
        F.count_if(is_task_row & succeeded).alias("succeeded_tasks"),
        F.count_if(is_task_row & failed).alias("failed_tasks"),
        F.count(attempt).alias("attempt_count"),
        F.min("scheduled_time").alias("first_scheduled_time"),
        F.max("completed_time").alias("last_completed_time"),
        outcome.alias("outcome"),
    )


def missing_tasks(
    history: DataFrame,
    calendar: DataFrame,
    graphs: DataFrame,
    rules: CompletionRules = CompletionRules(),
) -> DataFrame:
    """List the tasks with no successful run for each notification workday on which their graph ran.

    A graph is expected to run every task in its history. If ``gate_passes`` is true, reruns have
    brought the row count up to the threshold, so an incomplete graph triggers a notification.
    """
    runs = filter_in_scope(history, rules.scope).withColumn(
        "local_date", local_date("completed_time", rules.zone)
    )
    # Collapse a task's non-notification dates into one row that only records graph membership.
    success_counts = (
        join_workdays(runs, calendar, rules.workdays, "left")
        .withColumn("local_date", F.when(F.isnotnull("day"), F.col("local_date")))
        .groupBy(*GRAPH_DAY_KEY, "day", "name")
        .agg(F.count_if(is_success()).alias("successes"))
    )
    success_counts = snapshot(filter_by_graphs(success_counts, graphs))
    workday_counts = filter_not_null(success_counts, "day")
    daily_totals = workday_counts.groupBy(*GRAPH_DAY_KEY, "day").agg(
        F.sum("successes").alias("success_rows")
    )
    graph_tasks = success_counts.select("root_task_id", "name").distinct()
    expected_tasks = lookup_join(graph_tasks, daily_totals, ["root_task_id"])
    return (
        expected_tasks.join(
            workday_counts.filter("successes > 0"),
            [*GRAPH_DAY_KEY, "name"],
            "left_anti",
        )
        .groupBy(*GRAPH_DAY_KEY, "day")
        .agg(
            F.sort_array(F.collect_list("name")).alias("missing_tasks"),
            F.max("success_rows").alias("success_rows"),
        )
        .withColumn("gate_passes", is_complete("success_rows", rules))
    )


def notice_timeliness(
    history: DataFrame,
    calendar: DataFrame,
    graphs: DataFrame,
    ledger: DataFrame,
    rules: CompletionRules = CompletionRules(),
) -> DataFrame:
    """Measure each graph's notification delay from when the expected number of distinct tasks had succeeded."""
    first_successes = (
        get_workday_successes(
            filter_to_workdays(history, calendar, rules), calendar, rules
        )
        .groupBy(*GRAPH_DAY_KEY, "day", "name")
        .agg(F.min("completed_time").alias("ready_time"))
    )
    # Spark also applies the row_number limit before the shuffle, so a large graph does not cause skew.
    ready_graphs = (
        filter_by_graphs(first_successes, graphs)
        .withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy(*GRAPH_DAY_KEY).orderBy("ready_time")
            ),
        )
        .filter(F.col("position") == rules.expected)
    )
    return ready_graphs.join(
        get_notified_days(ledger, rules.zone), GRAPH_DAY_KEY, "left"
    ).select(
        *GRAPH_DAY_KEY,
        "day",
        "ready_time",
        "notice_time",
        seconds_between("ready_time", "notice_time").alias("notice_delay_seconds"),
    )
