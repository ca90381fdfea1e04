"""Build task graph completion notices from successful runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.config import CompletionRules
from runwatch.functions.times import (
    ceil_time,
    date_in,
    instant,
    local_date,
    truncate_to_millisecond,
)
from runwatch.operators.calendar import join_workdays, get_labelled_workdays
from runwatch.operators.ordered import number_rows
from runwatch.operators.runs import (
    with_completion_date,
    filter_completed_between,
    filter_completed_as_of,
    filter_to_dates,
    filter_by_graphs,
    filter_successful_runs,
)

GRAPH_DAY_KEY = ["root_task_id", "local_date"]

# Status message for a check that is due but sends nothing. Arguments: label, date, count, expected count.
CHECK_STATUS = "Already Mail sent for %s%s | Or Task in progress with Count: %d/%d"


def filter_to_workdays(
    history: DataFrame,
    calendar: DataFrame,
    rules: CompletionRules,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Prune history to the configured workdays so that multi-month queries avoid a full scan."""
    workdays = get_labelled_workdays(calendar, rules.workdays)
    workdays_in_range = workdays.filter(
        F.col("local_date").between(start_date.isoformat(), end_date.isoformat())
    )
    return filter_to_dates(history, workdays_in_range, rules.zone)


def get_workday_successes(
    history: DataFrame, calendar: DataFrame, rules: CompletionRules
) -> DataFrame:
    """Return in-scope successful runs on the configured workdays, with ``local_date`` and ``day`` added."""
    runs = with_completion_date(
        filter_successful_runs(history, rules.scope), rules.zone
    )
    return join_workdays(runs, calendar, rules.workdays)


def get_notified_days(ledger: DataFrame, zone: str) -> DataFrame:
    """Return each graph and date that already has a notice, with its earliest ``notice_time``."""
    return (
        with_completion_date(ledger, zone)
        .groupBy(*GRAPH_DAY_KEY)
        .agg(F.min("load_time").alias("notice_time"))
    )


def exclude_notified_days(
    summaries: DataFrame, ledger: DataFrame, zone: str
) -> DataFrame:
    return summaries.join(get_notified_days(ledger, zone), GRAPH_DAY_KEY, "left_anti")


def count_successes(rules: CompletionRules) -> Column:
    return F.count_distinct("name") if rules.distinct_tasks else F.count("*")


def summarize_completion(successes: DataFrame, rules: CompletionRules) -> DataFrame:
    """Return the success count and latest completion time for each graph and date."""
    return successes.groupBy(*GRAPH_DAY_KEY, "day").agg(
        truncate_to_millisecond(F.max("completed_time")).alias("completed_time"),
        count_successes(rules).alias("count_task"),
    )


def is_complete(count_col: str, rules: CompletionRules) -> Column:
    return (
        F.col(count_col) >= rules.expected
        if rules.at_least
        else F.col(count_col) == rules.expected
    )


def get_due_notices(
    history: DataFrame,
    calendar: DataFrame,
    graphs: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    rules: CompletionRules,
    lookback_days: int | None = 0,
) -> DataFrame:
    """Return the notices due at ``as_of``, including all missed ones if ``lookback_days`` is None."""
    runs = filter_completed_as_of(history, as_of, rules.zone, lookback_days)
    today = date_in(as_of, rules.zone)
    start_date = date.min
    if lookback_days is not None:
        start_date = today - timedelta(days=lookback_days)
        ledger = filter_completed_between(ledger, start_date, today, rules.zone)
    if start_date < today:
        runs = filter_to_workdays(runs, calendar, rules, start_date, today)
    summaries = summarize_completion(
        get_workday_successes(runs, calendar, rules), rules
    )
    return get_unsent_notices(summaries, graphs, ledger, as_of, rules)


def get_unsent_notices(
    summaries: DataFrame,
    graphs: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    rules: CompletionRules,
) -> DataFrame:
    """Return notices, timestamped ``as_of``, for completions of monitored graphs not yet in the ledger."""
    completed = filter_by_graphs(summaries, graphs).filter(
        is_complete("count_task", rules)
    )
    notices = exclude_notified_days(completed, ledger, rules.zone)
    return notices.withColumn("load_time", truncate_to_millisecond(instant(as_of)))


def get_scheduled_notices(
    history: DataFrame,
    calendar: DataFrame,
    graphs: DataFrame,
    ledger: DataFrame,
    check_interval: timedelta,
    rules: CompletionRules,
) -> DataFrame:
    """Return the notices for all scheduled checks in one batch, with the check time as ``load_time``.

    A successful run counts from the first check at which it has both completed and been loaded. A
    graph's count is then a running sum over at most one row per check on that day.
    """
    check_time = ceil_time(F.greatest("completed_time", "loaded_time"), check_interval)
    visible_runs = (
        get_workday_successes(
            filter_to_workdays(history, calendar, rules), calendar, rules
        )
        .withColumn("load_time", check_time)
        .filter(local_date("load_time", rules.zone) == F.col("local_date"))
    )
    increments = (
        _with_count_increment(visible_runs, rules)
        .groupBy(*GRAPH_DAY_KEY, "day", "load_time")
        .agg(
            F.sum("gain").alias("gain"), F.max("completed_time").alias("completed_time")
        )
    )
    running_window = Window.partitionBy(*GRAPH_DAY_KEY).orderBy("load_time")
    running_counts = filter_by_graphs(increments, graphs).withColumns(
        {
            "count_task": F.sum("gain").over(running_window),
            "completed_time": truncate_to_millisecond(
                F.max("completed_time").over(running_window)
            ),
        }
    )
    # All three columns are non-decreasing within a day, so their minimums come from the first passing check.
    first_completions = (
        running_counts.filter(is_complete("count_task", rules))
        .groupBy(*GRAPH_DAY_KEY, "day")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("completed_time", "count_task", "load_time")
            ]
        )
    )
    return exclude_notified_days(first_completions, ledger, rules.zone)


def _with_count_increment(runs: DataFrame, rules: CompletionRules) -> DataFrame:
    """Add ``gain``, the amount each row contributes to its graph's success count."""
    if not rules.distinct_tasks:
        return runs.withColumn("gain", F.lit(1))
    task_window = Window.partitionBy(*GRAPH_DAY_KEY, "name").orderBy("load_time")
    return (
        runs.groupBy(*GRAPH_DAY_KEY, "day", "name", "load_time")
        .agg(F.max("completed_time").alias("completed_time"))
        .withColumn("gain", (F.row_number().over(task_window) == 1).cast("int"))
    )


def assign_ledger_ids(
    notices: DataFrame, ledger: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Assign sequential ids ordered by date and graph, continuing from the ledger's maximum id."""
    max_id = ledger.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = number_rows(notices, [], ["local_date", "root_task_id"], "id", row_count)
    return numbered.withColumn("id", F.col("id") + max_id)


def completion_status(
    history: DataFrame,
    calendar: DataFrame,
    graphs: DataFrame,
    ledger: DataFrame,
    check_times: Sequence[datetime],
    rules: CompletionRules = CompletionRules(),
) -> DataFrame:
    """Report why each check would or would not send a notice for each monitored graph.

    ``status`` is NOT_DUE, ALREADY_SENT, IN_PROGRESS, SENT or OVER_COUNT. ``message`` is the check's
    status message, which does not distinguish these cases. ``run_count`` is 0 if a notice was already sent.
    """
    check_dates = {
        check_time: date_in(check_time, rules.zone) for check_time in check_times
    }
    checks = F.array(
        *[
            F.struct(
                instant(check_time).alias("check_time"),
                F.lit(check_date).alias("local_date"),
            )
            for check_time, check_date in check_dates.items()
        ]
    )
    first_check = min(check_dates)
    last_check = max(check_dates)
    runs = filter_completed_as_of(
        history,
        last_check,
        rules.zone,
        (check_dates[last_check] - check_dates[first_check]).days,
    )
    counts = (
        filter_successful_runs(runs, rules.scope)
        .select("root_task_id", "name", "completed_time", F.inline(checks))
        .filter(local_date("completed_time", rules.zone) == F.col("local_date"))
        .filter(F.col("completed_time") <= F.col("check_time"))
        .groupBy("root_task_id", "check_time")
        .agg(count_successes(rules).alias("successes"))
    )
    notified_days = get_notified_days(ledger, rules.zone).withColumn(
        "announced", F.lit(True)
    )
    graph_checks = graphs.select("root_task_id", F.inline(checks))

    status = (
        F.when(F.isnull("day"), "NOT_DUE")
        .when(F.col("announced"), "ALREADY_SENT")
        .when(is_complete("run_count", rules), "SENT")
        .when(F.col("run_count") < rules.expected, "IN_PROGRESS")
        .otherwise("OVER_COUNT")
    )
    message = F.format_string(
        CHECK_STATUS,
        "day",
        F.col("local_date").cast("string"),
        "run_count",
        F.lit(rules.expected),
    )
    return (
        join_workdays(graph_checks, calendar, rules.workdays, "left")
        .join(counts, ["root_task_id", "check_time"], "left")
        .join(notified_days, GRAPH_DAY_KEY, "left")
        .withColumn(
            "run_count",
            F.when(F.col("announced"), 0).otherwise(F.zeroifnull("successes")),
        )
        .select(
            *GRAPH_DAY_KEY, "check_time", "day", "run_count", status.alias("status")
        )
        .withColumn(
            "message", F.when(~F.col("status").isin("NOT_DUE", "SENT"), message)
        )
    )
