"""Failure poll coverage reports: alert volume, missed failures and alert latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.config import BUSINESS_TIMEZONE, FailureRules
from runwatch.functions.identity import run_key
from runwatch.functions.times import (
    HOUR,
    ceil_time,
    local_date,
    local_midnight,
    seconds_between,
)
from runwatch.operators.alerts import (
    POLL_STATUS,
    exclude_notified_runs,
    first_eligible_poll_time,
)
from runwatch.operators.joins import lookup_join
from runwatch.operators.mapping import get_mapped_task_names
from runwatch.operators.ordered import nearest_rank_percentiles
from runwatch.operators.runs import with_completion_date, failed_runs, filter_not_null
from runwatch.schemas import TASK


def poll_statuses(
    ledger_df: DataFrame, rules: FailureRules = FailureRules()
) -> DataFrame:
    """Summarize each poll in the ledger with its total alert count, counts per known team and status text."""
    team_counts = [
        F.count_if(F.col("team") == team).alias(f"{team}_count")
        for team in rules.teams.known
    ]
    return (
        ledger_df.groupBy(F.col("load_time").alias("poll_time"))
        .agg(F.count("*").alias("alert_count"), *team_counts)
        .withColumn("status_text", F.format_string(POLL_STATUS, "alert_count"))
    )


def null_id_impact(
    history_df: DataFrame, ledger_df: DataFrame, rules: FailureRules = FailureRules()
) -> DataFrame:
    """Compare daily counts of new failures under null-safe ID matching and ``NOT IN`` semantics.

    Each day is compared with the ledger as of the end of that day. From the first day a null ID is
    recorded, ``blocked`` is true and ``NOT IN`` returns no rows.
    """
    entries_df = filter_not_null(ledger_df, "load_time").withColumn(
        "since", local_date("load_time", rules.zone)
    )
    recorded_df = entries_df.groupBy(run_key().alias("run_key")).agg(
        F.min("since").alias("since")
    )
    failures_df = (
        with_completion_date(failed_runs(history_df, rules.scope), rules.zone)
        .groupBy("local_date", run_key("name").alias("run_key"))
        .agg(F.count("*").alias("rows"), F.count("query_id").alias("rows_with_id"))
    )

    def is_recorded_by_day_end(recorded_date: Column) -> Column:
        return F.coalesce(recorded_date <= F.col("local_date"), F.lit(False))

    def count_new_rows(count_column: str) -> Column:
        return F.sum(
            F.when(is_recorded_by_day_end(F.col("since")), 0).otherwise(
                F.col(count_column)
            )
        )

    has_entries = is_recorded_by_day_end(entries_df.select(F.min("since")).scalar())
    has_null_id = is_recorded_by_day_end(
        entries_df.filter(F.isnull("query_id")).select(F.min("since")).scalar()
    )
    strict_new_rows = (
        F.when(has_null_id, 0)
        .when(has_entries, F.col("new_with_id"))
        .otherwise(F.col("failed_rows"))
    )
    return (
        lookup_join(failures_df, recorded_df, ["run_key"], "left")
        .groupBy("local_date")
        .agg(
            F.sum("rows").alias("failed_rows"),
            count_new_rows("rows").alias("safe_new_rows"),
            count_new_rows("rows_with_id").alias("new_with_id"),
        )
        .withColumns({"strict_new_rows": strict_new_rows, "blocked": has_null_id})
        .drop("new_with_id")
    )


def find_unalerted_failures(
    history_df: DataFrame,
    mapping_df: DataFrame,
    ledger_df: DataFrame,
    rules: FailureRules = FailureRules(),
) -> DataFrame:
    """Return failed runs with no recorded alert, each with the first matching ``reason``.

    'unmapped': no team owns the task. 'after_last_poll': the run completed after the day's last poll.
    'loaded_late': the row arrived after the day's last poll. 'no_query_id': the run has no query ID
    to record. 'not_recorded': a poll should have detected it.
    """
    failures_df = (
        filter_not_null(failed_runs(history_df, rules.scope), "completed_time")
        .groupBy("query_id", *TASK, "completed_time")
        .agg(F.min("loaded_time").alias("first_loaded_time"))
    )
    reason = (
        F.when(F.isnull("is_mapped"), "unmapped")
        .when(
            first_eligible_poll_time(F.col("completed_time"), rules).isNull(),
            "after_last_poll",
        )
        .when(
            first_eligible_poll_time(F.col("first_loaded_time"), rules).isNull(),
            "loaded_late",
        )
        .when(F.isnull("query_id"), "no_query_id")
        .otherwise("not_recorded")
    )
    unreported_df = exclude_notified_runs(failures_df, ledger_df, task_column="name")
    mapped_tasks_df = get_mapped_task_names(mapping_df).withColumn(
        "is_mapped", F.lit(True)
    )
    return lookup_join(unreported_df, mapped_tasks_df, ["name"], "left").select(
        *failures_df.columns, reason.alias("reason")
    )


def poll_schedule_coverage(
    history_df: DataFrame, rules: FailureRules = FailureRules()
) -> DataFrame:
    """Count the failures that same-day polls would detect and miss for every pair of UTC hours.

    Detection depends only on the hour a failure becomes visible and the hours remaining in its
    local completion date. Failures are pre-aggregated on those two keys, so only a few hundred
    rows are evaluated against the 276 schedules.
    """
    day_end = local_midnight(
        F.date_add(local_date("completed_time", rules.zone), 1), rules.zone
    )
    counts_df = (
        filter_not_null(failed_runs(history_df, rules.scope), "completed_time")
        .groupBy(*TASK, "completed_time")
        .agg(
            ceil_time(F.greatest("completed_time", F.min("loaded_time")), HOUR).alias(
                "visible"
            )
        )
        .groupBy(
            F.pmod(F.unix_seconds("visible") / 3600, F.lit(24)).alias("hour"),
            F.greatest(
                F.ceil(seconds_between("visible", day_end) / 3600), F.lit(0)
            ).alias("left"),
        )
        .agg(
            F.count("*").alias("failures"),
            F.sum(seconds_between("completed_time", "visible")).alias("seconds_unseen"),
        )
    )

    schedule_columns = ["first_hour", "second_hour"]
    wait_hours = F.least(
        *[
            F.pmod(F.col(column) - F.col("hour"), F.lit(24))
            for column in schedule_columns
        ]
    )
    is_detected = wait_hours < F.col("left")
    delay_seconds = F.col("seconds_unseen") + 3600 * wait_hours * F.col("failures")
    coverage_df = (
        _explode_poll_schedules(counts_df)
        .groupBy(*schedule_columns)
        .agg(
            F.sum(F.when(is_detected, F.col("failures"))).alias("caught"),
            F.sum(F.when(~is_detected, F.col("failures"))).alias("missed"),
            F.sum(F.when(is_detected, delay_seconds)).alias("delay"),
        )
        .select(
            *schedule_columns,
            "caught",
            "missed",
            F.expr("delay / caught AS mean_delay_seconds"),
        )
    )
    all_schedules_df = _explode_poll_schedules(history_df.sparkSession.range(1)).drop(
        "id"
    )
    return all_schedules_df.join(coverage_df, schedule_columns, "left").fillna(
        0, ["caught", "missed"]
    )


def _explode_poll_schedules(df: DataFrame) -> DataFrame:
    first_hours_df = df.withColumn(
        "first_hour", F.explode(F.sequence(F.lit(0), F.lit(22)))
    )
    later_hours = F.sequence(F.col("first_hour") + 1, F.lit(23))
    return first_hours_df.withColumn("second_hour", F.explode(later_hours))


def alert_latency(ledger_df: DataFrame, zone: str = BUSINESS_TIMEZONE) -> DataFrame:
    """Compute exact percentiles of the latency from failure to ledger entry per team and local week."""
    grouped_latencies = filter_not_null(
        ledger_df, "completed_time", "load_time"
    ).groupBy(
        "team",
        F.trunc(local_date("completed_time", zone), "week").alias("week_start"),
        seconds_between("completed_time", "load_time").alias("seconds"),
    )
    return nearest_rank_percentiles(
        grouped_latencies.count(),
        ["team", "week_start"],
        value="seconds",
        weight="count",
        median_seconds=50,
        p95_seconds=95,
        max_seconds=100,
    ).withColumnRenamed("row_count", "alert_count")
