"""Reliability reports: failure rates and run durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.config import FailureRules
from runwatch.functions.states import is_success
from runwatch.functions.times import (
    SECOND,
    local_date,
    micros,
    micros_between,
    seconds_between,
)
from runwatch.operators.groups import apply_by_group_size, estimate_shuffle_partitions
from runwatch.operators.joins import lookup_join
from runwatch.operators.mapping import get_task_owners
from runwatch.operators.ordered import ROWS_PER_TASK, nearest_rank_percentiles
from runwatch.operators.runs import filter_not_null, get_run_outcomes
from runwatch.schemas import TASK
from runwatch.storage.scratch import snapshot_to_parquet

# Deduplication key for the successful runs of a task.
_TIMING_COLUMNS = ["duration", "completed_time"]

# Limit tasks sorted in a single partition to a fraction of its size to keep partitions balanced.
MAX_SORTED_ROWS = ROWS_PER_TASK // 10

# Enough hash buckets to keep the average bucket well below MAX_SORTED_ROWS.
_BUCKETS_PER_PARTITION = 100


def failure_rates(history: DataFrame) -> DataFrame:
    """Compute run counts and failure rates per task, rolled up by schema, by database and overall."""
    scope_level = (
        F.when(F.grouping("database_name") == 1, "total")
        .when(F.grouping("schema_name") == 1, "database")
        .when(F.grouping("name") == 1, "schema")
        .otherwise("task")
    )
    # Pre-aggregate by task, because rollup replicates its input once per level.
    return (
        get_run_outcomes(history)
        .groupBy(*TASK)
        .agg(F.count("*").alias("finished"), F.count_if("failed").alias("failed"))
        .rollup(*TASK)
        .agg(
            scope_level.alias("scope_level"),
            F.sum("finished").alias("finished_runs"),
            F.sum("failed").alias("failed_runs"),
        )
        .filter("finished_runs > 0")
        .select("scope_level", *TASK, "finished_runs", "failed_runs")
        .withColumn("failure_rate", F.col("failed_runs") / F.col("finished_runs"))
    )


def team_trend(
    history: DataFrame, sheet: DataFrame, rules: FailureRules = FailureRules()
) -> DataFrame:
    """Count each team's runs by scheduled date and compute its trailing seven-day failure rate.

    A run counts once for every team that owns its task, or under 'unmapped' if there is no owner.
    """
    daily_counts = (
        get_run_outcomes(history)
        .groupBy("name", local_date("scheduled_time", rules.zone).alias("local_date"))
        .agg(F.count("*").alias("finished"), F.count_if("failed").alias("failed"))
    )
    window_7d = (
        Window.partitionBy("team")
        .orderBy(F.unix_date("local_date"))
        .rangeBetween(-6, 0)
    )
    failure_rate_7d = F.sum("failed_runs").over(window_7d) / F.sum(
        "finished_runs"
    ).over(window_7d)
    return (
        lookup_join(daily_counts, get_task_owners(sheet, rules.teams), ["name"], "left")
        .fillna({"team": "unmapped"})
        .groupBy("team", "local_date")
        .agg(
            F.sum("finished").alias("finished_runs"),
            F.sum("failed").alias("failed_runs"),
        )
        .withColumn("failure_rate_7d", failure_rate_7d)
    )


def _filter_timed_successes(history: DataFrame) -> DataFrame:
    return history.filter(
        is_success() & (F.col("completed_time") >= F.col("query_start_time"))
    )


def _get_success_durations(history: DataFrame) -> DataFrame:
    duration = micros_between("query_start_time", "completed_time")
    return (
        _filter_timed_successes(history)
        .withColumn("duration", duration)
        .select(*TASK, *_TIMING_COLUMNS)
    )


def find_slow_successes(
    history: DataFrame,
    factor: int = 3,
    min_runs: int = 5,
    max_sorted: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Find successful runs that took over ``factor`` times their task's exact median duration.

    Tasks with fewer than ``min_runs`` successes have no meaningful baseline and are excluded. A small
    task is shuffled once and sorted in a single partition. A large task, with over ``max_sorted``
    rows, stays distributed to avoid skew.
    """
    num_partitions = estimate_shuffle_partitions(history)
    duration = F.col("duration")

    def compute_medians(
        runs: DataFrame, max_group_size: int | None = None
    ) -> DataFrame:
        medians = nearest_rank_percentiles(
            runs, TASK, "duration", F.lit(1), max_group_size, median=50
        )
        return medians.filter(F.col("row_count") >= min_runs)

    def filter_slow_runs(runs: DataFrame, medians: DataFrame) -> DataFrame:
        return (
            lookup_join(runs, medians, TASK)
            .filter(duration > factor * F.col("median"))
            .select(
                *TASK,
                F.timestamp_micros(F.unix_micros("completed_time") - duration).alias(
                    "query_start_time"
                ),
                "completed_time",
                (duration / micros(SECOND)).alias("duration_seconds"),
                (F.col("median") / micros(SECOND)).alias("median_seconds"),
            )
        )

    def process_small_tasks(df: DataFrame) -> DataFrame:
        duration_window = Window.partitionBy(*TASK).orderBy(*_TIMING_COLUMNS)
        same_duration, same_end_time = (
            F.col(name).eqNullSafe(F.lag(name).over(duration_window))
            for name in _TIMING_COLUMNS
        )
        # Sorting first puts repeated long task names together, so the shuffle data compresses much better.
        runs = (
            _get_success_durations(df)
            .sortWithinPartitions(*TASK, *_TIMING_COLUMNS)
            .repartition(num_partitions, *TASK)
            .withColumns(
                {
                    "repeated": same_duration & same_end_time,
                    "shortest": F.min(duration).over(duration_window),
                }
            )
            .filter(~F.col("repeated"))
        )
        # The minimum duration is a lower bound on the median, so use it to prune rows before the join.
        candidates = runs.filter(duration > factor * F.col("shortest"))
        return filter_slow_runs(candidates, compute_medians(runs, max_sorted))

    def process_large_tasks(df: DataFrame) -> DataFrame:
        timings = _get_success_durations(df)
        # Materialize the medians so Spark knows their size and can broadcast them when small, avoiding a shuffle.
        medians = snapshot_to_parquet(compute_medians(timings.distinct()))
        return filter_slow_runs(timings, medians).distinct()

    # A bucket's row count is an upper bound for each of its tasks and is computed without shuffling task names.
    bucket = F.pmod(F.xxhash64(*TASK), F.lit(num_partitions * _BUCKETS_PER_PARTITION))
    return apply_by_group_size(
        history.withColumn("bucket", bucket),
        ["bucket"],
        max_sorted,
        process_small_tasks,
        process_large_tasks,
    )


def duration_quantiles(history: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p95 and p99 run durations per graph, with a relative rank error of ``1 / accuracy``."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    duration = seconds_between("query_start_time", "completed_time")
    estimates = F.percentile_approx(duration, list(quantiles.values()), accuracy)
    return (
        filter_not_null(_filter_timed_successes(history), "root_task_id")
        .groupBy("root_task_id")
        .agg(
            F.count("*").alias("run_count"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )
