"""Error reports by error code, message signature and stored procedure."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions.states import is_error, is_failure
from runwatch.functions.text import procedure_name, sanitize_message
from runwatch.functions.times import HOUR, floor_time, micros, micros_between
from runwatch.operators.runs import filter_not_null
from runwatch.schemas import TASK
from runwatch.storage.scratch import snapshot_with_metrics


def detect_error_spikes(
    history: DataFrame, baseline_hours: int = 168, factor: int = 5, min_tasks: int = 3
) -> DataFrame:
    """Count affected tasks per error code and UTC hour, and compare with the trailing hourly mean.

    An hour with at least ``min_tasks`` tasks and over ``factor`` times the mean is flagged as a
    spike, which suggests a shared outage.
    """
    baseline_window = (
        Window.partitionBy("error_code")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-3600 * baseline_hours, -1)
    )
    task_count = F.col("task_count")
    baseline_total = F.zeroifnull(F.sum(task_count).over(baseline_window))
    return (
        filter_not_null(history.filter(is_error()), "error_code", "completed_time")
        .groupBy("error_code", floor_time("completed_time", HOUR).alias("hour_start"))
        .agg(F.count_distinct(*TASK).alias("task_count"))
        .withColumns(
            {
                "baseline": baseline_total / baseline_hours,
                "is_spike": (task_count >= min_tasks)
                & (baseline_hours * task_count > factor * baseline_total),
            }
        )
    )


def worst_procedures(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` procedures per schema by error count, each with its most frequent error code."""
    procedure_key = ["database_name", "schema_name", "sp_name"]
    frequency_sort_key = F.when(
        F.isnotnull("error_code"), F.struct(-F.col("count"), "error_code")
    )
    rank_window = Window.partitionBy("database_name", "schema_name").orderBy(
        F.desc("failed_rows"), "sp_name"
    )
    errors = history.filter(is_error()).withColumn(
        "sp_name", procedure_name("query_text")
    )
    # Spark also applies the row_number limit before the shuffle, so a large schema does not cause skew.
    return (
        filter_not_null(errors, "sp_name")
        .groupBy(*procedure_key, "error_code")
        .count()
        .groupBy(*procedure_key)
        .agg(
            F.sum("count").alias("failed_rows"),
            F.min(frequency_sort_key)["error_code"].alias("top_error_code"),
        )
        .withColumn("failure_rank", F.row_number().over(rank_window))
        .filter(F.col("failure_rank") <= top_n)
        .select(
            "database_name",
            "schema_name",
            "failure_rank",
            "sp_name",
            "failed_rows",
            "top_error_code",
        )
    )


def signature_catalog(
    history: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Aggregate failures by error code and signature (the sanitized message that recipients see).

    A signature ``is_new`` if it first appeared less than ``lookback`` before the latest failure.
    """
    failures = filter_not_null(history.filter(is_failure()), "completed_time")
    latest_failure_time = failures.select(F.max("completed_time")).scalar()
    return (
        failures.groupBy(
            "error_code", sanitize_message("error_message").alias("signature")
        )
        .agg(
            F.count("*").alias("failed_rows"),
            F.count_distinct(*TASK).alias("task_count"),
            F.min("completed_time").alias("first_seen_time"),
            F.max("completed_time").alias("last_seen_time"),
        )
        .withColumn(
            "is_new",
            micros_between("first_seen_time", latest_failure_time) < micros(lookback),
        )
    )


def error_texts(history: DataFrame) -> DataFrame:
    """Return the ``error_message`` and ``signature`` of every error row with a non-null message."""
    errors = filter_not_null(history.filter(is_error()), "error_message")
    return errors.select(
        "error_message", sanitize_message("error_message").alias("signature")
    )


def frequent_signatures(history: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return signatures that account for at least ``min_share`` of error messages, counted exactly in one scan."""
    counts, metrics = snapshot_with_metrics(
        error_texts(history)
        .groupBy("signature")
        .agg(F.count("*").alias("estimated_rows")),
        total=F.sum("estimated_rows"),
    )
    counts_with_total = counts.withColumn(
        "total_rows", F.lit(metrics.total).cast("long")
    )
    return counts_with_total.filter(
        F.col("estimated_rows") / F.col("total_rows") >= min_share
    )
