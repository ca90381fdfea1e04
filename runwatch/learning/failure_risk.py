"""Predict the failure probability of scheduled runs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions.states import is_error, is_success
from runwatch.functions.times import instant, utc_date
from runwatch.learning.classifier import with_class_probabilities
from runwatch.operators.joins import lookup_join
from runwatch.schemas import RUN_KEY, TASK
from runwatch.storage.scratch import snapshot

# Smoothing prior for tasks with little history: a 5% failure rate, weighted as PRIOR_RUNS runs.
PRIOR_RATE = 0.05
PRIOR_RUNS = 4


def predict_failure_risk(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the predicted ``risk`` and actual ``failed`` flag of each run scheduled at or after ``cutoff``.

    Trains a logistic regression on the rows loaded before the cutoff. Features cover the task's
    failure history overall, in the last week and on its last active day, using only data loaded
    before the run's UTC day. All runs of a task on the same day therefore share a training row.
    """
    loaded_before_cutoff = F.col("loaded_time") < instant(cutoff)
    runs = (
        history.filter(is_success() | is_error())
        .groupBy(*RUN_KEY)
        .agg(
            F.bool_or(is_error()).alias("failed"),
            F.bool_or(F.when(loaded_before_cutoff, is_error())).alias(
                "failed_by_cutoff"
            ),
            F.min("loaded_time").alias("first_loaded"),
            F.min(F.when(is_error(), F.col("loaded_time"))).alias("first_error_loaded"),
        )
        .withColumn("day", utc_date("scheduled_time"))
    )
    is_scored = F.col("scheduled_time") >= instant(cutoff)
    features = _build_features()
    task_days = snapshot(_aggregate_task_days(runs, ~is_scored).withColumns(features))
    train_df = task_days.select(
        *features, F.expr("stack(2, 0, passed, 1, broke) AS (label, weight)")
    )
    predictions = with_class_probabilities(
        task_days.filter(F.col("day") >= utc_date(instant(cutoff))),
        train_df,
        list(features),
        classes=2,
    ).select(*TASK, "day", F.col("probabilities")[1].alias("risk"))
    return lookup_join(runs.filter(is_scored), predictions, [*TASK, "day"]).select(
        *RUN_KEY, "failed", "risk"
    )


def _aggregate_task_days(runs: DataFrame, is_training: Column) -> DataFrame:
    """Aggregate each task's training labels by scheduled day and its outcomes by first reported day."""
    # Clamp the report day to no earlier than the scheduled day, so a run's label cannot leak into its features.
    labeled_runs = runs.withColumns(
        {
            "label": F.when(is_training, F.col("failed_by_cutoff")),
            "report_day": F.greatest("day", utc_date("first_loaded")),
            "report": F.col("first_error_loaded").eqNullSafe(F.col("first_loaded")),
        }
    )
    stacked_days = F.expr("stack(2, day, label, NULL, report_day, NULL, report)")
    return (
        labeled_runs.select(*RUN_KEY, stacked_days.alias("day", "label", "report"))
        .groupBy(*TASK, "day")
        .agg(
            F.count_if("label").alias("broke"),
            F.count_if(~F.col("label")).alias("passed"),
            F.count("report").alias("reports"),
            F.count_if("report").alias("errors"),
            F.max(F.when(F.isnotnull("report"), F.col("scheduled_time"))).alias(
                "last_run"
            ),
            F.max(F.when(F.col("report"), F.col("scheduled_time"))).alias("last_error"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build window features over each task's previous days.

    Only reported outcomes may be used: a day's row may exist solely because of a run loaded later,
    so relying on its presence would leak future data.
    """
    task_window = Window.partitionBy(*TASK).orderBy(F.unix_date("day"))
    history_window = task_window.rowsBetween(Window.unboundedPreceding, -1)

    def log_odds(agg_fn: Callable[[str], Column]) -> Column:
        errors, reports = (F.zeroifnull(agg_fn(name)) for name in ("errors", "reports"))
        rate = (errors + PRIOR_RATE * PRIOR_RUNS) / (reports + PRIOR_RUNS)
        return F.log(rate / (1 - rate))

    def get_last_reported_value(name: str) -> Column:
        return F.last(F.when(F.col("reports") > 0, F.col(name)), ignorenulls=True).over(
            history_window
        )

    last_run_failed = F.max("last_error").over(history_window) == F.max(
        "last_run"
    ).over(history_window)
    return {
        "odds_overall": log_odds(lambda name: F.sum(name).over(history_window)),
        "odds_last_week": log_odds(
            lambda name: F.sum(name).over(task_window.rangeBetween(-7, -1))
        ),
        "odds_last_day": log_odds(get_last_reported_value),
        "last_run_failed": F.zeroifnull(last_run_failed.cast("double")),
    }
