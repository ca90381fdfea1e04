"""Run duration forecasts for monitored graphs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.config import BUSINESS_TIMEZONE
from runwatch.functions.states import is_success
from runwatch.functions.times import instant, local_date, seconds_between
from runwatch.operators.joins import lookup_join
from runwatch.operators.runs import filter_not_null, filter_by_graphs
from runwatch.storage.scratch import snapshot

# Runs are slower during the first days of a month, when month-end close adds to the load.
BUSY_DAY_COUNT = 4
# Run count at which a graph's median for a day type (busy or quiet) has the same weight as its overall median.
SHRINKAGE_PRIOR_RUNS = 4


def forecast_durations(
    history: DataFrame,
    graphs: DataFrame,
    cutoff: datetime,
    zone: str = BUSINESS_TIMEZONE,
) -> DataFrame:
    """Return predicted and actual seconds for fully successful first attempts scheduled at or after ``cutoff``.

    The forecast is the graph's median for the same day type (busy or quiet), shrunk towards its
    overall median. An unseen graph falls back to the median of the per-graph medians. Medians minimise
    absolute error and are robust to outliers such as hung runs.
    """
    first_attempts = (
        filter_not_null(history, "graph_run_id", "completed_time")
        .filter("attempt_number = 1")
        .groupBy("root_task_id", "graph_run_id")
        .agg(
            (F.count_if(is_success()) == F.count("*")).alias("is_clean"),
            F.min("scheduled_time").alias("start"),
            F.max("completed_time").alias("end"),
        )
    )
    runs = snapshot(
        filter_by_graphs(first_attempts, graphs)
        .filter("is_clean")
        .withColumn("actual_seconds", seconds_between("start", "end"))
        .withColumn(
            "is_busy", F.dayofmonth(local_date("start", zone)) <= BUSY_DAY_COUNT
        )
    )
    train_df = runs.filter(F.col("end") < instant(cutoff))
    graph_medians = train_df.groupBy("root_task_id").agg(
        _median("actual_seconds").alias("usual")
    )
    day_type_medians = train_df.groupBy("root_task_id", "is_busy").agg(
        _median("actual_seconds").alias("usual_on_such_days"),
        (F.count("*") / (F.count("*") + SHRINKAGE_PRIOR_RUNS)).alias("trust"),
    )

    baseline = F.coalesce(
        "usual", graph_medians.select(_median("usual")).scalar(), F.lit(0.0)
    )
    adjustment = F.zeroifnull(
        F.col("trust") * (F.col("usual_on_such_days") - F.col("usual"))
    )
    test_df = lookup_join(
        runs.filter(F.col("start") >= instant(cutoff)),
        graph_medians,
        ["root_task_id"],
        "left",
    )
    return lookup_join(
        test_df, day_type_medians, ["root_task_id", "is_busy"], "left"
    ).select(
        "root_task_id",
        "graph_run_id",
        "actual_seconds",
        F.greatest(baseline + adjustment, F.lit(0.0)).alias("predicted_seconds"),
    )


def _median(column: str) -> Column:
    return F.percentile_approx(column, 0.5)
