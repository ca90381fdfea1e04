"""ML plans that train on one split of a data folder and score the rest."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.learning.durations import forecast_durations
from runwatch.learning.error_clusters import cluster_signatures
from runwatch.learning.error_templates import mine_templates
from runwatch.learning.failure_risk import predict_failure_risk
from runwatch.learning.owners import suggest_owners
from runwatch.sources.tables import DataFolder

RISK_CUTOFF = datetime(2024, 11, 18, tzinfo=timezone.utc)
FORECAST_CUTOFF = datetime(2024, 12, 1, tzinfo=timezone.utc)


def run_failure_risk(
    spark: SparkSession, folder: str, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each run scheduled at or after the cutoff."""
    return predict_failure_risk(DataFolder(spark, folder).history, cutoff)


def owner_team_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a team for each task with no clear owner. Task IDs ending in 0, 1 or 2 form the test set."""
    data = DataFolder(spark, folder)
    return suggest_owners(
        data.definitions, data.sheet, F.col("task_id").rlike(r"[012]\z")
    )


def completion_time_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast the duration of each watched graph run at or after the cutoff."""
    data = DataFolder(spark, folder)
    return forecast_durations(data.history, data.graphs, cutoff)


def error_message_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group normalized error messages into at most 40 clusters by text similarity."""
    return cluster_signatures(DataFolder(spark, folder).history)


def error_template_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each failure's error message into a mined template and its parameters."""
    return mine_templates(DataFolder(spark, folder).history)
