"""Task history ingestion and upsert plans."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.config import BUSINESS_TIMEZONE
from runwatch.functions.times import instant
from runwatch.jobs import history
from runwatch.plans.sandbox import LOAD, create_scratch_table
from runwatch.sources.tables import DataFolder, ingested_history_table
from runwatch.storage.scratch import new_workspace_path

DAILY_LOAD_START = datetime(2024, 12, 2, tzinfo=timezone.utc)


def task_history_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate task history, write it partitioned by local date, and count rows per validation result."""
    table = ingested_history_table(spark, new_workspace_path(spark))
    quarantine = create_scratch_table(spark, history.REJECTED_RUNS)
    history.ingest_history(
        DataFolder(spark, folder).history, LOAD, table, quarantine, BUSINESS_TIMEZONE
    )
    return history.summarize_ingestion(table, quarantine)


def task_history_upsert(
    spark: SparkSession, folder: str, daily_loads_from: datetime = DAILY_LOAD_START
) -> DataFrame:
    """Build a table of the latest record per run with an initial load followed by daily upserts."""
    history_df = DataFolder(spark, folder).history
    is_initial_load = F.col("loaded_time") < instant(daily_loads_from)
    table = history.current_runs_table(spark, new_workspace_path(spark))
    history.merge_load(table, history_df.filter(is_initial_load), "initial")
    history.merge_daily_loads(table, history_df.filter(~is_initial_load))
    return table.read().drop("scheduled_date")
