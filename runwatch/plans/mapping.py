"""Maintenance and data quality checks for the task-to-team mapping."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.config import Teams
from runwatch.functions.times import DAY, instant
from runwatch.jobs.mapping import (
    MALFORMED_LINES,
    merge_uploads,
    ownership_table,
    refresh_mapping,
)
from runwatch.plans.sandbox import AS_OF, LOAD, create_scratch_table
from runwatch.reports import ownership
from runwatch.sources.sheet_files import UploadFolder, mapping_table
from runwatch.sources.tables import DataFolder
from runwatch.storage.scratch import new_workspace_path


def team_mapping_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the uploads as CSV files and refresh the mapping table from the current versions."""
    upload_folder = UploadFolder(spark, new_workspace_path(spark))
    upload_folder.publish(DataFolder(spark, folder).uploads, LOAD)
    table = mapping_table(spark, new_workspace_path(spark))
    refresh_mapping(
        upload_folder.lines(),
        LOAD,
        table,
        create_scratch_table(spark, MALFORMED_LINES),
        Teams(),
    )
    return table.read()


def mapping_ownership_history(
    spark: SparkSession, folder: str, first_load_until: datetime = AS_OF - 30 * DAY
) -> DataFrame:
    """Load ownership periods from uploads before the cutoff, then merge the remaining uploads."""
    uploads_df = DataFolder(spark, folder).uploads
    is_initial_load = F.col("uploaded_time") < instant(first_load_until)
    table = ownership_table(spark, new_workspace_path(spark))
    merge_uploads(table, uploads_df.filter(is_initial_load), "earlier", Teams())
    merge_uploads(table, uploads_df.filter(~is_initial_load), "later", Teams())
    return table.read().drop("last_listed")


def failure_owner_at_run_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the teams that owned each task when it failed, and whether they still own it."""
    data = DataFolder(spark, folder)
    return ownership.owners_at_failure(data.history, data.uploads)


def unmapped_failing_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Find failing tasks missing from the mapping and flag likely typos."""
    data = DataFolder(spark, folder)
    return ownership.find_unmapped_tasks(data.history, data.sheet)


def mapping_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find mapping entries that fan out alerts or unintentionally fall back to the default team."""
    data = DataFolder(spark, folder)
    return ownership.find_mapping_conflicts(data.history, data.sheet)


def cross_schema_misrouting(spark: SparkSession, folder: str) -> DataFrame:
    """Find teams that receive alerts for a task with the same name in another database or schema."""
    data = DataFolder(spark, folder)
    return ownership.find_misrouted_tasks(data.history, data.sheet)
