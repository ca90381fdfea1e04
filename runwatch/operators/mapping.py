"""Transforms for the manually maintained sheet that maps tasks to their owning teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import Teams
from runwatch.functions.csv_lines import csv_field, is_csv_record
from runwatch.functions.text import classify_team, normalize_name
from runwatch.operators.joins import lookup_join
from runwatch.operators.ordered import min_before, sum_before, with_running_aggregates
from runwatch.operators.runs import filter_not_null


def parse_sheet_lines(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Parse ``line_text`` into columns ``c1`` to ``c3``, dropping lines with malformed quoting."""
    fields = {
        name: csv_field("line_text", i, delimiter)
        for i, name in enumerate(schemas.MAPPING_SHEET.names)
    }
    return (
        lines.filter(is_csv_record("line_text", delimiter))
        .withColumns(fields)
        .drop("line_text")
    )


def normalize_mapping(sheet: DataFrame, teams: Teams) -> DataFrame:
    """Normalize the raw columns to ``task_name``, ``db_schema`` and ``team``. Duplicates are kept."""
    return sheet.withColumns(
        {
            "task_name": normalize_name("c1"),
            "db_schema": F.col("c2"),
            "team": classify_team("c3", teams),
        }
    ).drop(*schemas.MAPPING_SHEET.names)


def get_task_owners(sheet: DataFrame, teams: Teams) -> DataFrame:
    """Return one row per task ``name`` and ``team``, with its sheet row count in ``mapping_rows``."""
    return (
        filter_not_null(normalize_mapping(sheet, teams), "task_name")
        .groupBy(F.col("task_name").alias("name"), "team")
        .agg(F.count("*").alias("mapping_rows"))
    )


def get_mapped_task_names(sheet: DataFrame) -> DataFrame:
    """Return each distinct task ``name`` that has an owner."""
    return (
        filter_not_null(sheet, "c1")
        .select(normalize_name("c1").alias("name"))
        .distinct()
    )


def get_latest_uploads(lines: DataFrame) -> DataFrame:
    """Return the lines of each file's latest upload, which supersedes earlier uploads."""
    latest_uploads = lines.groupBy("file_name").agg(
        F.max("uploaded_time").alias("uploaded_time")
    )
    return lookup_join(
        lines, latest_uploads, ["file_name", "uploaded_time"], "left_semi"
    )


def get_owners_by_upload(lines: DataFrame, teams: Teams) -> DataFrame:
    """Return one row per upload, task and team.

    ``replaced_time`` is the time of the file's next upload (null for the latest), and
    ``later_uploads`` is the number of subsequent uploads. Both include uploads with no valid lines.
    """
    upload_key = ["file_name", "uploaded_time"]
    uploads = with_running_aggregates(
        lines.select(*upload_key).distinct(),
        ["file_name"],
        [F.desc("uploaded_time")],
        replaced_time=min_before("uploaded_time"),
        later_uploads=sum_before(F.lit(1)),
    ).select(*upload_key, "replaced_time", "later_uploads")
    owners = (
        normalize_mapping(parse_sheet_lines(lines), teams)
        .filter(F.col("task_name") != "")
        .select(*upload_key, "task_name", "team")
        .distinct()
    )
    return lookup_join(owners, uploads, upload_key)
