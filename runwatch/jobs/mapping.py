"""Jobs that refresh the mapping and track task ownership history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import CsvDialect, Teams
from runwatch.functions.csv_lines import is_csv_record
from runwatch.operators.groups import estimate_shuffle_partitions
from runwatch.operators.joins import lookup_join
from runwatch.operators.mapping import (
    get_owners_by_upload,
    normalize_mapping,
    parse_sheet_lines,
)
from runwatch.operators.ordered import number_rows
from runwatch.storage.scratch import snapshot
from runwatch.storage.tables import KeyedTable, StoredTable

MALFORMED_LINES = schemas.build_schema(
    file_name=schemas.STRING, line_text=schemas.STRING
)
OWNERSHIP_PERIODS = schemas.build_schema(
    file_name=schemas.STRING,
    task_name=schemas.STRING,
    team=schemas.STRING,
    valid_from=schemas.TIMESTAMP,
    valid_to=schemas.TIMESTAMP,
    upload_count=schemas.LONG,
    last_listed=schemas.TIMESTAMP,
)
UPLOAD = schemas.build_schema(file_name=schemas.STRING, uploaded_time=schemas.TIMESTAMP)
OWNERSHIP_KEY = ["file_name", "task_name", "team"]


def refresh_mapping(
    lines: DataFrame,
    label: str,
    table: StoredTable,
    quarantine: StoredTable,
    teams: Teams,
    dialect: CsvDialect = CsvDialect(),
) -> None:
    """Overwrite the mapping table from the sheet's ``lines``, and the quarantine with any badly quoted lines.

    The sheet consists of many small files, so opening them costs more than parsing. They are read once for
    both tables and coalesced, so that task and output file counts depend on data size, not input file count.
    """
    if quarantine.has(label) and table.has(label):
        return
    lines = snapshot(lines.coalesce(estimate_shuffle_partitions(lines)))
    quarantine.replace(
        lines.filter(~is_csv_record("line_text", dialect.delimiter)), label
    )
    table.replace(
        normalize_mapping(parse_sheet_lines(lines, dialect.delimiter), teams), label
    )


def ownership_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, OWNERSHIP_PERIODS, [*OWNERSHIP_KEY, "valid_from"])


def merge_uploads(
    table: KeyedTable,
    uploads: DataFrame,
    label: str,
    teams: Teams,
    quarantine: StoredTable | None = None,
) -> None:
    """Close, extend and open ownership periods (SCD Type 2) for a batch of uploads.

    A period covers consecutive uploads of a file that assign a task to a team, and ends at the first
    upload that does not. Reapplying an upload is a no-op. A late upload, first seen after a newer one
    of the same file was merged, cannot be applied. Its lines go to ``quarantine``, or a ``ValueError``
    is raised if no quarantine is given.
    """
    existing_periods = table.read()
    watermarks = existing_periods.groupBy("file_name").agg(
        F.max(F.coalesce("valid_to", "last_listed")).alias("known_through")
    )
    is_new = F.isnull("known_through") | (
        F.col("uploaded_time") > F.col("known_through")
    )
    joined_df = lookup_join(uploads, watermarks, ["file_name"], "left")
    new_lines = joined_df.filter(is_new).drop("known_through")

    applied_uploads = StoredTable(table.spark, f"{table.path}/_uploads", UPLOAD)
    late_lines = lookup_join(
        joined_df.filter(~is_new), applied_uploads.read(), UPLOAD.names, "left_anti"
    )
    if not late_lines.isEmpty():
        if quarantine is None:
            raise ValueError(
                "some uploads are older than one of their file that has been merged"
            )
        quarantine.append(late_lines, label)
    applied_uploads.append(new_lines.select(*UPLOAD.names).distinct(), label)

    # Close each open period at its file's first new upload (`seam`), unless a new period extends it from there.
    boundaries = new_lines.groupBy("file_name").agg(
        F.min("uploaded_time").alias("seam")
    )
    closed_periods = lookup_join(
        existing_periods.filter(F.isnull("valid_to")), boundaries, ["file_name"]
    ).withColumn("valid_to", F.col("seam"))
    new_periods = build_ownership_periods(new_lines, teams).withColumn(
        "seam", F.col("valid_from")
    )
    table.upsert(_merge_periods(closed_periods.unionByName(new_periods), "seam"), label)


def build_ownership_periods(uploads: DataFrame, teams: Teams) -> DataFrame:
    """Build ownership periods from ``uploads`` only, ignoring stored history."""
    assignments = number_rows(
        get_owners_by_upload(uploads, teams),
        OWNERSHIP_KEY,
        ["later_uploads"],
        "from_last",
    )
    upload_periods = assignments.select(
        *OWNERSHIP_KEY,
        F.col("uploaded_time").alias("valid_from"),
        F.col("replaced_time").alias("valid_to"),
        F.lit(1).alias("upload_count"),
        F.col("uploaded_time").alias("last_listed"),
        # Gaps and islands: consecutive assignments have the same number of later uploads that omit the owner.
        (F.col("later_uploads") - F.col("from_last")).alias("series"),
    )
    return _merge_periods(upload_periods, "series")


def _merge_periods(periods: DataFrame, group_col: str) -> DataFrame:
    return (
        periods.groupBy(*OWNERSHIP_KEY, group_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "last_listed").alias("valid_to"),
            F.sum("upload_count").alias("upload_count"),
            F.max("last_listed").alias("last_listed"),
        )
        .drop(group_col)
    )
