"""Run log ingestion: validate rows, partition by completion date and maintain one current row per run."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.functions.states import PENDING_STATES, has_state, is_finished
from runwatch.functions.times import instant, local_date, utc_date
from runwatch.sources.tables import INGESTED_HISTORY
from runwatch.storage.tables import PartitionedTable, StoredTable

REJECTED_RUNS = schemas.build_schema(INGESTED_HISTORY, verdict=schemas.STRING)
CURRENT_RUNS = schemas.build_schema(
    schemas.TASK_COLUMNS,
    scheduled_time=schemas.TIMESTAMP,
    query_id=schemas.STRING,
    state=schemas.STRING,
    completed_time=schemas.TIMESTAMP,
    loaded_time=schemas.TIMESTAMP,
    version_count=schemas.LONG,
    scheduled_date=schemas.DATE,
)


def verdict() -> Column:
    """Return 'valid' for a well-formed finished run, otherwise the first rejection reason."""
    return (
        F.when(has_state(*PENDING_STATES), "unfinished")
        .when(F.isnull("state") | ~is_finished(), "unknown_state")
        .when(F.isnull("completed_time"), "no_completion")
        .when(F.col("completed_time") < F.col("query_start_time"), "ends_before_start")
        .otherwise("valid")
    )


def ingest_history(
    batch_df: DataFrame,
    label: str,
    table: PartitionedTable,
    quarantine: StoredTable,
    zone: str,
) -> None:
    """Append valid rows partitioned by local completion date, and quarantine the rest with their ``verdict``.

    Partitioning lets a poll scan only the dates it needs from ``table``. Idempotent per ``label``.
    """
    validated_df = batch_df.withColumns(
        {"local_date": local_date("completed_time", zone), "verdict": verdict()}
    )
    quarantine.append(validated_df.filter(F.col("verdict") != "valid"), label)
    table.append(validated_df.filter(F.col("verdict") == "valid"), label)


def summarize_ingestion(table: PartitionedTable, quarantine: StoredTable) -> DataFrame:
    """Count ingested and quarantined rows by date and ``verdict``."""
    return (
        table.read()
        .withColumn("verdict", F.lit("valid"))
        .unionByName(quarantine.read())
        .groupBy("local_date", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("query_id")).alias("null_id_rows"),
        )
    )


def current_runs_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, CURRENT_RUNS, "scheduled_date")


def merge_load(table: PartitionedTable, batch_df: DataFrame, label: str) -> None:
    """Upsert a run log batch into the current runs table. Idempotent per ``label``.

    Finished rows take precedence over unfinished ones regardless of arrival time, then later rows over
    earlier ones. The ordering is total, so the result does not depend on how rows are batched. Only the
    scheduled date partitions present in the batch are read and rewritten.
    """
    if table.has(label):
        return
    incoming_df = batch_df.withColumns(
        {"version_count": F.lit(1), "scheduled_date": utc_date("scheduled_time")}
    ).select(*CURRENT_RUNS.names)
    existing_df = table.read_partitions(
        _collect_distinct_dates(incoming_df, F.col("scheduled_date"))
    )
    precedence = F.struct(
        F.isnotnull("completed_time"),
        "loaded_time",
        "completed_time",
        "state",
        "query_id",
    )
    merged_df = (
        existing_df.unionByName(incoming_df)
        .groupBy("scheduled_time", "scheduled_date", *schemas.TASK)
        .agg(
            F.max(precedence).alias("winner"),
            F.sum("version_count").alias("version_count"),
        )
        .select("scheduled_date", *schemas.RUN_KEY, "version_count", "winner.*")
    )
    table.replace(merged_df, label)


def merge_daily_loads(table: PartitionedTable, df: DataFrame) -> None:
    """Merge ``df`` in one batch per UTC arrival date.

    For a previously merged date, only rows past its high-water mark are merged. Rows up to that mark
    must either match the merged rows exactly or be absent. Otherwise new rows cannot be distinguished
    from reloads, and a ``ValueError`` is raised.
    """
    arrival_micros = F.unix_micros("loaded_time")
    for day in _collect_distinct_dates(df, utc_date("loaded_time")):
        day_start, day_end = (
            instant(datetime.combine(day, bound, timezone.utc))
            for bound in (time.min, time.max)
        )
        pending_df = df.filter(F.col("loaded_time").between(day_start, day_end))
        for commit in table.commits():
            if commit.label.startswith(f"loaded-{day}_"):
                watermark = int(commit.label.split("_")[1])
                if _build_load_label(
                    pending_df.filter(arrival_micros <= watermark), day
                ) not in (None, commit.label):
                    raise ValueError(
                        f"the rows that arrived on {day} differ from those merged for that time"
                    )
                pending_df = pending_df.filter(arrival_micros > watermark)
        if label := _build_load_label(pending_df, day):
            merge_load(table, pending_df, label)


def _build_load_label(batch_df: DataFrame, day: date) -> str | None:
    """Build a label from the date, latest arrival time and row checksum, or return ``None`` if empty."""
    checksum_expr = F.sum(
        F.hash(*schemas.RUN_KEY, "query_id", "state", "completed_time", "loaded_time")
    )
    watermark, checksum = batch_df.agg(
        F.max(F.unix_micros("loaded_time")), checksum_expr
    ).first()
    return None if watermark is None else f"loaded-{day}_{watermark}_{checksum}"


def _collect_distinct_dates(df: DataFrame, date_col: Column) -> list[date]:
    """Collect the sorted distinct dates. The result size is bounded by the date range, not the row count."""
    return df.agg(F.sort_array(F.collect_set(date_col))).first()[0]
