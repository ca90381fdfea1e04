"""Readers for the Parquet input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runwatch import schemas
from runwatch.storage.files import read_stored_columns
from runwatch.storage.tables import PartitionedTable

INPUT_TABLES = {
    "task_history": schemas.TASK_HISTORY,
    "task_definitions": schemas.TASK_DEFINITIONS,
    "team_mapping_raw": schemas.MAPPING_SHEET,
    "mapping_uploads": schemas.MAPPING_UPLOADS,
    "workday_calendar": schemas.WORKDAY_CALENDAR,
    "watched_graphs": schemas.WATCHED_GRAPHS,
    "team_routes": schemas.TEAM_ROUTES,
    "failure_ledger": schemas.FAILURE_LEDGER,
    "success_ledger": schemas.SUCCESS_LEDGER,
    "outbox_files": schemas.OUTBOX_FILES,
}
INGESTED_HISTORY = schemas.build_schema(schemas.TASK_HISTORY, local_date=schemas.DATE)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files currently at ``path``. The DataFrame does not pick up files added later.

    Raises ``ValueError`` if a column in ``schema`` is missing, since Spark would silently read it as null.
    """
    df = spark.read.schema(schema).parquet(path)
    stored_columns = {name.lower() for name in read_stored_columns(df) or schema.names}
    if missing_columns := [
        name for name in schema.names if name.lower() not in stored_columns
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df


def ingested_history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the run log table written by the ingest job, partitioned by local completion date."""
    return PartitionedTable(spark, path, INGESTED_HISTORY, "local_date")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the run log from the ingested table at ``path``, falling back to plain Parquet files."""
    table = ingested_history_table(spark, path)
    return (
        table.read()
        if table.commits()
        else read_table(spark, path, schemas.TASK_HISTORY)
    )


def _table_property(name: str) -> cached_property:
    return cached_property(
        lambda folder: read_table(
            folder.spark, folder.location(name), INPUT_TABLES[name]
        )
    )


class DataFolder:
    """A folder that holds each input table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    history = _table_property("task_history")
    definitions = _table_property("task_definitions")
    sheet = _table_property("team_mapping_raw")
    uploads = _table_property("mapping_uploads")
    calendar = _table_property("workday_calendar")
    graphs = _table_property("watched_graphs")
    routes = _table_property("team_routes")
    failure_ledger = _table_property("failure_ledger")
    success_ledger = _table_property("success_ledger")
    outbox_files = _table_property("outbox_files")
