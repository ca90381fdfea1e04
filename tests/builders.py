"""Builders for small test tables. All names, IDs, addresses and error messages are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runwatch.config import CompletionLocations, CompletionRules, FailureLocations
from runwatch.jobs.completion_notifier import CompletionNotifier
from runwatch.jobs.failure_notifier import FailureNotifier
from runwatch.sources.tables import INPUT_TABLES

ROUTES = [
    ("logistics", ["all@example.com", "logistics@example.com", "owner@example.com"]),
    ("planning", ["all@example.com", "planning@example.com", "owner@example.com"]),
]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# 23:00 and 12:00, respectively, on 3 December in Los Angeles.
POLL_TIME = utc("2024-12-04 07:00")
DEFAULT_NOW = utc("2024-12-03 20:00")


def run(
    name: str = "TSK_A",
    state: str | None = "FAILED",
    at: datetime | None = DEFAULT_NOW,
    **fields,
):
    """Build a task history row that is in scope for both jobs, with completion time ``at``."""
    start_time = (at or DEFAULT_NOW) - timedelta(minutes=5)
    return {
        "name": name,
        "database_name": "PRD_MART",
        "schema_name": "PLANNING",
        "state": state,
        "query_text": "CALL MART.JOBS.LOAD()",
        "scheduled_time": start_time,
        "query_start_time": start_time,
        "completed_time": at,
        "root_task_id": "root",
        "graph_run_id": 1,
        "attempt_number": 1,
        "loaded_time": at or DEFAULT_NOW,
        **fields,
    }


def build_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts (missing keys become null) or tuples in schema order."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(build_arrow_table(schema, rows), schema)


def history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, INPUT_TABLES["task_history"], rows)


def write_table(folder: str | Path, name: str, rows: Iterable[dict | tuple]) -> None:
    pq.write_table(
        build_arrow_table(INPUT_TABLES[name], rows), Path(folder) / f"{name}.parquet"
    )


def write_data_folder(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        write_table(folder, name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def list_paths(folder: Path) -> set[Path]:
    return set(folder.rglob("*"))


def failure_job(
    spark: SparkSession,
    folder: Path,
    runs: list[dict],
    sheet: Iterable[tuple] = (("TSK_A", "PRD_MART.PLANNING", "planning"),),
) -> FailureNotifier:
    """Build a failure notifier with its inputs and outputs in ``folder``."""
    write_data_folder(
        folder, task_history=runs, team_mapping_raw=sheet, team_routes=ROUTES
    )
    inputs = [
        f"{name}.parquet"
        for name in ("task_history", "team_mapping_raw", "team_routes")
    ]
    paths = [str(folder / name) for name in (*inputs, "ledger", "outbox", "quarantine")]
    return FailureNotifier(spark, FailureLocations(*paths))


def successes(
    root_task_id: str, num_tasks: int, at: datetime = DEFAULT_NOW
) -> list[dict]:
    return [
        run(f"TSK_{i}", "SUCCEEDED", at, root_task_id=root_task_id)
        for i in range(num_tasks)
    ]


def completion_job(
    spark: SparkSession,
    folder: Path,
    runs: list[dict],
    rules: CompletionRules = CompletionRules(),
) -> CompletionNotifier:
    """Build a completion notifier that watches every graph in ``runs``, with 3 December as workday 2."""
    root_task_ids = {row["root_task_id"] for row in runs}
    write_data_folder(
        folder,
        task_history=runs,
        workday_calendar=[
            ("2024-12-02", "1"),
            ("2024-12-03", "2"),
            ("2024-12-04", "3"),
        ],
        watched_graphs=[
            (root_id, f"{root_id} is done", ["close@example.com"])
            for root_id in root_task_ids
        ],
    )
    inputs = [
        f"{name}.parquet"
        for name in ("task_history", "workday_calendar", "watched_graphs")
    ]
    paths = [str(folder / name) for name in (*inputs, "ledger", "outbox")]
    return CompletionNotifier(spark, CompletionLocations(*paths), rules)
