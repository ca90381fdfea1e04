"""Schemas for the input tables and for the failure and success ledgers and messages."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable ``columns``, appended to the fields of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# A task name is unique only within its schema, and a task run may have multiple rows.
TASK = ["database_name", "schema_name", "name"]
RUN_KEY = [*TASK, "scheduled_time"]
TASK_COLUMNS = build_schema(database_name=STRING, schema_name=STRING, name=STRING)

TASK_HISTORY = build_schema(
    query_id=STRING,
    name=STRING,
    database_name=STRING,
    schema_name=STRING,
    state=STRING,
    query_text=STRING,
    error_code=STRING,
    error_message=STRING,
    scheduled_time=TIMESTAMP,
    query_start_time=TIMESTAMP,
    completed_time=TIMESTAMP,
    root_task_id=STRING,
    graph_run_id=LONG,
    attempt_number=INT,
    loaded_time=TIMESTAMP,
)
TASK_DEFINITIONS = build_schema(
    task_id=STRING,
    database_name=STRING,
    schema_name=STRING,
    name=STRING,
    predecessors=STRING_ARRAY,
)
MAPPING_SHEET = build_schema(c1=STRING, c2=STRING, c3=STRING)
MAPPING = build_schema(
    file_name=STRING, task_name=STRING, db_schema=STRING, team=STRING
)
MAPPING_UPLOADS = build_schema(
    file_name=STRING, uploaded_time=TIMESTAMP, line_no=INT, line_text=STRING
)
WORKDAY_CALENDAR = build_schema(calendar_date=STRING, workday=STRING)
WATCHED_GRAPHS = build_schema(root_task_id=STRING, caption=STRING, emails=STRING_ARRAY)
TEAM_ROUTES = build_schema(team=STRING, emails=STRING_ARRAY)
OUTBOX_FILES = build_schema(
    file_path=STRING, kind=STRING, written_time=TIMESTAMP, body=STRING
)

FAILURE_LEDGER = build_schema(
    id=LONG,
    query_id=STRING,
    database_name=STRING,
    schema_name=STRING,
    task_name=STRING,
    sp_name=STRING,
    error_code=STRING,
    error_message=STRING,
    completed_time=TIMESTAMP,
    team=STRING,
    load_time=TIMESTAMP,
)
SUCCESS_LEDGER = build_schema(
    id=LONG,
    day=STRING,
    completed_time=TIMESTAMP,
    count_task=LONG,
    load_time=TIMESTAMP,
    root_task_id=STRING,
)

# Maximum width of each ledger column in characters, listed in validation order.
FAILURE_LEDGER_WIDTHS = {
    "query_id": 50,
    "database_name": 200,
    "schema_name": 200,
    "task_name": 200,
    "sp_name": 200,
    "error_code": 10,
    "team": 200,
}
SUCCESS_LEDGER_WIDTHS = {"day": 100}

# The JSON keys that outbox consumers expect, in serialization order.
FAILURE_MESSAGE = build_schema(
    emails=STRING_ARRAY,
    errorCode=STRING,
    errorMessage=STRING,
    messageId=STRING,
    messageType=STRING,
    dbName=STRING,
    schemaName=STRING,
    taskName=STRING,
    spName=STRING,
    timestamp=STRING,
)
SUCCESS_MESSAGE = build_schema(
    emails=STRING_ARRAY,
    successMessage=STRING,
    messageType=STRING,
    taskName=STRING,
    timestamp=STRING,
)
