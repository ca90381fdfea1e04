"""Message payloads for alerts and notices, with one column per JSON key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runwatch.config import CompletionRules, FailureRules
from runwatch.functions import ColumnOrName
from runwatch.functions.identity import stable_uuid
from runwatch.functions.text import render_field, sanitize_message
from runwatch.functions.times import format_wall_time
from runwatch.operators.alerts import ALERT_DETAILS, ALERT_KEY, route_recipients
from runwatch.operators.completion import GRAPH_DAY_KEY
from runwatch.operators.ordered import repeat_rows
from runwatch.schemas import FAILURE_MESSAGE

# Fixed strings that the mail relay uses to select a template.
FAILURE_MESSAGE_TYPE = "TASK FAILED"
SUCCESS_MESSAGE_TEXT = "SuccessMessage"

# Maps JSON keys to table columns where the names differ.
COLUMN_BY_MESSAGE_KEY = {
    "errorCode": "error_code",
    "errorMessage": "error_message",
    "successMessage": "success_message",
    "messageId": "message_id",
    "messageType": "message_type",
    "dbName": "db_name",
    "schemaName": "schema_name",
    "taskName": "task_name",
    "spName": "sp_name",
    "timestamp": "timestamp_text",
}


def message_id() -> Column:
    """Return a deterministic id for the alert, independent of the poll or batch that sends it."""
    string_cols = [
        name for name in (*ALERT_KEY, *ALERT_DETAILS) if name != "completed_time"
    ]
    numeric_cols = [F.unix_millis("completed_time"), F.col("copy")]
    return stable_uuid(*string_cols, *[col.cast("string") for col in numeric_cols])


def alert_content_columns(rules: FailureRules) -> dict[str, Column]:
    """Build the failure message fields that describe the run from the ledger columns."""
    fields = {
        "dbName": "database_name",
        "schemaName": "schema_name",
        "taskName": "task_name",
        "spName": "sp_name",
        "errorCode": "error_code",
        "errorMessage": sanitize_message("error_message"),
    }
    return {key: render_field(value, rules.null_text) for key, value in fields.items()}


def failure_timestamp(sent: ColumnOrName, rules: FailureRules) -> Column:
    return F.concat(format_wall_time(sent, rules.zone), F.lit(rules.zone_label))


def build_failure_messages(
    alerts: DataFrame,
    routes: DataFrame,
    rules: FailureRules,
    alert_count: int | None = None,
) -> DataFrame:
    """Build one message per alert copy, routed to its team and timestamped with its ``load_time``."""
    fields = {
        **alert_content_columns(rules),
        "messageId": F.uuid() if rules.random_ids else message_id(),
        "messageType": F.lit(FAILURE_MESSAGE_TYPE),
        "timestamp": failure_timestamp("load_time", rules),
    }
    copies = repeat_rows(alerts, "copies", "copy", alert_count)
    return (
        route_recipients(copies, routes)
        .withColumns(fields)
        .select(*FAILURE_MESSAGE.names)
    )


def build_success_messages(
    notices: DataFrame,
    graphs: DataFrame,
    rules: CompletionRules,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one message per notice. The graph, date and ``keep`` columns are not part of the JSON payload."""
    return notices.join(graphs, "root_task_id").select(
        *GRAPH_DAY_KEY,
        *keep,
        "emails",
        F.lit(SUCCESS_MESSAGE_TEXT).alias("successMessage"),
        F.concat("day", F.lit(rules.message_suffix)).alias("messageType"),
        F.col("caption").alias("taskName"),
        format_wall_time("load_time", rules.zone).alias("timestamp"),
    )


def message_to_json(schema: StructType) -> Column:
    """Serialize a message to the JSON line that an outbox would write."""
    return F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"})
