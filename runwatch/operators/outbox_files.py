"""Parsing of outbox files into typed rows. Files may be truncated, empty or not match the schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.functions.json_values import typed_field, with_json_object
from runwatch.functions.times import parse_wall_time
from runwatch.operators.messages import COLUMN_BY_MESSAGE_KEY

MESSAGE_SCHEMAS = {
    "failure": schemas.FAILURE_MESSAGE,
    "success": schemas.SUCCESS_MESSAGE,
}


def decode_messages(
    files: DataFrame, kind: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Parse files of the given ``kind``, adding a column for each of ``keys`` (default: all schema fields).

    ``is_valid`` is true if the body is one complete JSON object in which each of these keys has its
    declared type. Extra keys are ignored.
    """
    schema = MESSAGE_SCHEMAS[kind]
    columns = {
        COLUMN_BY_MESSAGE_KEY.get(key, key): schema[key] for key in keys or schema.names
    }
    fields = [
        typed_field("document", field).alias(name) for name, field in columns.items()
    ]
    return (
        with_json_object(files.filter(F.col("kind") == kind), "body", "document")
        .select(*files.columns, F.inline(F.array(F.struct(*fields))))
        .withColumn(
            "is_valid", F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        )
    )


def split_json_lines(files: DataFrame) -> DataFrame:
    """Explode JSON Lines files into one row per message. Other files are unchanged."""
    return files.withColumn(
        "body", F.explode_outer(F.split("body", r"(?<=\})\n(?=\{)"))
    )


def parse_sent_notices(messages: DataFrame, zone: str) -> DataFrame:
    """Extract the workday label and sent timestamp from decoded completion messages."""
    return messages.select(
        "file_path",
        "emails",
        F.col("task_name").alias("caption"),
        F.substring_index("message_type", " ", 1).alias("day"),
        parse_wall_time("timestamp_text", zone).alias("sent_time"),
    )
