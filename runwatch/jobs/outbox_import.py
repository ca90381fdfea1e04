"""Jobs that import exported messages into tables and quarantine corrupt files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.jobs.batches import Batch
from runwatch.operators.messages import COLUMN_BY_MESSAGE_KEY
from runwatch.operators.outbox_files import decode_messages, parse_sent_notices
from runwatch.sources.outbox_folders import RAW_FILES, list_outbox, decode_bodies
from runwatch.storage.scratch import snapshot
from runwatch.storage.tables import StoredTable

SENT_ALERTS = schemas.build_schema(
    file_path=schemas.STRING,
    **{
        COLUMN_BY_MESSAGE_KEY.get(field.name, field.name): field.dataType
        for field in schemas.FAILURE_MESSAGE
    },
)
SENT_NOTICES = schemas.build_schema(
    file_path=schemas.STRING,
    emails=schemas.STRING_ARRAY,
    caption=schemas.STRING,
    day=schemas.STRING,
    sent_time=schemas.TIMESTAMP,
)


def import_failure_messages(
    files: DataFrame, label: str, table: StoredTable, quarantine: StoredTable
) -> None:
    """Append the valid failure messages in ``files`` and quarantine the invalid ones unchanged."""
    table.append(_parse_and_quarantine(files, "failure", label, quarantine), label)


def import_success_messages(
    files: DataFrame, label: str, table: StoredTable, quarantine: StoredTable, zone: str
) -> None:
    """Append the valid completion messages in ``files`` and quarantine the invalid ones unchanged."""
    table.append(
        parse_sent_notices(
            _parse_and_quarantine(files, "success", label, quarantine), zone
        ),
        label,
    )


def _parse_and_quarantine(
    files: DataFrame, kind: str, label: str, quarantine: StoredTable
) -> DataFrame:
    """Parse files of the given ``kind`` once, quarantine the invalid ones and return the valid ones."""
    invalid_body = F.when(~F.col("is_valid"), F.col("body"))
    decoded_df = snapshot(decode_messages(files, kind).withColumn("body", invalid_body))
    quarantine.append(decoded_df.filter("NOT is_valid"), label)
    return decoded_df.filter("is_valid")


def ingest_outboxes(
    spark: SparkSession, failure_folder: str, success_folder: str, table_path: str
) -> StoredTable:
    """Incrementally load new message files from both outboxes into the files table at ``table_path``.

    Files that cannot be decompressed or are not UTF-8 go to :func:`unreadable_files_table` unchanged.
    """
    table = StoredTable(spark, table_path, schemas.OUTBOX_FILES)
    quarantine = unreadable_files_table(spark, table_path)
    seen_paths = (
        table.read().select("file_path").union(quarantine.read().select("file_path"))
    )
    failure_files = list_outbox(spark, failure_folder, "failure", seen_paths)
    new_files = snapshot(
        decode_bodies(
            failure_files.union(
                list_outbox(spark, success_folder, "success", seen_paths)
            )
        )
    )
    batch = Batch.of(new_files, ["file_path"], "files")
    if batch.size:
        quarantine.append(new_files.filter(F.isnull("body")), batch.label)
        table.append(new_files.filter(F.isnotnull("body")), batch.label)
    return table


def unreadable_files_table(spark: SparkSession, table_path: str) -> StoredTable:
    """Return the quarantine table for the files table at ``table_path``."""
    return StoredTable(spark, f"{table_path}/_unreadable", RAW_FILES)
