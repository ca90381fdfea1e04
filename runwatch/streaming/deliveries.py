"""Tracking of alert deliveries per recipient as files land in the failure outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch import schemas
from runwatch.operators.outbox_files import decode_messages
from runwatch.storage.tables import KeyedTable, StoredTable
from runwatch.streaming.runner import StreamOptions, write_to_table

DELIVERIES = schemas.build_schema(
    message_id=schemas.STRING,
    email=schemas.STRING,
    first_written_time=schemas.TIMESTAMP,
    file_count=schemas.LONG,
)


class DeliveryTracker:
    """Maintains one row per message and email address, regardless of duplicate files.

    Addresses are trimmed and lowercased before comparison. Files without a valid ID or address list go
    to ``quarantine`` and do not fail the stream. Duplicates can arrive at any time, so state is retained
    for every delivery.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.deliveries = KeyedTable(
            spark, f"{path}/deliveries", DELIVERIES, ["message_id", "email"]
        )
        self.quarantine = StoredTable(spark, f"{path}/quarantine", schemas.OUTBOX_FILES)

    def start(self, files: DataFrame, options: StreamOptions) -> list[StreamingQuery]:
        messages = decode_messages(files, "failure", ["messageId", "emails"])
        normalized_emails = F.transform("emails", lambda email: F.lower(F.trim(email)))
        deliveries = (
            messages.filter("is_valid")
            .withColumn(
                "email",
                F.explode(F.array_remove(F.array_distinct(normalized_emails), "")),
            )
            .groupBy("message_id", "email")
            .agg(
                F.min("written_time").alias("first_written_time"),
                F.count("*").alias("file_count"),
            )
        )
        invalid_files = messages.filter("NOT is_valid").select(
            *schemas.OUTBOX_FILES.names
        )
        return [
            write_to_table(
                deliveries, self.deliveries, options.part("deliveries"), "update"
            ),
            write_to_table(invalid_files, self.quarantine, options.part("quarantine")),
        ]

    def read(self) -> DataFrame:
        return self.deliveries.read()
