"""Plans to import, reconcile, resend and summarize outbox messages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import BUSINESS_TIMEZONE
from runwatch.functions.times import instant
from runwatch.jobs import outbox_import
from runwatch.jobs.digests import DIGEST, send_digests
from runwatch.jobs.resends import resend_lost_alerts, resend_lost_notices
from runwatch.operators.messages import COLUMN_BY_MESSAGE_KEY
from runwatch.plans.sandbox import AS_OF, LOAD, create_scratch_table
from runwatch.reports import audits
from runwatch.sources.outbox_folders import (
    list_outbox,
    restore_outbox,
    restored_name,
    decode_bodies,
)
from runwatch.sources.tables import DataFolder
from runwatch.storage.outbox import Outbox, failure_outbox, success_outbox
from runwatch.storage.scratch import new_workspace_path

FIRST_IMPORT_TIME = datetime(2024, 12, 2, tzinfo=timezone.utc)


def outbox_failure_read(spark: SparkSession, folder: str) -> DataFrame:
    """Import failure messages. Quarantined files are returned with null message fields."""
    table = create_scratch_table(spark, outbox_import.SENT_ALERTS)
    quarantine = create_scratch_table(spark, schemas.OUTBOX_FILES)
    files_df = DataFolder(spark, folder).outbox_files
    outbox_import.import_failure_messages(files_df, LOAD, table, quarantine)
    invalid_df = quarantine.read().select("file_path", F.lit(False).alias("is_valid"))
    valid_df = table.read().withColumn("is_valid", F.lit(True))
    return invalid_df.unionByName(valid_df, allowMissingColumns=True)


def outbox_success_read(spark: SparkSession, folder: str) -> DataFrame:
    """Import completion messages from gzip files, with their workday and send time."""
    listing_df = DataFolder(spark, folder).outbox_files.filter(
        F.col("kind") == "success"
    )
    outbox_path = new_workspace_path(spark)
    restore_outbox(listing_df, outbox_path, "success", subfolders=True)
    bodies_df = decode_bodies(list_outbox(spark, outbox_path, "success")).select(
        F.substring_index("file_path", "/", -1).alias("name"), "body"
    )
    # Join back to the listing to preserve each file's original path.
    files_df = (
        listing_df.drop("body")
        .withColumn("name", restored_name("success"))
        .join(bodies_df, "name", "left")
    )

    table = create_scratch_table(spark, outbox_import.SENT_NOTICES)
    quarantine = create_scratch_table(spark, schemas.OUTBOX_FILES)
    outbox_import.import_success_messages(
        files_df.drop("name"), LOAD, table, quarantine, BUSINESS_TIMEZONE
    )
    return table.read()


def outbox_folder_import(
    spark: SparkSession, folder: str, first_import: datetime = FIRST_IMPORT_TIME
) -> DataFrame:
    """Restore the outboxes as folders of message files and ingest them into a table in two batches."""
    listing_df = DataFolder(spark, folder).outbox_files
    workspace = new_workspace_path(spark)
    outbox_paths = {kind: f"{workspace}/{kind}" for kind in ("failure", "success")}
    is_initial_load = F.col("written_time") < instant(first_import)
    for batch_df in (
        listing_df.filter(is_initial_load),
        listing_df.filter(~is_initial_load),
    ):
        for kind, outbox_path in outbox_paths.items():
            restore_outbox(batch_df, outbox_path, kind, subfolders=True)
        table = outbox_import.ingest_outboxes(
            spark, *outbox_paths.values(), f"{workspace}/files"
        )
    return table.read()


def lost_alert_resend(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resend recorded alerts whose message is missing or corrupt."""
    data = DataFolder(spark, folder)
    outbox = failure_outbox(spark, new_workspace_path(spark))
    quarantine = create_scratch_table(spark, schemas.FAILURE_LEDGER)
    resent_df = resend_lost_alerts(
        data.failure_ledger, data.outbox_files, data.routes, outbox, quarantine, as_of
    )
    content_columns = [
        "db_name",
        "schema_name",
        "task_name",
        "sp_name",
        "error_code",
        "error_message",
    ]
    return resent_df.withColumnsRenamed(COLUMN_BY_MESSAGE_KEY).select(
        "team", *content_columns, "emails", "lost_rows", "message_id"
    )


def lost_notice_resend(spark: SparkSession, folder: str) -> DataFrame:
    """Resend recorded notices whose message may be missing, partitioning the output by graph and date."""
    data = DataFolder(spark, folder)
    outbox = success_outbox(spark, new_workspace_path(spark))
    resent_df = resend_lost_notices(
        data.success_ledger, data.outbox_files, data.graphs, outbox
    )
    return resent_df.drop("successMessage").withColumnsRenamed(COLUMN_BY_MESSAGE_KEY)


def outbox_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the top-level JSON keys and value types in the exported messages."""
    return audits.profile_message_fields(DataFolder(spark, folder).outbox_files)


def ledger_outbox_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the failure ledger and the outbox by task and day."""
    data = DataFolder(spark, folder)
    return audits.reconcile_alerts(data.failure_ledger, data.outbox_files)


def notice_outbox_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the success ledger and the outbox by send time, caption and workday."""
    data = DataFolder(spark, folder)
    return audits.reconcile_notices(data.success_ledger, data.outbox_files, data.graphs)


def recipient_daily_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Export one digest of recorded alerts per recipient and day."""
    data = DataFolder(spark, folder)
    outbox = Outbox(spark, new_workspace_path(spark), DIGEST)
    quarantine = create_scratch_table(spark, schemas.FAILURE_LEDGER)
    return send_digests(
        data.failure_ledger, data.routes, LOAD, outbox, quarantine, BUSINESS_TIMEZONE
    )
