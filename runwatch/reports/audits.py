"""Reconcile the ledgers and outboxes with each other and with task history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.config import BUSINESS_TIMEZONE, CompletionRules
from runwatch.functions.json_values import json_type, with_json_object
from runwatch.functions.times import format_wall_time, local_date, utc_date
from runwatch.operators.calendar import join_workdays
from runwatch.operators.completion import GRAPH_DAY_KEY
from runwatch.operators.joins import lookup_join
from runwatch.operators.ordered import min_before, sum_before, with_running_aggregates
from runwatch.operators.outbox_files import decode_messages
from runwatch.operators.runs import (
    with_completion_date,
    filter_not_null,
    filter_successful_runs,
)
from runwatch.storage.scratch import snapshot


def reconcile_alerts(ledger_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Find count mismatches between recorded alerts and exported messages by task and UTC date.

    'not_sent' suggests missing files; 'not_recorded' suggests a resend with a new message ID.
    """
    task_columns = ["database_name", "schema_name", "task_name"]
    recorded_df = filter_not_null(ledger_df, "load_time", *task_columns).select(
        utc_date("load_time").alias("send_date"), *task_columns
    )
    exported_df = (
        decode_messages(
            files_df, "failure", ["messageId", "dbName", "schemaName", "taskName"]
        )
        .filter("is_valid")
        .withColumnRenamed("db_name", "database_name")
        .select(
            utc_date("written_time").alias("send_date"), *task_columns, "message_id"
        )
    )
    finding = F.when(F.expr("ledger_rows > message_count"), "not_sent").otherwise(
        "not_recorded"
    )
    return _find_count_mismatches(recorded_df, exported_df, "message_id").withColumn(
        "finding", finding
    )


def reconcile_notices(
    ledger_df: DataFrame,
    files_df: DataFrame,
    graphs_df: DataFrame,
    zone: str = BUSINESS_TIMEZONE,
) -> DataFrame:
    """Find count mismatches between recorded notices and files by send time, caption and workday label.

    Files are counted because these messages have no ID, and a completion check emits identical text
    for graphs that share a caption. The finding is 'not_sent' for too few files, 'possible_copy' for
    too many, and 'not_recorded' for files with no matching ledger row.
    """
    recorded_df = (
        filter_not_null(ledger_df, "load_time", "day")
        .join(graphs_df, "root_task_id")
        .select(
            format_wall_time("load_time", zone).alias("timestamp_text"),
            "caption",
            F.upper("day").alias("day"),
        )
    )
    exported_df = (
        decode_messages(files_df, "success")
        .filter("is_valid")
        .select(
            "timestamp_text",
            "task_name",
            F.substring_index("message_type", " ", 1),
            "file_path",
        )
        .toDF(*recorded_df.columns, "file_path")
    )
    finding = (
        F.when(F.expr("ledger_rows > message_count"), "not_sent")
        .when(F.col("ledger_rows") > 0, "possible_copy")
        .otherwise("not_recorded")
    )
    return _find_count_mismatches(recorded_df, exported_df, "file_path").withColumn(
        "finding", finding
    )


def _find_count_mismatches(
    recorded_df: DataFrame, exported_df: DataFrame, id_column: str
) -> DataFrame:
    """Return groups whose recorded row count differs from their exported distinct ``id_column`` count."""
    return (
        recorded_df.unionByName(exported_df, allowMissingColumns=True)
        .groupBy(*recorded_df.columns)
        .agg(
            F.count_if(F.isnull(id_column)).alias("ledger_rows"),
            F.count_distinct(id_column).alias("message_count"),
        )
        .filter("ledger_rows != message_count")
    )


def profile_message_fields(files_df: DataFrame) -> DataFrame:
    """Profile top-level JSON keys and value types per message kind to detect schema drift.

    The ``file_share`` denominator is the number of files of that kind with a complete JSON object.
    """
    entries = F.map_entries(F.col("document").cast("map<string, variant>"))
    # Append a null sentinel entry per file to compute file totals in the same scan.
    counts_df = snapshot(
        with_json_object(files_df, "body", "document")
        .select("kind", "written_time", F.inline(F.array_append(entries, None)))
        .groupBy(
            "kind",
            F.col("key").alias("field_name"),
            json_type("value").alias("value_type"),
        )
        .agg(
            F.count("*").alias("file_count"),
            F.min("written_time").alias("first_written_time"),
            F.max("written_time").alias("last_written_time"),
        )
    )
    totals_df = counts_df.filter(F.isnull("field_name")).select(
        "kind", F.col("file_count").alias("files")
    )
    return lookup_join(
        filter_not_null(counts_df, "field_name"), totals_df, ["kind"]
    ).select(
        "kind",
        "field_name",
        "value_type",
        "file_count",
        (F.col("file_count") / F.col("files")).alias("file_share"),
        "first_written_time",
        "last_written_time",
    )


def audit_notices(
    ledger_df: DataFrame,
    history_df: DataFrame,
    calendar_df: DataFrame,
    rules: CompletionRules = CompletionRules(),
) -> DataFrame:
    """Return each recorded notice's successful task count at write time and its audit verdict.

    The verdict is the first match among 'incomplete' (missing graph or timestamps), 'repeat'
    (duplicate of a notice with a lower ID), 'wrong_day', 'no_runs', 'premature' and 'ok'.
    """
    notices_df = ledger_df.select(
        "id",
        F.col("day").alias("recorded_day"),
        "root_task_id",
        local_date("completed_time", rules.zone).alias("local_date"),
        F.col("load_time").alias("time"),
    )
    first_successes_df = (
        with_completion_date(
            filter_successful_runs(history_df, rules.scope), rules.zone
        )
        .groupBy(*GRAPH_DAY_KEY, "name")
        .agg(F.min("completed_time").alias("time"))
    )
    notified_keys_df = (
        filter_not_null(notices_df, *GRAPH_DAY_KEY).select(*GRAPH_DAY_KEY).distinct()
    )
    completed_tasks_df = lookup_join(
        first_successes_df, notified_keys_df, GRAPH_DAY_KEY, "left_semi"
    )
    # Task rows have a null ID, so they sort before notices with the same timestamp.
    timeline_df = with_running_aggregates(
        notices_df.unionByName(completed_tasks_df, allowMissingColumns=True),
        GRAPH_DAY_KEY,
        ["time", "id", "name"],
        tasks_done=sum_before(F.isnull("id").cast("long")),
        least_id=min_before("id"),
    )
    verdict = (
        F.when(
            F.isnull("root_task_id") | F.isnull("local_date") | F.isnull("time"),
            "incomplete",
        )
        .when(F.col("id") > F.col("least_id_total"), "repeat")
        .when(
            F.isnull("day") | ~F.col("day").eqNullSafe(F.col("recorded_day")),
            "wrong_day",
        )
        .when(F.col("tasks_done") == 0, "no_runs")
        .when(F.col("tasks_done") < rules.expected, "premature")
        .otherwise("ok")
    )
    labeled_notices_df = join_workdays(
        filter_not_null(timeline_df, "id"), calendar_df, rules.workdays, "left"
    )
    return labeled_notices_df.select(
        "id", "local_date", "tasks_done", verdict.alias("verdict")
    )
