"""Side-effect-free stages of both notifier jobs, for debugging where a run is filtered out.

Each query applies one stage to the full tables. The final queries for each job are dry runs that
return what a failure poll or completion check would record and send.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import CompletionRules, FailureRules
from runwatch.functions.text import first_oversized_column
from runwatch.functions.times import instant
from runwatch.operators import alerts, completion, mapping, messages, runs
from runwatch.plans.sandbox import AS_OF
from runwatch.sources.tables import DataFolder

FAILURE_RULES = FailureRules()
COMPLETION_RULES = CompletionRules()


def scan_task_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read task history with its declared schema."""
    return DataFolder(spark, folder).history


def scan_mapping_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the first three fields of each well-formed CSV line across all uploads."""
    return mapping.parse_sheet_lines(DataFolder(spark, folder).uploads)


def normalize_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize task names in the mapping sheet and resolve its labels to teams."""
    return mapping.normalize_mapping(
        DataFolder(spark, folder).sheet, FAILURE_RULES.teams
    )


def filter_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Filter task history to the databases and schemas monitored by the failure poll."""
    return runs.filter_in_scope(scan_task_history(spark, folder), FAILURE_RULES.scope)


def filter_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Return in-scope runs whose state triggers an alert."""
    return runs.failed_runs(scan_task_history(spark, folder), FAILURE_RULES.scope)


def filter_completed_today(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return failed runs that completed from local midnight through the poll time."""
    return runs.filter_completed_as_of(
        filter_failed(spark, folder), as_of, FAILURE_RULES.zone, lookback_days=0
    )


def project_failure_record(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Project failures from all dates to the ledger format, with a duplicate count per record."""
    return alerts.to_failure_records(filter_failed(spark, folder), instant(as_of))


def exclude_notified_runs(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return failure records that are not already in the ledger."""
    records_df = project_failure_record(spark, folder, as_of)
    return alerts.exclude_notified_runs(
        records_df, DataFolder(spark, folder).failure_ledger
    )


def join_team(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Join unreported failures to their owning teams."""
    records_df = exclude_notified_runs(spark, folder, as_of)
    return alerts.join_team(
        records_df, DataFolder(spark, folder).sheet, FAILURE_RULES.teams
    )


def route_recipients(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Add each owning team's email addresses to the unreported failures."""
    return alerts.route_recipients(
        join_team(spark, folder, as_of), DataFolder(spark, folder).routes
    )


def _get_due_alerts(data: DataFolder, as_of: datetime) -> DataFrame:
    due_alerts_df = alerts.get_due_alerts(
        data.history, data.sheet, data.failure_ledger, as_of, FAILURE_RULES
    )
    return due_alerts_df.filter(
        first_oversized_column(schemas.FAILURE_LEDGER_WIDTHS).isNull()
    )


def failure_alerts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ledger rows a poll would append, with their IDs and recipients."""
    data = DataFolder(spark, folder)
    entries_df = alerts.to_ledger_entries(_get_due_alerts(data, as_of))
    routed_df = alerts.route_recipients(entries_df, data.routes)
    return routed_df.select(*schemas.FAILURE_LEDGER.names, "emails")


def failure_payloads(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the JSON payloads a poll would send."""
    data = DataFolder(spark, folder)
    messages_df = messages.build_failure_messages(
        _get_due_alerts(data, as_of), data.routes, FAILURE_RULES
    )
    return messages_df.select(
        messages.message_to_json(schemas.FAILURE_MESSAGE).alias("payload")
    )


def failure_status(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the number of alerts a poll would send and its status text."""
    alert_count = F.zeroifnull(F.sum("copies"))
    return _get_due_alerts(DataFolder(spark, folder), as_of).agg(
        alert_count.alias("alert_count"),
        F.format_string(alerts.POLL_STATUS, alert_count).alias("status_text"),
    )


def scan_graph_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read task history for the watched graphs."""
    data = DataFolder(spark, folder)
    return runs.filter_by_graphs(data.history, data.graphs).select(
        *schemas.TASK_HISTORY.names
    )


def filter_succeeded(spark: SparkSession, folder: str) -> DataFrame:
    """Filter watched graph history to successful runs in scope for the completion check."""
    return runs.filter_successful_runs(
        scan_graph_history(spark, folder), COMPLETION_RULES.scope
    )


def _get_workday_successes(data: DataFolder) -> DataFrame:
    history_df = completion.filter_to_workdays(
        data.history, data.calendar, COMPLETION_RULES
    )
    return completion.get_workday_successes(history_df, data.calendar, COMPLETION_RULES)


def gate_workday(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful runs in watched graphs that completed on a month's first or second workday."""
    data = DataFolder(spark, folder)
    successes_df = runs.filter_by_graphs(_get_workday_successes(data), data.graphs)
    return successes_df.select(
        *completion.GRAPH_DAY_KEY, "day", "query_id", "name", "completed_time"
    )


def summarize_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the workday success count and latest completion time per watched graph and date."""
    data = DataFolder(spark, folder)
    return runs.filter_by_graphs(
        completion.summarize_completion(_get_workday_successes(data), COMPLETION_RULES),
        data.graphs,
    )


def exclude_notified_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return completion summaries whose graph and date are not already in the ledger."""
    summaries_df = summarize_completion(spark, folder)
    ledger_df = DataFolder(spark, folder).success_ledger
    return completion.exclude_notified_days(
        summaries_df, ledger_df, COMPLETION_RULES.zone
    )


def gate_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return unreported completion summaries with exactly the expected success count."""
    is_complete = completion.is_complete("count_task", COMPLETION_RULES)
    return exclude_notified_days(spark, folder).filter(is_complete)


def completion_notices(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the notices a completion check would record."""
    data = DataFolder(spark, folder)
    return completion.get_due_notices(
        data.history,
        data.calendar,
        data.graphs,
        data.success_ledger,
        as_of,
        COMPLETION_RULES,
    )


def success_payloads(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the JSON payload a completion check would send for each graph."""
    notices_df = completion_notices(spark, folder, as_of)
    graphs_df = DataFolder(spark, folder).graphs
    messages_df = messages.build_success_messages(
        notices_df, graphs_df, COMPLETION_RULES
    )
    return messages_df.select(
        "root_task_id",
        messages.message_to_json(schemas.SUCCESS_MESSAGE).alias("payload"),
    )
