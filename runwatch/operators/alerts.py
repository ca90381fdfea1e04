"""Build alerts from failed runs, assign their ids and route them to recipients.

A run produces one alert per pair of history row and mapping sheet row, so duplicates fan out. Until
they are written, identical alerts are represented as one row with a count in ``copies``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.config import FailureRules, Teams
from runwatch.functions.identity import run_key
from runwatch.functions.text import procedure_name, strip_quotes
from runwatch.functions.times import (
    instant,
    local_date,
    next_poll,
    truncate_to_millisecond,
)
from runwatch.operators.joins import lookup_join, prefilter_by_keys
from runwatch.operators.mapping import get_task_owners
from runwatch.operators.ordered import repeat_rows, sum_before, with_running_aggregates
from runwatch.operators.runs import filter_completed_as_of, failed_runs, filter_not_null
from runwatch.schemas import FAILURE_LEDGER
from runwatch.storage.scratch import snapshot_with_metrics

# Columns that identify an alert, in the sort order used to assign ids.
ALERT_KEY = [
    "query_id",
    "database_name",
    "schema_name",
    "task_name",
    "completed_time",
    "team",
]
ALERT_DETAILS = ["sp_name", "error_code", "error_message"]

# Status message template for a poll.
POLL_STATUS = "Total Task Failed : %d"


def to_failure_records(runs: DataFrame, load_time: Column) -> DataFrame:
    """Convert runs to the ledger schema, without ``id`` and ``team``, counting duplicates in ``copies``."""
    return runs.groupBy(
        "query_id",
        "database_name",
        "schema_name",
        F.col("name").alias("task_name"),
        procedure_name("query_text").alias("sp_name"),
        "error_code",
        strip_quotes("error_message").alias("error_message"),
        truncate_to_millisecond("completed_time").alias("completed_time"),
        truncate_to_millisecond(load_time).alias("load_time"),
    ).agg(F.count("*").alias("copies"))


def exclude_notified_runs(
    runs: DataFrame,
    ledger: DataFrame,
    null_safe_ids: bool = True,
    task_column: str = "task_name",
) -> DataFrame:
    """Drop runs already in the ledger; see :class:`FailureRules` for ``null_safe_ids``.

    The ledger is unbounded while each poll has few runs, so the runs are snapshotted first and only
    the ledger rows with matching keys are shuffled.
    """
    if not null_safe_ids:
        return _filter_query_id_not_in(runs, ledger)
    null_id_millis = F.when(F.isnull("query_id"), F.unix_millis("completed_time"))
    keyed_runs, metrics = snapshot_with_metrics(
        runs.withColumn("run_key", run_key(task_column)),
        size=F.count("*"),
        start=F.min(null_id_millis),
        end=F.max(null_id_millis) + 1,
    )
    # Rows with a query id can match on any date; rows without one must match to the millisecond.
    start, end = (
        F.timestamp_millis(F.lit(bound).cast("long"))
        for bound in (metrics.start, metrics.end)
    )
    candidates = ledger.filter(
        F.isnotnull("query_id") | F.col("completed_time").between(start, end)
    )
    notified_keys = prefilter_by_keys(
        candidates.select(run_key().alias("run_key")),
        keyed_runs,
        ["run_key"],
        metrics.size,
    )
    return lookup_join(
        keyed_runs, notified_keys.distinct(), ["run_key"], "left_anti"
    ).drop("run_key")


def _filter_query_id_not_in(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Emulate SQL ``NOT IN`` with an anti join, since Spark's version would broadcast the whole ledger."""
    has_null = ledger.select(F.bool_or(F.isnull("query_id"))).scalar()
    is_empty = has_null.isNull()
    candidates = runs.filter(is_empty | (~has_null & F.isnotnull("query_id")))
    return lookup_join(
        candidates, ledger.select("query_id").distinct(), ["query_id"], "left_anti"
    )


def join_team(records: DataFrame, mapping_sheet: DataFrame, teams: Teams) -> DataFrame:
    """Join records to their owning teams on task name only. Unmapped tasks are dropped."""
    owners = get_task_owners(mapping_sheet, teams).withColumnRenamed(
        "name", "task_name"
    )
    return (
        lookup_join(records, owners, ["task_name"])
        .withColumn("copies", F.col("copies") * F.col("mapping_rows"))
        .drop("mapping_rows")
    )


def get_unreported_alerts(
    runs: DataFrame,
    mapping_sheet: DataFrame,
    ledger: DataFrame,
    load_time: Column,
    rules: FailureRules,
) -> DataFrame:
    """Return alerts for the in-scope failed runs that are not yet in the ledger."""
    records = to_failure_records(failed_runs(runs, rules.scope), load_time)
    unreported = exclude_notified_runs(records, ledger, rules.null_safe_ids)
    return join_team(unreported, mapping_sheet, rules.teams)


def get_due_alerts(
    history: DataFrame,
    mapping_sheet: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    rules: FailureRules,
) -> DataFrame:
    """Return the alerts that a poll at ``as_of`` should send."""
    runs = filter_completed_as_of(history, as_of, rules.zone, rules.lookback_days)
    return get_unreported_alerts(runs, mapping_sheet, ledger, instant(as_of), rules)


def first_eligible_poll_time(visible_from: Column, rules: FailureRules) -> Column:
    """Return the time of the first poll to pick up a run loaded at ``visible_from``, or null if none does."""
    poll_time = next_poll(F.greatest(visible_from, "completed_time"), rules.poll_hours)
    age_days = F.datediff(
        local_date(poll_time, rules.zone), local_date("completed_time", rules.zone)
    )
    within_lookback = (
        age_days.isNotNull()
        if rules.lookback_days is None
        else age_days <= rules.lookback_days
    )
    return F.when(within_lookback, poll_time)


def get_scheduled_alerts(
    history: DataFrame, mapping_sheet: DataFrame, ledger: DataFrame, rules: FailureRules
) -> DataFrame:
    """Return the alerts for all scheduled polls in one batch, with the poll time as ``load_time``.

    Polls need not be replayed sequentially: a row's timestamps determine which poll picks it up first,
    and a run alerts in the earliest poll that picks up any of its rows.
    """
    if not rules.null_safe_ids:
        raise ValueError(
            "the polls of a schedule can only be combined with null-safe ids"
        )
    poll_time = first_eligible_poll_time(F.col("loaded_time"), rules)
    alerts = get_unreported_alerts(
        history.filter(poll_time.isNotNull()), mapping_sheet, ledger, poll_time, rules
    )
    keyed_alerts = alerts.withColumn("run_key", run_key())
    earliest_polls = keyed_alerts.groupBy("run_key").agg(
        F.min("load_time").alias("load_time")
    )
    return lookup_join(
        keyed_alerts, earliest_polls, ["run_key", "load_time"], "left_semi"
    ).drop("run_key")


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep one alert per ``ALERT_KEY``. If duplicates differ in their details, keep the one that sorts first."""
    return (
        alerts.groupBy(*ALERT_KEY)
        .agg(F.min(F.struct(*ALERT_DETAILS, "load_time")).alias("kept"))
        .select(*ALERT_KEY, "kept.*", F.lit(1).cast("long").alias("copies"))
    )


def to_ledger_entries(
    alerts: DataFrame,
    partition_cols: Sequence[str] = (),
    alert_count: int | None = None,
) -> DataFrame:
    """Expand alerts to one row per copy and assign a sequential ``id`` from 1, ordered by query id."""
    # Sorting by a hash keeps error messages out of the sort keys while still breaking ties.
    sort_keys = list(
        map(
            F.asc_nulls_last,
            [*ALERT_KEY, "sp_name", "error_code", F.md5("error_message")],
        )
    )
    with_offsets = with_running_aggregates(
        alerts, partition_cols, sort_keys, alert_count, earlier=sum_before("copies")
    )
    return (
        repeat_rows(with_offsets, "copies", "copy", alert_count)
        .withColumn("id", F.col("earlier") + F.col("copy"))
        .select(*FAILURE_LEDGER.names)
    )


def route_recipients(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``emails`` of each alert's team, or an empty array if the team has no route."""
    routed = lookup_join(alerts, filter_not_null(routes, "team"), ["team"], "left")
    return routed.select(
        "team",
        *alerts.drop("team").columns,
        F.coalesce("emails", F.array()).alias("emails"),
    )
