"""Resend messages recorded in the ledgers but missing from the outboxes. Polls and checks never retry them.

Both jobs reconcile a ledger against a table of exported files without modifying the ledger. They also
exclude their own previous exports, so a rerun sends nothing even before that table is updated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.config import CompletionRules, FailureRules
from runwatch.functions.identity import stable_uuid
from runwatch.functions.times import instant
from runwatch.jobs.batches import Batch
from runwatch.operators.completion import GRAPH_DAY_KEY
from runwatch.operators.joins import lookup_join
from runwatch.operators.messages import (
    COLUMN_BY_MESSAGE_KEY,
    FAILURE_MESSAGE_TYPE,
    alert_content_columns,
    failure_timestamp,
    build_success_messages,
)
from runwatch.operators.outbox_files import decode_messages
from runwatch.operators.runs import with_completion_date, filter_not_null
from runwatch.storage.outbox import Outbox
from runwatch.storage.scratch import snapshot
from runwatch.storage.tables import StoredTable

SOURCE = "resend"


def resend_lost_alerts(
    ledger: DataFrame,
    files: DataFrame,
    routes: DataFrame,
    outbox: Outbox,
    quarantine: StoredTable,
    now: datetime,
    rules: FailureRules = FailureRules(),
) -> DataFrame:
    """Send one message per team and content for ledger rows with no matching exported message.

    A message matches a row if it has the same content, went to all the team's addresses and is not
    older than the row. Returns the messages with their ``team`` and ``lost_rows`` count.
    ``quarantine`` is overwritten with the rows that lack a load time or a route.
    """
    routed_df = lookup_join(ledger, filter_not_null(routes, "team"), ["team"], "left")
    is_valid = F.isnotnull("load_time") & F.isnotnull("emails")
    invalid_batch = Batch.of(
        snapshot(routed_df.filter(~is_valid)), ledger.columns, SOURCE
    )
    prior_commits = quarantine.commits()
    if not (prior_commits and prior_commits[-1].label.startswith(invalid_batch.label)):
        quarantine.replace(
            invalid_batch.rows, f"{invalid_batch.label}.{len(prior_commits)}"
        )

    content_cols = alert_content_columns(rules)
    deliveries = _get_latest_delivery_times(files, routes, list(content_cols))
    # The id hashes the latest unmatched load time, so it deduplicates resends until a newer row is unmatched.
    message_id = stable_uuid(
        "team", *content_cols, F.max(F.unix_micros("load_time")).cast("string")
    )
    missing_alerts = (
        lookup_join(
            routed_df.filter(is_valid).withColumns(content_cols),
            deliveries,
            ["team", *content_cols],
            "left",
        )
        .filter(F.isnull("last_written") | (F.col("last_written") < F.col("load_time")))
        .groupBy("team", "emails", *content_cols)
        .agg(F.count("*").alias("lost_rows"), message_id.alias("messageId"))
        .join(outbox.read(_is_resend), "messageId", "left_anti")
    )
    batch = Batch.of(snapshot(missing_alerts), ["messageId"], SOURCE)
    messages = batch.rows.withColumns(
        {
            "messageType": F.lit(FAILURE_MESSAGE_TYPE),
            "timestamp": failure_timestamp(instant(now), rules),
        }
    )
    if batch.size:
        outbox.send(messages, batch.label)
    return messages


def resend_lost_notices(
    ledger: DataFrame,
    files: DataFrame,
    graphs: DataFrame,
    outbox: Outbox,
    rules: CompletionRules = CompletionRules(),
) -> DataFrame:
    """Resend one message per graph and date whose recorded notices are all unconfirmed, and return the export.

    Older messages do not identify their graph. When there are fewer files than ledger rows with the same
    recipients, label, caption and time, any of those rows could be the missing one, so all are unconfirmed.
    """
    join_keys = ["emails", "messageType", "taskName", "timestamp"]
    notices = with_completion_date(
        filter_not_null(ledger, "day", "load_time"), rules.zone
    ).withColumn("day", F.upper("day"))
    recorded_df = snapshot(build_success_messages(notices, graphs, rules, keep=["id"]))
    exported_df = decode_messages(files, "success", join_keys).filter("is_valid")
    reconciled_df = (
        recorded_df.select(*join_keys, F.lit(1).alias("missing"))
        .union(
            exported_df.select(
                *[COLUMN_BY_MESSAGE_KEY.get(key, key) for key in join_keys], F.lit(-1)
            )
        )
        .groupBy(*join_keys)
        .agg((F.sum("missing") > 0).alias("in_doubt"))
    )
    missing_notices = (
        lookup_join(recorded_df, reconciled_df, join_keys)
        .groupBy(*GRAPH_DAY_KEY)
        .agg(
            F.every("in_doubt").alias("in_doubt"),
            F.min_by(F.struct(*outbox.schema.names), "id").alias("first"),
        )
        .filter("in_doubt")
        .select(*GRAPH_DAY_KEY, "first.*")
        .join(outbox.read(_is_resend), GRAPH_DAY_KEY, "left_anti")
    )
    batch = Batch.of(snapshot(missing_notices), GRAPH_DAY_KEY, SOURCE)
    if batch.size:
        outbox.send(batch.rows, batch.label)
    return outbox.read(lambda label: label == batch.label)


def _get_latest_delivery_times(
    files: DataFrame, routes: DataFrame, content_keys: list[str]
) -> DataFrame:
    """Return the latest write time per team and content among files sent to all the team's addresses."""
    # Routes are a small config table with one row per team, so collect them into a single array.
    all_routes = (
        filter_not_null(routes, "team")
        .select(F.collect_list(F.struct("team", "emails")))
        .scalar()
    )

    def has_all_recipients(route: Column) -> Column:
        return F.size(F.array_except(F.array_compact(route["emails"]), "emails")) == 0

    return (
        decode_messages(files, "failure", ["emails", *content_keys])
        .filter("is_valid")
        .withColumn("routes", all_routes)
        .withColumn("team", F.explode(F.filter("routes", has_all_recipients)["team"]))
        .groupBy(
            "team",
            *[F.col(COLUMN_BY_MESSAGE_KEY[key]).alias(key) for key in content_keys],
        )
        .agg(F.max("written_time").alias("last_written"))
    )


def _is_resend(label: str) -> bool:
    return label.startswith(f"{SOURCE}-")
