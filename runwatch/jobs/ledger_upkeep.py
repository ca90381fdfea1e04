"""Ledger initialization and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.operators.alerts import ALERT_DETAILS, ALERT_KEY
from runwatch.storage.ledgers import Ledger
from runwatch.storage.scratch import snapshot
from runwatch.storage.tables import StoredTable

INITIAL_LOAD = "initial-load"


def initialize_ledger(
    ledger: Ledger, quarantine: StoredTable, legacy_records: DataFrame | None
) -> None:
    """Create the ledger if it does not exist, and load ``legacy_records`` once.

    Records that exceed a column width are quarantined rather than truncated, because a truncated
    query id would no longer match its run. Rerunning on redeployment is a no-op.
    """
    ledger.create()
    if legacy_records is not None:
        conformed_df = ledger.conform(legacy_records)
        quarantine.append(conformed_df.filter(F.isnotnull("too_wide")), INITIAL_LOAD)
        ledger.append(conformed_df.filter(F.isnull("too_wide")), INITIAL_LOAD)


def summarize_load_outcomes(ledger: Ledger, quarantine: StoredTable) -> DataFrame:
    """Count rows by ``outcome``: 'loaded', or the column that caused them to be quarantined."""
    return (
        ledger.read()
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .groupBy(F.coalesce("too_wide", F.lit("loaded")).alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            F.max("completed_time").alias("last_completed_time"),
        )
    )


def deduplicate_ledger_entries(entries: DataFrame) -> DataFrame:
    """Return the earliest ledger row per run and team, with the original row count in ``copies``."""
    order_cols = ["load_time", "id", *ALERT_DETAILS]
    nulls_last_keys = [
        expr for name in order_cols for expr in (F.isnull(name), F.col(name))
    ]
    return (
        entries.groupBy(*ALERT_KEY)
        .agg(
            F.min(F.struct(*nulls_last_keys)).alias("kept"),
            F.count("*").alias("copies"),
        )
        .withColumns({name: F.col("kept")[name] for name in order_cols})
        .select(*entries.columns, "copies")
    )


def compact_failure_ledger(ledger: Ledger) -> DataFrame:
    """Rewrite the ledger with one row per run and team, and return those rows.

    Readers see the old rows until the rewrite commits. Must not run concurrently with a poll.
    """
    last_commit = max((commit.number for commit in ledger.commits()), default=0)
    deduplicated_df = snapshot(deduplicate_ledger_entries(ledger.read()))
    ledger.replace(deduplicated_df, f"compacted-through-{last_commit}")
    return deduplicated_df
