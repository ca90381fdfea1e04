"""Job that notifies teams of task failures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import FailureLocations, FailureRules
from runwatch.functions.times import instant, local_date
from runwatch.jobs.batches import Batch, BatchJournal
from runwatch.operators.alerts import (
    ALERT_DETAILS,
    ALERT_KEY,
    POLL_STATUS,
    get_due_alerts,
    to_ledger_entries,
    deduplicate_alerts,
    get_scheduled_alerts,
)
from runwatch.operators.joins import lookup_join
from runwatch.operators.messages import build_failure_messages
from runwatch.operators.ordered import repeat_rows
from runwatch.sources.sheet_files import read_sheet
from runwatch.sources.tables import read_history, read_table
from runwatch.storage.ledgers import failure_ledger
from runwatch.storage.outbox import failure_outbox
from runwatch.storage.scratch import snapshot

ALERT_IDENTITY = [*ALERT_KEY, *ALERT_DETAILS, "copies"]


@dataclass(frozen=True)
class PollResult:
    """The ledger rows for the alerts a poll sent, ordered by completion time, and their count."""

    alerts: DataFrame
    alert_count: int

    @property
    def status_text(self) -> str:
        return POLL_STATUS % self.alert_count


class FailureNotifier:
    """Selects unreported failures, writes a message for each and records them in the ledger.

    A poll journals its batch, sends it and then records it, so an interruption never loses an alert.
    The next run, regardless of date, first recovers the pending batch. It sends that batch only if the
    export was incomplete or ``resend`` is set. A resent alert keeps its ``messageId``, so a relay can
    deduplicate it.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: FailureLocations,
        rules: FailureRules = FailureRules(),
        file_per_message: bool = False,
    ):
        self.spark = spark
        self.locations = locations
        self.rules = rules
        self.ledger = failure_ledger(spark, locations.ledger)
        self.journal = BatchJournal(self.ledger)
        self.outbox = failure_outbox(spark, locations.outbox, file_per_message)
        self.quarantine = self.ledger.quarantine_at(locations.quarantine)

    def history(self) -> DataFrame:
        return read_history(self.spark, self.locations.history)

    def sheet(self) -> DataFrame:
        """Read the current mapping sheet. It is edited manually, so every run reloads it."""
        return read_sheet(
            self.spark,
            self.locations.mapping,
            self.locations.mapping_format,
            self.rules.dialect,
        )

    def routes(self) -> DataFrame:
        return read_table(self.spark, self.locations.routes, schemas.TEAM_ROUTES)

    def poll(self, poll_time: datetime, resend: bool = False) -> PollResult:
        """Recover any interrupted poll, then send and record the alerts due at ``poll_time``."""
        with self.ledger.listed_once():
            recovered_batch = self.recover(resend)
            batch = self.prepare(poll_time)
            self.send(batch)
            self.record(batch)
            batch_sizes = {b.label: b.size for b in (recovered_batch, batch) if b}
            recorded_alerts = self.ledger.read(lambda label: label in batch_sizes)
        return PollResult(
            recorded_alerts.orderBy("completed_time", "id"), sum(batch_sizes.values())
        )

    def recover(self, resend: bool = False) -> Batch | None:
        """Send and record the pending batch from an interrupted poll, if any."""
        if batch := self.journal.unrecorded():
            self.send(
                replace(batch, label=f"{batch.label}.resent") if resend else batch
            )
            self.record(batch)
        return batch

    def prepare(self, poll_time: datetime) -> Batch:
        """Select a poll's alerts and write them to the journal.

        Alerts that exceed the ledger's column widths are quarantined. Otherwise they would be sent
        but never recorded, and every later poll would resend them.
        """
        due_alerts = snapshot(
            self.ledger.conform(self._due(poll_time, self.rules.lookback_days))
        )
        self._set_aside(
            Batch.of(due_alerts.filter(F.isnotnull("too_wide")), ALERT_IDENTITY, "poll")
        )
        return self.journal.store(
            Batch.of(due_alerts.filter(F.isnull("too_wide")), ALERT_IDENTITY, "poll")
        )

    def send(self, batch: Batch) -> None:
        if batch.size:
            messages = build_failure_messages(
                batch.rows, self.routes(), self.rules, batch.size
            )
            self.outbox.send(messages, batch.label)

    def record(
        self,
        batch: Batch,
        numbered_within: Sequence[str] = (),
        check_widths: bool = True,
    ) -> DataFrame:
        """Append a batch to the ledger with sequential ids starting at 1, and return the stored rows."""
        if batch.size:
            self.ledger.append(
                to_ledger_entries(batch.rows, numbered_within, batch.size),
                batch.label,
                check_widths,
            )
        return self.ledger.read(lambda label: label == batch.label)

    def export_backlog(self, as_of: datetime) -> Batch:
        """Send a message for every unreported failure through ``as_of`` without recording it."""
        batch = Batch.of(
            snapshot(self._due(as_of, lookback_days=None)), ALERT_IDENTITY, "backlog"
        )
        self.send(batch)
        return batch

    def backfill(
        self, as_of: datetime, lookback_days: int | None, notify: bool = False
    ) -> DataFrame:
        """Record failures missed by same-day polling, deduplicated by run and team and numbered per day.

        Notifications for these failures are sent only if ``notify`` is set.
        """
        alerts = deduplicate_alerts(self._due(as_of, lookback_days)).withColumn(
            "local_date", local_date("completed_time", self.rules.zone)
        )
        batch = Batch.of(snapshot(alerts), ALERT_IDENTITY, "backfill")
        if notify:
            self.send(batch)
        return self.record(batch, numbered_within=["local_date"], check_widths=False)

    def replay_schedule(self, until: datetime | None = None) -> DataFrame:
        """Replay scheduled polls through ``until`` using row arrival times, and record their alerts.

        All polls are written in one commit. A later call resumes from the end of the ledger.
        """
        self.recover()
        alerts = get_scheduled_alerts(
            self.history(), self.sheet(), self.ledger.read(), self.rules
        )
        if until is not None:
            alerts = alerts.filter(F.col("load_time") <= instant(until))
        batch = Batch.of(snapshot(alerts), ALERT_IDENTITY, "schedule")
        return self.record(batch, numbered_within=["load_time"], check_widths=False)

    def _due(self, as_of: datetime, lookback_days: int | None) -> DataFrame:
        self.recover()
        rules = replace(self.rules, lookback_days=lookback_days)
        return get_due_alerts(
            self.history(), self.sheet(), self.ledger.read(), as_of, rules
        )

    def _set_aside(self, batch: Batch) -> None:
        if batch.size and not self.quarantine.has(batch.label):
            join_keys = [*ALERT_KEY, *ALERT_DETAILS]
            existing_keys = self.quarantine.read().select(*join_keys).distinct()
            new_alerts = lookup_join(
                batch.rows, existing_keys, join_keys, "left_anti"
            ).withColumn("id", F.lit(None))
            self.quarantine.append(
                repeat_rows(new_alerts, "copies", "copy", batch.size), batch.label
            )
