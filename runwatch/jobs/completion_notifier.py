"""Job that sends notices for task graphs that complete on the first workdays of a month."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import CompletionLocations, CompletionRules
from runwatch.functions.times import instant
from runwatch.jobs.batches import Batch, BatchJournal
from runwatch.operators.completion import (
    GRAPH_DAY_KEY,
    assign_ledger_ids,
    completion_status,
    get_due_notices,
    get_scheduled_notices,
)
from runwatch.operators.messages import build_success_messages
from runwatch.sources.tables import read_history, read_table
from runwatch.storage.ledgers import success_ledger
from runwatch.storage.outbox import success_outbox
from runwatch.storage.scratch import snapshot

SOURCE = "notices"


class CompletionNotifier:
    """Selects completed graphs, writes a message for each and records the graph and date in the ledger.

    A check journals its batch, sends it and then records it. After an interruption, the next run recovers
    the journaled batch first, even on a later day, and resends it only if the export was incomplete.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: CompletionLocations,
        rules: CompletionRules = CompletionRules(),
        file_per_message: bool = False,
    ):
        self.spark = spark
        self.locations = locations
        self.rules = rules
        self.ledger = success_ledger(spark, locations.ledger)
        self.journal = BatchJournal(self.ledger)
        self.outbox = success_outbox(spark, locations.outbox, file_per_message)

    def calendar(self) -> DataFrame:
        return read_table(self.spark, self.locations.calendar, schemas.WORKDAY_CALENDAR)

    def graphs(self) -> DataFrame:
        return read_table(self.spark, self.locations.graphs, schemas.WATCHED_GRAPHS)

    def check(self, check_time: datetime) -> DataFrame:
        """Recover any interrupted batch, send and record due notices, and return the ledger rows for both."""
        with self.ledger.listed_once():
            recovered_batch = self.recover()
            batch = self.prepare(check_time)
            self.send(batch)
            self.record(batch)
            labels = {
                processed_batch.label
                for processed_batch in (recovered_batch, batch)
                if processed_batch
            }
            return self.ledger.read(lambda label: label in labels)

    def recover(self) -> Batch | None:
        """Send and record the batch from an interrupted check, if there is one."""
        if batch := self.journal.unrecorded():
            self.send(batch)
            self.record(batch)
        return batch

    def status(self, check_time: datetime) -> DataFrame:
        """Report what a check at ``check_time`` would do for each watched graph, and why."""
        return completion_status(*self._inputs(), [check_time], self.rules)

    def prepare(self, check_time: datetime) -> Batch:
        """Select the notices due at ``check_time`` and write them to the journal."""
        return self.journal.store(self._due(check_time, lookback_days=0))

    @staticmethod
    def batch_of(notices_df: DataFrame) -> Batch:
        return Batch.of(snapshot(notices_df), GRAPH_DAY_KEY, SOURCE)

    def messages(self, batch: Batch) -> DataFrame:
        return build_success_messages(batch.rows, self.graphs(), self.rules)

    def send(self, batch: Batch) -> None:
        if batch.size:
            self.outbox.send(self.messages(batch), batch.label)

    def record(self, batch: Batch) -> DataFrame:
        """Append a batch to the ledger, continuing its id sequence, and return the stored rows."""
        if batch.size:
            entries_df = assign_ledger_ids(
                batch.rows, self._rows_with_last_id(), batch.size
            )
            self.ledger.append(entries_df, batch.label)
        return self.ledger.read(lambda label: label == batch.label)

    def export_backlog(self, as_of: datetime) -> Batch:
        """Send all outstanding month-start notices through ``as_of`` without recording them."""
        batch = self._due(as_of, lookback_days=None)
        self.send(batch)
        return batch

    def backfill(
        self, as_of: datetime, lookback_days: int | None, notify: bool = False
    ) -> DataFrame:
        """Record missed month-start notices. They are sent only if ``notify`` is set."""
        batch = self._due(as_of, lookback_days)
        if notify:
            self.send(batch)
        return self.record(batch)

    def replay_schedule(
        self, every: timedelta, until: datetime | None = None
    ) -> DataFrame:
        """Replay periodic checks through ``until`` using row arrival times, and record the resulting notices.

        The checks are committed together, and a later call resumes from the end of the ledger.
        """
        self.recover()
        notices_df = get_scheduled_notices(*self._inputs(), every, self.rules)
        if until is not None:
            notices_df = notices_df.filter(F.col("load_time") <= instant(until))
        return self.record(self.batch_of(notices_df))

    def _due(self, as_of: datetime, lookback_days: int | None) -> Batch:
        self.recover()
        return self.batch_of(
            get_due_notices(*self._inputs(), as_of, self.rules, lookback_days)
        )

    def _rows_with_last_id(self) -> DataFrame:
        """Return ledger rows that include the highest id.

        This job assigns ids above all existing ones, so if it wrote the latest commit, only that commit is read.
        """
        latest_commit = next(self.ledger.newest_first(), None)
        if latest_commit and latest_commit.label.startswith(f"{SOURCE}-"):
            return self.ledger.read(lambda label: label == latest_commit.label)
        return self.ledger.read()

    def _inputs(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        history_df = read_history(self.spark, self.locations.history)
        return history_df, self.calendar(), self.graphs(), self.ledger.read()
