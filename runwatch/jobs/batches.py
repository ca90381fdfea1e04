"""Notification batches and the write-ahead journal used to recover them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.storage.commits import REPLACE, CommitFolder
from runwatch.storage.ledgers import Ledger


@dataclass(frozen=True)
class Batch:
    """A snapshot of notifications, so that counting, sending and recording all see the same rows.

    A row with a ``copies`` column represents that many notifications, all of which count towards ``size``.
    """

    rows: DataFrame
    label: str
    size: int

    @classmethod
    def of(
        cls, snapshot_df: DataFrame, key_columns: Sequence[str], source: str
    ) -> Batch:
        """Create a batch from a snapshot, labelled with ``source`` and a hash of ``key_columns``.

        A restarted job that selects the same rows gets the same label, and so skips the writes
        that it has already committed.
        """
        copies = F.col("copies") if "copies" in snapshot_df.columns else F.lit(1)
        digest, size = snapshot_df.agg(
            F.bit_xor(F.xxhash64(*key_columns)), F.sum(copies)
        ).first()
        if not size:
            return cls(snapshot_df, f"{source}-empty", 0)
        return cls(snapshot_df, f"{source}-{size}-{digest % 2**64:016x}", size)


class BatchJournal(CommitFolder):
    """Write-ahead journal that persists each batch alongside its ledger before anything is sent.

    A restarted job may not select the same batch again, because the local date may have changed.
    """

    def __init__(self, ledger: Ledger):
        super().__init__(ledger.spark, f"{ledger.path}/_journal")
        self.ledger = ledger

    def store(self, batch: Batch) -> Batch:
        if batch.size:
            self._commit(batch.rows.write.format("parquet"), REPLACE, batch.label)
        return batch

    def unrecorded(self) -> Batch | None:
        """Return the latest batch if it is not in the ledger. A job completes it before selecting another."""
        latest_commit = next(self.newest_first(), None)
        if latest_commit is None or self.ledger.has(latest_commit.label):
            return None
        _, size, _ = latest_commit.label.rsplit("-", 2)
        return Batch(
            self.spark.read.parquet(latest_commit.path), latest_commit.label, int(size)
        )
