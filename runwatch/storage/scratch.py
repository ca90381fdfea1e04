"""Materialize intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession

from runwatch.storage.files import resolve


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder instead.
    """
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="runwatch-")
    if active_dir is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, for jobs that run on copies of their state."""
    return f"{get_checkpoint_dir(spark)}/workspace-{uuid.uuid4().hex}"


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory.

    Caching is not enough: cached data is recomputed after executor loss, by which time the
    job may have appended to the same ledger that the rows were checked against.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def snapshot_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, for use in iterative algorithms.

    A checkpoint retains its plan's size estimate. Joins multiply these estimates, and after a dozen
    iterations they grow so large that query planning stalls. A Parquet table reports its actual size.
    """
    path = new_workspace_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def snapshot_with_metrics(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Return a snapshot of ``rows`` and a single row of aggregate metrics computed over it."""
    snapshot_df = snapshot(rows)
    return (
        snapshot_df,
        snapshot_df.agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        ).first(),
    )


class ScratchDir:
    """A temporary directory for one computation's intermediate tables, deleted when its ``with`` block exits.

    Only paths generated by this instance can be deleted. Results needed after the block must be snapshotted
    separately. It is created under the checkpoint directory, or as a hidden subdirectory of ``parent``.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._folder = (
            f"{parent}/_scratch-{uuid.uuid4().hex}"
            if parent
            else new_workspace_path(spark)
        )
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like :func:`snapshot_to_parquet`. The result is valid until the block exits."""
        path = self.new_path()
        rows.write.parquet(path)
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def release(self, table: DataFrame | None) -> None:
        """Delete a table returned by :meth:`keep` to free its storage early. Any other value is ignored."""
        for tracked_table, path in self._tables:
            if tracked_table is table:
                self._remove(path)

    def _remove(self, scratch_path: str) -> None:
        file_system, path = resolve(self._spark, scratch_path)
        file_system.delete(path, True)
