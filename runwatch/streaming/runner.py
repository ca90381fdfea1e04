"""Helpers for starting streaming queries and processing micro-batches with ``foreachBatch``."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from runwatch.storage.tables import KeyedTable, StoredTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    ``state_partitions`` overrides the session's shuffle partitions and is fixed at the first start.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def part(self, name: str) -> StreamOptions:
        """Return options with a separate checkpoint subdirectory for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that land under ``path``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, label)`` for every micro-batch. A replayed batch has the same label.

    The label includes the query ID because batch IDs restart with a new checkpoint.
    """
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    if options.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=options.interval)
    # A query copies the session configuration when it starts.
    with _override_shuffle_partitions(spark, options.state_partitions):
        return writer.start(checkpointLocation=options.checkpoint)


def write_to_table(
    stream: DataFrame,
    table: StoredTable,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch to ``table``, upserting if it is a keyed table and appending otherwise."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # The state store advances only when the batch is computed, so it cannot be skipped.
            batch_df.write.format("noop").mode("append").save()
        elif isinstance(table, KeyedTable):
            table.upsert(batch_df, label)
        else:
            table.append(batch_df, label)

    return for_each_batch(stream, write_batch, options, output_mode)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    with _SETTINGS_LOCK:
        original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count or original_value)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)
