"""SparkSession setup and default configuration for runwatch jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# None of these settings affect results, so the library also works with an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no usable statistics for the default INT96, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single task can account for a third of the log, so skew join optimization is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Store streaming state in RocksDB so that it is not limited by executor heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The success outbox has a small partition per graph, and by default each is listed by a separate task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Streaming jobs checkpoint snapshots in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Streaming and iterative jobs rerun the same plans, which can overflow the default 100-class codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression adds significant overhead to small polls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "runwatch", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings to the actions inside a ``with`` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
