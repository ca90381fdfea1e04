"""Streaming deduplication of failed runs that are repeated when the run log is reloaded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch import schemas
from runwatch.functions.states import is_failure
from runwatch.functions.times import micros, micros_between
from runwatch.storage.tables import StoredTable
from runwatch.streaming.runner import StreamOptions, write_to_table

FAILED_RUNS = schemas.build_schema(
    query_id=schemas.STRING,
    database_name=schemas.STRING,
    schema_name=schemas.STRING,
    name=schemas.STRING,
    state=schemas.STRING,
    completed_time=schemas.TIMESTAMP,
)
LATE_ROWS = schemas.build_schema(FAILED_RUNS, loaded_time=schemas.TIMESTAMP)


class FailureDeduplicator:
    """Writes each failed run to ``passed`` once, retaining state only for ``allowed_lateness``.

    A row is on time if it is loaded less than ``allowed_lateness`` after it completed; all other rows go
    to ``late``. The check is per row, so it does not depend on micro-batch boundaries. Because rows
    arrive in load order, an on-time row is never behind the watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_lateness: timedelta = timedelta(hours=48),
    ):
        self.passed = StoredTable(spark, f"{path}/passed", FAILED_RUNS)
        self.late = StoredTable(spark, f"{path}/late", LATE_ROWS)
        self.patience = allowed_lateness

    def start(self, runs: DataFrame, options: StreamOptions) -> list[StreamingQuery]:
        delay = micros_between("completed_time", "loaded_time")
        is_on_time = F.coalesce(
            (delay >= 0) & (delay < micros(self.patience)), F.lit(False)
        )
        failures = runs.filter(is_failure()).select(*LATE_ROWS.names)
        # The watermark starts at the epoch and would drop runs with a timestamp at or before it.
        event_time = F.greatest("completed_time", F.timestamp_seconds(F.lit(1)))
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. current_timestamp()
        # is constant within a micro-batch, so a run is new if its first and last seen times are equal.
        new_failures = (
            failures.filter(is_on_time)
            .withColumns({"seen": F.current_timestamp(), "event_time": event_time})
            .withWatermark("event_time", f"{micros(self.patience)} microseconds")
            .groupBy("event_time", *FAILED_RUNS.names)
            .agg((F.min("seen") == F.max("seen")).alias("is_new"))
            .filter("is_new")
        )
        return [
            write_to_table(new_failures, self.passed, options.part("passed"), "update"),
            write_to_table(
                failures.filter(~is_on_time), self.late, options.part("late")
            ),
        ]

    def read(self) -> DataFrame:
        return self.passed.read()
