"""SLA monitoring for the notifier: checks that every failure is recorded before its deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch import schemas
from runwatch.config import FailureRules, Scope
from runwatch.functions.times import micros, micros_between, truncate_to_millisecond
from runwatch.operators.runs import failed_runs, filter_not_null
from runwatch.storage.tables import KeyedTable
from runwatch.streaming.memory import EventStore
from runwatch.streaming.runner import StreamOptions, for_each_batch

EVENTS = schemas.build_schema(
    query_id=schemas.STRING, time=schemas.TIMESTAMP, is_run=schemas.BOOLEAN
)
DEADLINES = schemas.build_schema(
    query_id=schemas.STRING,
    completed_time=schemas.TIMESTAMP,
    alert_time=schemas.TIMESTAMP,
    deadline_missed=schemas.BOOLEAN,
)


class AlertDeadlineMonitor:
    """Matches each failed run to the first ledger entry written within ``deadline`` after it completed.

    Either side may arrive first, with unbounded delay. A run is marked as having missed its deadline
    until a matching entry arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        deadline: timedelta = timedelta(hours=12),
        scope: Scope = FailureRules.scope,
    ):
        self.events = EventStore(spark, f"{path}/events", EVENTS, ["query_id"], "time")
        key = ["query_id", "completed_time"]
        self.deadlines = KeyedTable(spark, f"{path}/deadlines", DEADLINES, key)
        self.deadline = deadline
        self.scope = scope

    def start(
        self, runs: DataFrame, ledger_entries: DataFrame, options: StreamOptions
    ) -> list[StreamingQuery]:
        failures = failed_runs(runs, self.scope).select(
            "query_id",
            truncate_to_millisecond("completed_time").alias("time"),
            F.lit(True).alias("is_run"),
        )
        events = failures.union(
            ledger_entries.select("query_id", "load_time", F.lit(False))
        )
        return [
            for_each_batch(
                filter_not_null(events, "query_id", "time"), self.apply, options
            )
        ]

    def apply(self, events: DataFrame, label: str) -> None:
        """Recompute the deadline status of the runs whose query IDs appear in ``events``."""
        distinct_events = (
            self.events.add_and_recall(events, label, self.deadline)
            .groupBy(*EVENTS.names)
            .agg(F.bool_or("is_new").alias("is_new"))
        )
        # Bucket time by the deadline length and copy each ledger entry into the preceding bucket. In descending
        # time order, a run then follows every entry it can match, which avoids a pairwise range join.
        bucket = F.floor(F.unix_micros("time") / micros(self.deadline))
        buckets = F.when(F.col("is_run"), F.array(bucket)).otherwise(
            F.array(bucket, bucket - 1)
        )
        window = Window.partitionBy("query_id", "period").orderBy(
            F.desc("time"), "is_run"
        )
        entry_time = F.when(~F.col("is_run"), F.col("time"))
        timeline = distinct_events.withColumn("period", F.explode(buckets)).withColumns(
            {
                "next_entry": F.min(entry_time).over(window),
                "next_new_entry": F.min(F.when(F.col("is_new"), entry_time)).over(
                    window
                ),
            }
        )

        def is_within_deadline(entry_column: str) -> Column:
            return micros_between("time", entry_column) <= micros(self.deadline)

        alert_time = F.when(is_within_deadline("next_entry"), F.col("next_entry"))
        updates = timeline.filter(
            F.col("is_run") & (F.col("is_new") | is_within_deadline("next_new_entry"))
        )
        self.deadlines.upsert(
            updates.select(
                "query_id",
                F.col("time").alias("completed_time"),
                alert_time.alias("alert_time"),
                alert_time.isNull().alias("deadline_missed"),
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self.deadlines.read()
