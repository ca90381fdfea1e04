"""Detection of runs that started and then hung. They never fail, so failure polling misses them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch import schemas
from runwatch.functions.states import has_state
from runwatch.functions.times import micros, micros_between
from runwatch.operators.runs import filter_not_null
from runwatch.schemas import RUN_KEY
from runwatch.storage.tables import KeyedTable
from runwatch.streaming.runner import StreamOptions, write_to_table

FINDINGS = schemas.build_schema(
    schemas.TASK_COLUMNS,
    scheduled_time=schemas.TIMESTAMP,
    started_time=schemas.TIMESTAMP,
    completed_time=schemas.TIMESTAMP,
    finding=schemas.STRING,
)


class StuckRunMonitor:
    """Flags runs seen executing as 'unfinished', or as 'overran' if they took longer than ``max_duration``.

    A completion event updates or clears a finding however late it arrives, and it may also arrive
    before the run's EXECUTING row. The state therefore retains the start and completion time of every
    run, and each batch updates only the runs it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_duration: timedelta = timedelta(hours=1),
    ):
        self.findings = KeyedTable(spark, f"{path}/findings", FINDINGS, RUN_KEY)
        self.limit = max_duration

    def start(self, runs: DataFrame, options: StreamOptions) -> list[StreamingQuery]:
        start_time = F.when(has_state("EXECUTING"), F.col("query_start_time"))
        finding = F.when(F.isnull("completed_time"), "unfinished").when(
            micros_between("started_time", "completed_time") > micros(self.limit),
            "overran",
        )
        updates = (
            runs.filter(start_time.isNotNull() | F.isnotnull("completed_time"))
            .groupBy(*RUN_KEY)
            .agg(
                F.min(start_time).alias("started_time"),
                F.min("completed_time").alias("completed_time"),
            )
            .filter(F.isnotnull("started_time"))
            .withColumn("finding", finding)
        )
        return [write_to_table(updates, self.findings, options, "update")]

    def read(self) -> DataFrame:
        return filter_not_null(self.findings.read(), "finding")
