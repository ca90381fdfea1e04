"""Compact persisted summaries that answer queries without rescanning the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.functions.states import is_failure
from runwatch.operators.bloom import BLOOM_FILTER, build_filter, probe_filter
from runwatch.operators.runs import with_completion_date, filter_not_null
from runwatch.storage.tables import StoredTable

FAILING_TASK_SKETCHES = schemas.build_schema(
    database_name=schemas.STRING,
    local_date=schemas.DATE,
    failed_rows=schemas.LONG,
    tasks=schemas.BINARY,
)


class FailingTaskSketches:
    """HyperLogLog sketches of the failing tasks per database and day.

    With 2^14 buckets a sketch takes about 8 KB at most and has a standard error of 0.8%. Sketches
    are mergeable, so late-arriving rows just append another sketch for their day.
    """

    LOG_BUCKETS = 14

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, FAILING_TASK_SKETCHES)

    def add(self, batch_df: DataFrame, label: str, zone: str) -> None:
        """Build and append sketches for a run log batch. Idempotent per ``label``."""
        task_sketch = F.hll_sketch_agg(
            F.xxhash64("schema_name", "name"), self.LOG_BUCKETS
        )
        sketches = (
            with_completion_date(batch_df.filter(is_failure()), zone)
            .groupBy("database_name", "local_date")
            .agg(F.count("*").alias("failed_rows"), task_sketch.alias("tasks"))
        )
        self.table.append(sketches, label)

    def estimates(self) -> DataFrame:
        """Estimate distinct failing tasks per database for each date and its trailing seven-day window."""
        is_same_day = F.col("age") == 0
        return (
            self.table.read()
            .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
            .groupBy(
                "database_name", F.date_add("local_date", "age").alias("local_date")
            )
            .agg(
                F.sum(F.when(is_same_day, F.col("failed_rows"))).alias("failed_rows"),
                F.hll_union_agg(F.when(is_same_day, F.col("tasks"))).alias("tasks_day"),
                F.hll_union_agg("tasks").alias("tasks_7d"),
            )
            .filter(F.isnotnull("failed_rows"))
            .withColumns(
                {
                    name: F.hll_sketch_estimate(name)
                    for name in ("tasks_day", "tasks_7d")
                }
            )
        )


class ReportedIdFilter:
    """A Bloom filter of the failure ledger's query ids, using two bytes per id."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, BLOOM_FILTER)

    def rebuild(self, ledger: DataFrame, label: str) -> None:
        self.table.replace(build_filter(ledger, "query_id"), label)

    def screen(self, history: DataFrame) -> DataFrame:
        """Probe the filter with failed runs' query ids. Only ``maybe_reported`` ids need a ledger lookup."""
        failed_ids = (
            filter_not_null(history.filter(is_failure()), "query_id")
            .select("query_id")
            .distinct()
        )
        return probe_filter(failed_ids, "query_id", self.table.read(), "maybe_reported")
