"""Streaming health status per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch import schemas
from runwatch.functions.states import is_failure, is_finished, is_success
from runwatch.operators.joins import lookup_join, prefilter_by_keys
from runwatch.operators.runs import filter_not_null
from runwatch.schemas import TASK
from runwatch.storage.scratch import snapshot_with_metrics, snapshot
from runwatch.storage.tables import KeyedTable, StoredTable
from runwatch.streaming.runner import StreamOptions, for_each_batch

TASK_HEALTH = schemas.build_schema(
    schemas.TASK_COLUMNS,
    last_success_time=schemas.TIMESTAMP,
    last_failure_time=schemas.TIMESTAMP,
    open_failures=schemas.LONG,
    health=schemas.STRING,
)
OPEN_FAILURES = schemas.build_schema(
    schemas.TASK_COLUMNS, completed_time=schemas.TIMESTAMP
)


class TaskHealthMonitor:
    """Tracks each task's last success, last failure and number of failures since that success.

    A late success can resolve any number of open failures, so their timestamps must be retained. The
    number of failures per task is unbounded, so they are stored as table rows rather than a list in the
    task's state. Batches only append to that table, and resolved failures are removed during compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.health = KeyedTable(spark, f"{path}/health", TASK_HEALTH, TASK)
        self.failures = StoredTable(spark, f"{path}/open_failures", OPEN_FAILURES)

    def start(self, runs: DataFrame, options: StreamOptions) -> list[StreamingQuery]:
        finished_runs = filter_not_null(runs.filter(is_finished()), "completed_time")
        return [
            for_each_batch(
                finished_runs.select(*TASK, "state", "completed_time"),
                self.apply,
                options,
            )
        ]

    def apply(self, finished_runs: DataFrame, label: str) -> None:
        """Update the health of the tasks in ``finished_runs``. Rows of other tasks are not shuffled or written."""
        conditions = {
            "last_success_time": is_success(),
            "last_failure_time": is_failure(),
        }
        agg_exprs = [
            F.max(F.when(cond, F.col("completed_time"))).alias(name)
            for name, cond in conditions.items()
        ]
        batch_tasks, metrics = snapshot_with_metrics(
            finished_runs.groupBy(*TASK).agg(*agg_exprs), size=F.count("*")
        )

        def prefilter_by_batch_tasks(df: DataFrame) -> DataFrame:
            return prefilter_by_keys(df, batch_tasks, TASK, metrics.size)

        changed_tasks = snapshot(
            batch_tasks.withColumn("changed", F.lit(True))
            .unionByName(
                self.health.read_keys(prefilter_by_batch_tasks),
                allowMissingColumns=True,
            )
            .groupBy(*TASK)
            .agg(*[F.max(name).alias(name) for name in (*conditions, "changed")])
            .filter("changed")
        )
        with self.failures.listed_once():
            self.failures.append(
                _filter_open_failures(
                    finished_runs.filter(is_failure()), changed_tasks
                ),
                label,
            )
            open_failures = _filter_open_failures(
                prefilter_by_batch_tasks(self.failures.read()), changed_tasks
            )
            failure_counts = open_failures.groupBy(*TASK).agg(
                F.count("*").alias("open_failures")
            )
            health = F.when(F.col("open_failures") > 0, "FAILING").otherwise("HEALTHY")
            updates = changed_tasks.join(failure_counts, TASK, "left").fillna(
                {"open_failures": 0}
            )
            self.health.upsert(updates.withColumn("health", health), label)
            if self.failures.live_writes() > self.health.fold_after:
                self.failures.replace(
                    _filter_open_failures(self.failures.read(), self.health.read()),
                    f"{label}.folded",
                )

    def read(self) -> DataFrame:
        return self.health.read()


def _filter_open_failures(failures: DataFrame, health: DataFrame) -> DataFrame:
    """Return the distinct failures since the last success of each task in ``health``."""
    last_success = F.col("last_success_time")
    is_open = last_success.isNull() | (F.col("completed_time") > last_success)
    return (
        lookup_join(failures, health, TASK)
        .filter(is_open)
        .select(*OPEN_FAILURES.names)
        .distinct()
    )
