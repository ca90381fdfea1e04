"""Daily alert digests, one per recipient and day, as an alternative to individual alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.functions.times import local_date
from runwatch.operators.joins import lookup_join
from runwatch.operators.runs import filter_not_null
from runwatch.storage.outbox import Outbox
from runwatch.storage.scratch import snapshot
from runwatch.storage.tables import StoredTable

DIGEST = schemas.build_schema(
    email=schemas.STRING,
    local_date=schemas.DATE,
    alert_count=schemas.LONG,
    task_count=schemas.LONG,
    top_tasks=schemas.STRING_ARRAY,
    last_completed_time=schemas.TIMESTAMP,
)


def build_daily_digests(
    ledger: DataFrame, routes: DataFrame, zone: str, top_n: int = 5
) -> DataFrame:
    """Aggregate alert counts, task counts and the ``top_n`` tasks by email and local load date."""
    digest_keys = ["email", "local_date"]
    recipients = routes.select(
        "team", F.explode(F.array_distinct(F.array_compact("emails"))).alias("email")
    )
    task_counts = (
        lookup_join(filter_not_null(ledger, "load_time", "team"), recipients, ["team"])
        .groupBy(
            "email", local_date("load_time", zone).alias("local_date"), "task_name"
        )
        .agg(
            F.count("*").alias("alerts"),
            F.max("completed_time").alias("completed_time"),
        )
    )
    totals = task_counts.groupBy(*digest_keys).agg(
        F.sum("alerts").alias("alert_count"),
        F.count("task_name").alias("task_count"),
        F.max("completed_time").alias("last_completed_time"),
    )
    # Spark also applies the row_number limit before the shuffle, which avoids skew on high-volume days.
    rank = F.row_number().over(
        Window.partitionBy(*digest_keys).orderBy(F.desc("alerts"), "task_name")
    )
    top_tasks = (
        filter_not_null(task_counts, "task_name")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= top_n)
        .groupBy(*digest_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "task_name"))).alias("leaders")
        )
    )
    return (
        totals.join(top_tasks, digest_keys, "left")
        .withColumn("top_tasks", F.coalesce("leaders.task_name", F.array()))
        .select(*DIGEST.names)
    )


def send_digests(
    ledger: DataFrame,
    routes: DataFrame,
    label: str,
    outbox: Outbox,
    quarantine: StoredTable,
    zone: str,
) -> DataFrame:
    """Export digests for the given ledger rows and quarantine alerts that have no recipients."""
    valid_routes = routes.filter(F.size(F.array_compact("emails")) > 0)
    quarantine.append(
        filter_not_null(ledger, "load_time").join(valid_routes, "team", "left_anti"),
        label,
    )
    digests = snapshot(build_daily_digests(ledger, routes, zone))
    outbox.send(digests, label)
    return digests
