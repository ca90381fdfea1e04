"""Helpers for choosing a transform by group size and a partition count by table size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.operators.joins import lookup_join
from runwatch.storage.scratch import snapshot_to_parquet

Transform = Callable[[DataFrame], DataFrame]

# Roughly 200,000 rows of the stored run log.
BYTES_PER_TASK = 8 << 20

_MAX_TASKS = 100_000


def estimate_shuffle_partitions(table: DataFrame) -> int:
    """Estimate the shuffle partitions needed to bound the data per task for a stored ``table``.

    Spark reports a huge size for DataFrames not backed by files, so those use the session's setting.
    """
    spark = table.sparkSession
    num_partitions = math.ceil(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        / BYTES_PER_TASK
    )
    if num_partitions > _MAX_TASKS:
        num_partitions = (
            _MAX_TASKS
            if table._jdf.inputFiles()
            else int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def apply_by_group_size(
    rows: DataFrame,
    group_cols: Sequence[str],
    threshold: int,
    small: Transform,
    large: Transform,
) -> DataFrame:
    """Apply ``small`` to groups of at most ``threshold`` rows and ``large`` to the rest.

    Sequential logic is cheapest as a single pass over an array of a group's rows, but collecting a
    group is only safe once its size has been checked. Both transforms must give the same result.
    """
    group_sizes = rows.groupBy(*group_cols).count()
    oversized = snapshot_to_parquet(group_sizes.filter(F.col("count") > threshold))
    if oversized.isEmpty():
        return small(rows)
    return small(lookup_join(rows, oversized, group_cols, "left_anti")).unionByName(
        large(lookup_join(rows, oversized, group_cols, "left_semi"))
    )
