"""Running aggregates and row numbering over groups that may be too large for one Spark task.

A window sorts each group in a single task, and the run log is skewed: one task, graph or day can hold
a third of it. Rows are therefore range-partitioned by the sort order. Windows run within each
partition, and a second window over per-partition aggregates carries the result across partitions.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions import ColumnOrName
from runwatch.operators.joins import lookup_join
from runwatch.storage.scratch import snapshot

# Number of rows that a single task can process comfortably.
ROWS_PER_TASK = 100_000

_BUCKETS_PER_LOG_UNIT = 100


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be re-aggregated and merged."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Return a running minimum over the preceding rows, which is null if none has a value."""
    return RunningAggregate(value, F.min, F.least)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum over the preceding rows, which is null if none has a value."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[ColumnOrName],
    row_count: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the rows that strictly precede each row in its group.

    Each keyword ``name`` adds two columns: ``name``, the running aggregate, and ``name_total``, the
    aggregate over the whole group. Rows that tie on ``order_by`` share a partition and have no defined
    order, so callers should first collapse them into one row with a count. Pass ``row_count``, if
    known, to skip range partitioning for small inputs.
    """
    if row_count is not None and row_count <= ROWS_PER_TASK:
        return rows.withColumns(_build_window_columns(aggregates, within, order_by))

    # Range boundaries are sampled, so the partitions must be materialized before they are read twice.
    partitioned = snapshot(
        rows.repartitionByRange(*within, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions <= 1:
        return partitioned.drop("_slice").withColumns(
            _build_window_columns(aggregates, within, order_by)
        )

    # Keep one task per range partition. The leading hash lets the sort compare numbers first.
    partition_cols = ["_slice", *within]
    windowed = partitioned.repartitionById(num_partitions, F.col("_slice")).withColumns(
        _build_window_columns(
            aggregates, [F.xxhash64(*partition_cols), *partition_cols], order_by
        )
    )
    combined = {}
    for name, agg in aggregates.items():
        combined[name] = agg.combine(F.col(f"_{name}"), F.col(name))
        combined[f"{name}_total"] = F.coalesce(f"_{name}_total", f"{name}_total")
    # Only a partition's first and last groups can cross its bounds, so at most two rows each are broadcast.
    carryover = F.broadcast(_aggregate_across_slices(partitioned, within, aggregates))
    return (
        lookup_join(windowed, carryover, partition_cols, "left")
        .withColumns(combined)
        .select(*rows.columns, *combined)
    )


def _aggregate_across_slices(
    partitioned: DataFrame,
    within: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For groups spanning partitions, compute ``_name`` over preceding partitions and ``_name_total`` over all."""
    partial_aggs = [
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    ]
    merge_aggs = {
        f"_{name}": replace(agg, value=name) for name, agg in aggregates.items()
    }
    spans_partitions = F.count("*").over(Window.partitionBy(*within)) > 1
    return (
        partitioned.groupBy("_slice", *within)
        .agg(*partial_aggs)
        .withColumns(
            {
                **_build_window_columns(merge_aggs, within, ["_slice"]),
                "_spans": spans_partitions,
            }
        )
        .filter("_spans")
        .drop("_spans", *aggregates)
    )


def _build_window_columns(
    aggregates: Mapping[str, RunningAggregate],
    within: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
) -> dict[str, Column]:
    """Build the :func:`with_running_aggregates` columns as plain windows, for groups known to be small."""
    window = Window.partitionBy(*within).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, agg in aggregates.items():
        agg_expr = agg.aggregate(agg.value)
        columns[name] = agg.combine(agg_expr.over(preceding_window), F.lit(None))
        columns[f"{name}_total"] = agg_expr.over(full_window)
    return columns


def number_rows(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1. If ``within`` is empty, all rows form one group."""
    numbered = with_running_aggregates(
        rows, within, order_by, row_count, **{output_col: sum_before(F.lit(1))}
    )
    return numbered.withColumn(output_col, F.col(output_col) + 1).drop(
        f"{output_col}_total"
    )


def nearest_rank_percentiles(
    rows: DataFrame,
    within: Sequence[str],
    value: str,
    weight: ColumnOrName,
    max_group_size: int | None = None,
    **percentiles: int,
) -> DataFrame:
    """Compute exact percentiles of the numeric column ``value`` per group, weighted by ``weight``.

    The p-th percentile is the smallest value whose cumulative weight reaches p percent of the group's
    ``row_count``. Pass ``max_group_size``, if known, so that small groups can be sorted in full,
    which needs no shuffle if the data is already partitioned by group.
    """
    percentile_aggs = {
        name: F.min(F.when(_reaches_percentile(F.col("_through"), p), F.col(value)))
        for name, p in percentiles.items()
    }
    if max_group_size is None or max_group_size > ROWS_PER_TASK:
        ranked = _rank_percentile_candidates(
            rows, within, value, weight, percentiles.values()
        )
        return ranked.groupBy(*within, "row_count").agg(
            *[agg.alias(name) for name, agg in percentile_aggs.items()]
        )

    window = Window.partitionBy(*within).orderBy(value)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "_position": F.row_number().over(window),
        "_through": F.sum(weight).over(window),
        "row_count": F.sum(weight).over(full_window),
    }
    return (
        rows.withColumns(rank_cols)
        .withColumns(
            {name: agg.over(full_window) for name, agg in percentile_aggs.items()}
        )
        .filter("_position = 1")
        .select(*within, "row_count", *percentiles)
    )


def _reaches_percentile(row_count: Column, percentile: int) -> Column:
    return 100 * row_count >= percentile * F.col("row_count")


def _rank_percentile_candidates(
    rows: DataFrame,
    within: Sequence[str],
    value: str,
    weight: ColumnOrName,
    percentiles: Iterable[int],
) -> DataFrame:
    """Return values near the percentiles, with cumulative weight ``_through`` and the group's ``row_count``.

    Values are binned into fixed log-scale buckets, each about 1% wide. A histogram identifies the
    buckets that contain a percentile, and only the values in those buckets are sorted.
    """
    numeric_value = F.col(value).cast("double")
    bucket = F.signum(numeric_value) * F.floor(
        _BUCKETS_PER_LOG_UNIT * F.log1p(F.abs(numeric_value))
    )
    counts = (
        rows.groupBy(*within, value)
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_band", bucket)
    )

    window = Window.partitionBy(*within).orderBy("_band")
    weight_below = F.col("_below")
    bucket_weight = F.col("_in_band")
    contains_percentile = [
        _reaches_percentile(weight_below + bucket_weight, p)
        & ((weight_below == 0) | ~_reaches_percentile(weight_below, p))
        for p in percentiles
    ]
    candidate_buckets = (
        counts.groupBy(*within, "_band")
        .agg(F.sum("_weight").alias("_in_band"))
        .withColumn("_below", F.sum(bucket_weight).over(window) - bucket_weight)
        .withColumn("row_count", F.sum(bucket_weight).over(Window.partitionBy(*within)))
        .filter(functools.reduce(operator.or_, contains_percentile))
    )
    cumulative_weight = weight_below + F.sum("_weight").over(
        Window.partitionBy(*within, "_band").orderBy(value)
    )
    return lookup_join(counts, candidate_buckets, [*within, "_band"]).withColumn(
        "_through", cumulative_weight
    )


def repeat_rows(
    rows: DataFrame, count_col: str, output_col: str, total_count: int | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` (at least 1) times, numbering its copies from 1 in ``output_col``.

    Unless ``total_count`` is known to be small, rows are first exploded into task-sized chunks and
    repartitioned, so that a large count is distributed across tasks.
    """
    one = F.lit(1).cast("long")
    if total_count is not None and total_count <= ROWS_PER_TASK:
        return rows.withColumn(output_col, F.explode(F.sequence(one, count_col))).drop(
            count_col
        )
    chunks = rows.withColumn(
        "_first", F.explode(F.sequence(one, count_col, F.lit(ROWS_PER_TASK)))
    )
    # Without an explicit partition count, Spark would coalesce these few rows back into one partition.
    repartitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    chunk_end = F.least(F.col("_first") + (ROWS_PER_TASK - 1), count_col)
    return repartitioned.withColumn(
        output_col, F.explode(F.sequence("_first", chunk_end))
    ).drop("_first", count_col)
