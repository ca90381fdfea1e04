"""Test that partitioned running aggregates match window semantics without limiting each group to one task."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from runwatch.operators import ordered
from tests.builders import frame
from tests.comparison import values

INPUT_SCHEMA = "grp string, position long, value long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(3)
    groups = ["hot"] * 10 + ["a", "z", "", None]
    return [
        (rng.choice(groups), i, rng.choice([None, *range(-5, 20)])) for i in range(300)
    ]


@pytest.mark.parametrize("row_count", [None, 300])
def test_running_aggregates_match_brute_force(spark, rows, row_count):
    result = ordered.with_running_aggregates(
        frame(spark, INPUT_SCHEMA, rows),
        ["grp"],
        [F.desc("position")],
        row_count,
        sum=ordered.sum_before("value"),
        min=ordered.min_before("value"),
        max=ordered.max_before("value"),
    )
    expected = []
    for group, position, _ in rows:
        group_rows = [(p, v) for g, p, v in rows if g == group and v is not None]
        preceding_values = [v for p, v in group_rows if p > position]
        min_max = min(preceding_values, default=None), max(
            preceding_values, default=None
        )
        expected.append(
            (position, sum(preceding_values), *min_max, sum(v for _, v in group_rows))
        )
    assert values(result, "position", "sum", "min", "max", "sum_total") == expected


def test_number_rows_distributes_single_group_across_partitions(spark):
    numbered_df = ordered.number_rows(spark.range(4000), [], [F.desc("id")], "number")
    assert numbered_df.filter("number != 4000 - id").count() == 0
    partition_sizes = values(
        numbered_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1500


@pytest.mark.parametrize("largest_group", [None, 300])
def test_percentiles_use_nearest_rank(spark, rows, largest_group):
    counts = (
        frame(spark, INPUT_SCHEMA, rows)
        .filter("value IS NOT NULL")
        .groupBy("grp", "value")
        .count()
    )
    result = ordered.nearest_rank_percentiles(
        counts, ["grp"], "value", "count", largest_group, p50=50, p95=95
    )
    for group, count, p50, p95 in values(result, "grp", "row_count", "p50", "p95"):
        sorted_values = sorted(v for g, _, v in rows if g == group and v is not None)
        assert count == len(sorted_values)
        assert [p50, p95] == [
            sorted_values[math.ceil(p * count / 100) - 1] for p in (50, 95)
        ]


def test_repeat_rows_distributes_large_fan_out_across_partitions(spark):
    num_copies = 10 * ordered.ROWS_PER_TASK + 1
    input_df = frame(
        spark, "key string, copies long", [("once", 1), ("often", num_copies)]
    )
    repeated_df = ordered.repeat_rows(input_df, "copies", "copy").withColumn(
        "task", F.spark_partition_id()
    )
    summary = repeated_df.groupBy("key").agg(
        F.count("*").alias("rows"),
        F.sum("copy").alias("sum"),
        (F.min("task") < F.max("task")).alias("is_spread"),
    )
    assert values(summary, "key", "rows", "sum", "is_spread") == [
        ("often", num_copies, num_copies * (num_copies + 1) // 2, True),
        ("once", 1, 1, False),
    ]
