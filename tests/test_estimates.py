"""Check sketch estimates against exact results to verify their documented error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from runwatch.config import BUSINESS_TIMEZONE
from runwatch.jobs.summaries import FailingTaskSketches, ReportedIdFilter
from runwatch.plans import ledgers, reliability
from tests.builders import DEFAULT_NOW
from tests.comparison import query_duckdb, records, values


@pytest.fixture(params=["medium_folder", "messy_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = """
        SELECT root_task_id, list_sort(list(epoch_us(completed_time) - epoch_us(query_start_time))) AS micros
        FROM runs WHERE is_success AND root_task_id IS NOT NULL AND completed_time >= query_start_time
        GROUP BY ALL"""
    durations_by_root = {
        row["root_task_id"]: row["micros"] for row in query_duckdb(folder, sql)
    }
    estimates = records(reliability.approx_run_duration_quantiles(spark, folder))
    assert {row["root_task_id"]: row["run_count"] for row in estimates} == {
        root_id: len(durations) for root_id, durations in durations_by_root.items()
    }
    for row in estimates:
        durations, count = durations_by_root[row["root_task_id"]], row["run_count"]
        for percentile in (50, 95, 99):
            lower_bound = durations[
                max(math.floor((percentile - 0.5) * count / 100), 1) - 1
            ]
            upper_bound = durations[
                min(math.ceil((percentile + 0.5) * count / 100), count) - 1
            ]
            assert (
                lower_bound / 1e6 <= row[f"p{percentile}_seconds"] <= upper_bound / 1e6
            )


def test_approx_failing_task_counts_are_within_tolerance(spark, folder):
    sql = """
        WITH failed AS (SELECT * FROM runs WHERE is_failure AND local_date IS NOT NULL)
        SELECT
            d.database_name, d.local_date,
            count(*) FILTER (f.local_date = d.local_date) AS failed_rows,
            count(DISTINCT (schema_name, name)) FILTER (f.local_date = d.local_date) AS tasks_day,
            count(DISTINCT (schema_name, name)) AS tasks_7d
        FROM (SELECT DISTINCT database_name, local_date FROM failed) d
        JOIN failed f ON f.database_name = d.database_name AND d.local_date - f.local_date BETWEEN 0 AND 6
        GROUP BY ALL"""
    exact_counts = sorted(tuple(row.values()) for row in query_duckdb(folder, sql))
    result_df = reliability.approx_failing_task_counts(spark, folder)
    estimates = values(result_df, *result_df.columns)
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    for estimate, expected in zip(estimates, exact_counts):
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


def test_high_cardinality_sketches_stay_compact_and_merge_across_batches(
    spark, tmp_path
):
    sketches = FailingTaskSketches(spark, str(tmp_path))
    constants = {
        "database_name": "D",
        "schema_name": "S",
        "state": "FAILED",
        "completed_time": DEFAULT_NOW,
    }
    for start_id in (0, 100_000):
        batch_df = spark.range(start_id, start_id + 200_000).select(
            F.col("id").cast("string").alias("name")
        )
        batch_df = batch_df.withColumns(
            {name: F.lit(value) for name, value in constants.items()}
        )
        sketches.add(batch_df, f"from-{start_id}", BUSINESS_TIMEZONE)
    (estimate,) = records(sketches.estimates())
    assert estimate["failed_rows"] == 400_000
    assert estimate["tasks_7d"] == pytest.approx(300_000, rel=0.03)
    assert max(map(len, values(sketches.table.read(), "tasks"))) < 20_000


def test_membership_filter_has_no_false_negatives(spark, folder):
    sql = """
        SELECT DISTINCT query_id, (query_id IN (SELECT query_id FROM failure_ledger)) IS TRUE AS reported
        FROM runs WHERE is_failure AND query_id IS NOT NULL"""
    is_reported = {
        row["query_id"]: row["reported"] for row in query_duckdb(folder, sql)
    }
    filter_results = values(
        ledgers.ledger_membership_filter(spark, folder), "query_id", "maybe_reported"
    )
    assert [query_id for query_id, _ in filter_results] == sorted(is_reported)
    assert all(
        maybe_reported
        for query_id, maybe_reported in filter_results
        if is_reported[query_id]
    )
    assert (
        sum(
            maybe_reported
            for query_id, maybe_reported in filter_results
            if not is_reported[query_id]
        )
        <= 3
    )


def test_high_cardinality_filter_is_compact_with_low_false_positive_rate(
    spark, tmp_path
):
    runs_df = spark.range(400_000).select(
        "id",
        F.md5(F.col("id").cast("string")).alias("query_id"),
        F.lit("FAILED").alias("state"),
    )
    id_filter = ReportedIdFilter(spark, str(tmp_path))
    id_filter.rebuild(runs_df.filter("id < 200000"), "first")
    assert (
        id_filter.screen(runs_df.filter("id < 200000")).filter("maybe_reported").count()
        == 200_000
    )
    assert (
        id_filter.screen(runs_df.filter("id >= 200000"))
        .filter("maybe_reported")
        .count()
        < 600
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 3 * 200_000
    )
