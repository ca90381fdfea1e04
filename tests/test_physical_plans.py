"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import CompletionRules
from runwatch.functions.times import DAY, SECOND
from runwatch.operators import groups
from runwatch.operators.completion import filter_to_workdays
from runwatch.operators.joins import lookup_join
from runwatch.operators.runs import filter_by_graphs
from runwatch.plans import discover_queries
from runwatch.sources.tables import DataFolder, read_table
from tests.builders import (
    DEFAULT_NOW,
    POLL_TIME,
    build_arrow_table,
    failure_job,
    frame,
    run,
    write_data_folder,
)
from tests.comparison import values
from tests.measures import work_of

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def log_scans(spark, small_folder, plan_of, monkeypatch):
    """Return a function that collects a named query's task history scans and checkpoint row counts."""
    plans, checkpoint_row_counts = [], []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(plan_of(df))
        checkpointed_df = original_checkpoint(df)
        checkpoint_row_counts.append(checkpointed_df.count())
        return checkpointed_df

    def collect_scans(query_name: str) -> tuple[list[str], list[int]]:
        plans.append(plan_of(discover_queries()[query_name](spark, small_folder)))
        return [
            line
            for plan in plans
            for line in plan.splitlines()
            if "task_history" in line
        ], checkpoint_row_counts

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return collect_scans


def test_poll_pushes_down_filters_and_prunes_columns(log_scans):
    (scan,), _ = log_scans("failure_status")
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", scan
    ).groups()
    for predicate in ("In(state", "In(database_name", "In(schema_name"):
        assert predicate in pushed_filters
    assert (
        "GreaterThanOrEqual(completed_time" in pushed_filters
        and "LessThanOrEqual(completed_time" in pushed_filters
    )
    assert "root_task_id" not in read_schema and "loaded_time" not in read_schema


@pytest.mark.parametrize(
    "name",
    [
        "month_start_timeliness",
        "gate_workday",
        "summarize_completion",
        "exclude_notified_days",
        "gate_completion",
    ],
)
def test_month_start_queries_push_down_date_filters(log_scans, name):
    (scan,), _ = log_scans(name)
    assert scan.partition("PushedFilters")[2].count("LessThan(completed_time") > 2


@pytest.mark.parametrize(
    "name",
    [
        "frequent_error_signatures",
        "completion_time_forecast",
        "month_start_missing_tasks",
    ],
)
def test_task_history_is_aggregated_once(spark, small_folder, log_scans, name):
    scans, checkpoint_row_counts = log_scans(name)
    assert (
        len(scans) == 1
        and sum(checkpoint_row_counts)
        < DataFolder(spark, small_folder).history.count() / 3
    )


@pytest.mark.parametrize(
    "name, scans", [("failure_incidents", 1), ("flaky_tasks", 1), ("slow_runs", 2)]
)
def test_timeline_queries_do_not_checkpoint_task_history(
    spark, small_folder, log_scans, name, scans
):
    assert log_scans(name)[1] == []
    with work_of(spark) as metrics:
        discover_queries()[name](spark, small_folder).collect()
    assert 0 < metrics.read <= scans * DataFolder(spark, small_folder).history.count()


def test_slow_runs_shuffles_non_skewed_task_runs_once(spark, tmp_path):
    runs = [
        run(
            f"TSK_{task}",
            "SUCCEEDED",
            DEFAULT_NOW + seconds * SECOND,
            query_start_time=DEFAULT_NOW,
        )
        for task in range(10)
        for seconds in [*range(100, 199), 1000]
    ]
    folder = write_data_folder(tmp_path, task_history=runs)
    with work_of(spark) as metrics:
        slow_runs_df = discover_queries()["slow_runs"](spark, folder)
        assert (
            values(slow_runs_df, "duration_seconds", "median_seconds")
            == [(1000.0, 149.0)] * 10
        )
    assert metrics.shuffled < 1.2 * len(runs)


def test_incidents_use_three_shuffles_and_deduplicate_before_shuffling(
    spark, tmp_path, plan_of, monkeypatch
):
    runs = [
        run(state="SUCCEEDED" if n % 10 else "FAILED", at=DEFAULT_NOW + n * DAY / 10)
        for n in range(100)
    ]
    folder = write_data_folder(tmp_path, task_history=runs * 20)
    monkeypatch.setattr(
        groups,
        "BYTES_PER_TASK",
        (tmp_path / "task_history.parquet").stat().st_size / 32,
    )
    incidents_df = discover_queries()["failure_incidents"](spark, folder)
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", plan_of(incidents_df)
    )
    assert len(partition_counts) == 3
    assert (
        partition_counts[:2]
        == [str(max(32, spark.sparkContext.defaultParallelism))] * 2
    )
    with work_of(spark) as metrics:
        assert (
            values(incidents_df, "failure_count", "recovery_seconds")
            == [(1, 8640.0)] * 10
        )
    assert metrics.shuffled < 3 * len(runs)


def test_flaky_tasks_scales_partitions_with_input_and_avoids_per_run_aggregate(
    spark, tmp_path, plan_of, monkeypatch
):
    runs = [run(state="SUCCEEDED", at=DEFAULT_NOW + n * DAY / 4) for n in range(12)]
    folder = write_data_folder(
        tmp_path,
        task_history=[
            *runs,
            *runs,
            run(),
            run(at=DEFAULT_NOW + DAY),
            run(at=DEFAULT_NOW + DAY),
        ],
    )
    monkeypatch.setattr(
        groups,
        "BYTES_PER_TASK",
        (tmp_path / "task_history.parquet").stat().st_size / 128,
    )
    flaky_df = discover_queries()["flaky_tasks"](spark, folder)
    plan = plan_of(flaky_df)
    num_partitions = max(128, spark.sparkContext.defaultParallelism)
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", plan) == [str(num_partitions)] * 2
    )
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*completed_time", plan)
    assert values(flaky_df, "outcome_count", "failure_count", "flip_count") == [
        (12, 2, 3)
    ]


def test_thirty_year_calendar_still_prunes_scan(spark, tmp_path):
    calendar = [
        (f"{year}-{month:02}-03", "2")
        for year in range(2000, 2030)
        for month in range(1, 13)
    ]
    for days_ago in range(40):
        pq.write_table(
            build_arrow_table(
                schemas.TASK_HISTORY, [run(at=DEFAULT_NOW - days_ago * DAY)]
            ),
            tmp_path / f"{days_ago}.parquet",
        )
    history_df = read_table(spark, str(tmp_path), schemas.TASK_HISTORY)
    filtered_df = filter_to_workdays(
        history_df, frame(spark, schemas.WORKDAY_CALENDAR, calendar), CompletionRules()
    )
    with work_of(spark) as metrics:
        assert values(filtered_df, "completed_time") == [
            DEFAULT_NOW - 30 * DAY,
            DEFAULT_NOW,
        ]
    assert metrics.read == 2


def test_graph_filter_is_pushed_down(spark, small_folder, plan_of):
    plan = plan_of(
        filter_by_graphs(DataFolder(spark, small_folder).history, ["a", "b"])
    )
    assert "PushedFilters: [In(root_task_id" in plan


@pytest.mark.parametrize(
    "name",
    [
        "failure_payloads",
        "success_payloads",
        "completion_status_report",
        "ledger_null_id_impact",
        "poll_hours_coverage",
        "error_signature_catalog",
        "failure_owner_at_run_time",
        "completion_time_forecast",
        "ledger_membership_filter",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(
    spark, small_folder, configure, plan_of, name
):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(discover_queries()[name](spark, small_folder))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)


@pytest.mark.parametrize("name", ["top_failing_procedures", "month_start_timeliness"])
def test_window_group_limit_is_applied_before_shuffle(
    spark, small_folder, plan_of, name
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(discover_queries()[name](spark, small_folder)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_skewed_partition(spark, configure, plan_of, how):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    lookup_df = spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how).groupBy("key").sum()
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_spark_job_count_does_not_grow_with_alert_count(spark, tmp_path):
    def count_spark_jobs(num_failures: int) -> int:
        runs = [run(query_id=f"q{i}") for i in range(num_failures)]
        job = failure_job(spark, tmp_path / str(num_failures), runs)
        spark.sparkContext.setJobGroup(f"poll-of-{num_failures}", "a poll")
        try:
            assert job.poll(POLL_TIME).alert_count == num_failures
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"poll-of-{num_failures}"
            )
        )

    assert 0 < count_spark_jobs(5000) <= count_spark_jobs(5) + 2
