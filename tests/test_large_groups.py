"""Test that reports with a separate code path for large groups match their reference SQL on both paths."""

from __future__ import annotations

import pytest

from runwatch.reports.noise import apply_alert_cooldown
from runwatch.reports.reliability import find_slow_successes
from runwatch.reports.tracing import find_critical_paths, find_skip_causes
from runwatch.sources.tables import DataFolder
from tests.comparison import assert_equals_sql


@pytest.fixture(
    params=[("small_folder", 3), ("messy_folder", 0)], ids=["some large", "all large"]
)
def case(spark, request) -> tuple[DataFolder, int]:
    folder_fixture, threshold = request.param
    return DataFolder(spark, request.getfixturevalue(folder_fixture)), threshold


def test_cooldown(case):
    data, threshold = case
    assert_equals_sql(
        apply_alert_cooldown(data.history, max_folded=threshold),
        data.path,
        "alert_cooldown",
    )


def test_slow_runs(case):
    data, threshold = case
    # A task needs at least five runs before one can be flagged as slow, so scale the threshold well above that.
    assert_equals_sql(
        find_slow_successes(data.history, max_sorted=20 * threshold),
        data.path,
        "slow_runs",
    )


def test_skip_causes(case):
    data, threshold = case
    causes = find_skip_causes(data.history, data.definitions, max_folded=threshold)
    assert_equals_sql(causes, data.path, "skipped_run_root_cause")


def test_critical_paths(case):
    data, threshold = case
    paths = find_critical_paths(
        data.history, data.definitions, data.graphs, max_folded=threshold
    )
    assert_equals_sql(paths, data.path, "graph_critical_path")
