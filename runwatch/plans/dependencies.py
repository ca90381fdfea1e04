"""Reports that traverse the task dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runwatch.reports import dependencies, tracing
from runwatch.sources.tables import DataFolder


def task_graph_membership(spark: SparkSession, folder: str) -> DataFrame:
    """List the tasks in each root's graph, which determine the successes required for a complete run."""
    return dependencies.graph_members(DataFolder(spark, folder).definitions)


def watched_graph_gate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether a clean run of each watched graph produces the eight successes its notice requires."""
    data = DataFolder(spark, folder)
    return dependencies.audit_completion_thresholds(data.definitions, data.graphs)


def failure_blast_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Report the downstream tasks and teams blocked by each task's failure."""
    data = DataFolder(spark, folder)
    return dependencies.blast_radius(data.definitions, data.history, data.sheet)


def skipped_run_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each skipped run to the upstream failure that caused it."""
    data = DataFolder(spark, folder)
    return tracing.find_skip_causes(data.history, data.definitions)


def graph_critical_path(spark: SparkSession, folder: str) -> DataFrame:
    """Find the chain of tasks that determined the finish time of each watched graph run."""
    data = DataFolder(spark, folder)
    return tracing.find_critical_paths(data.history, data.definitions, data.graphs)


def failure_alert_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Group each day's failing tasks into connected components that could each share one message."""
    data = DataFolder(spark, folder)
    return dependencies.failure_groups(data.history, data.definitions)


def inherited_task_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the owning teams of each unmapped task from its nearest mapped neighbours."""
    data = DataFolder(spark, folder)
    return dependencies.inherited_owners(data.definitions, data.sheet)
