"""Dependency analysis within a graph run: root causes of skipped tasks and critical paths.

Nearly all runs have a few dozen tasks, so each is collected into an array and processed with
higher-order functions. Runs with more than ``max_folded`` tasks use an equivalent join-based traversal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.states import has_state, is_failure, is_success
from runwatch.operators.graph import (
    traverse_chains,
    explode_predecessor_links,
    find_nearest_origin,
    build_seeds,
)
from runwatch.operators.groups import apply_by_group_size
from runwatch.operators.joins import lookup_join
from runwatch.operators.runs import filter_not_null, filter_by_graphs
from runwatch.schemas import TASK
from runwatch.storage.scratch import snapshot

GRAPH_RUN_KEY = ["graph_run_id"]
ATTEMPT_KEY = ["graph_run_id", "attempt_number"]


def find_skip_causes(
    history: DataFrame, definitions: DataFrame, max_folded: int = 500
) -> DataFrame:
    """Find the nearest upstream failure for each skipped task in an attempt, traversing only skipped tasks.

    Ties are broken by the lowest task id. The cause is null if no failure is reachable.
    """
    unsuccessful = (
        filter_not_null(history.filter(is_failure()), *ATTEMPT_KEY)
        .groupBy(*ATTEMPT_KEY, *TASK)
        .agg(F.every(has_state("SKIPPED")).alias("skipped"))
    )
    tasks = snapshot(lookup_join(unsuccessful, definitions, TASK).drop(*TASK))
    return apply_by_group_size(
        tasks, ATTEMPT_KEY, max_folded, small=_fold_causes, large=_traverse_causes
    )


def _fold_causes(tasks: DataFrame) -> DataFrame:
    """Propagate causes breadth-first: at step n, unresolved tasks inherit from predecessors at n - 1 hops."""

    def propagate_causes(members: Column, hops: Column) -> Column:
        def with_cause(task: Column, frontier: Column) -> Column:
            upstream = F.filter(
                frontier,
                lambda other: F.array_contains(task.predecessors, other.task_id),
            )
            cause = F.array_min(upstream.cause_task_id)
            is_next_hop = task.hops.isNull() & F.arrays_overlap(
                task.predecessors, frontier.task_id
            )
            return F.when(
                is_next_hop,
                _task_cause_struct(task.task_id, task.predecessors, cause, hops),
            ).otherwise(task)

        # Aggregating over a single-element array computes the frontier once instead of once per task.
        return F.aggregate(
            F.array(F.filter(members, lambda task: task.hops == hops - 1)),
            members,
            lambda _, frontier: F.when(F.size(frontier) == 0, members).otherwise(
                F.transform(members, lambda task: with_cause(task, frontier))
            ),
        )

    task_id = F.col("task_id")
    is_cause = ~F.col("skipped")
    member = _task_cause_struct(
        task_id, F.col("predecessors"), F.when(is_cause, task_id), F.when(is_cause, 0)
    )
    return (
        tasks.groupBy(*ATTEMPT_KEY)
        .agg(
            F.collect_list(member).alias("members"),
            F.count_if("skipped").cast("int").alias("skips"),
        )
        .filter("skips > 0")
        .select(
            *ATTEMPT_KEY,
            F.inline(
                F.aggregate(F.sequence(F.lit(1), "skips"), "members", propagate_causes)
            ),
        )
        .filter("hops IS DISTINCT FROM 0")
        .drop("predecessors")
    )


def _task_cause_struct(
    task_id: Column, predecessors: Column, cause: Column, hops: Column
) -> Column:
    return F.struct(
        task_id.alias("task_id"),
        predecessors.alias("predecessors"),
        cause.alias("cause_task_id"),
        hops.alias("hops"),
    )


def _traverse_causes(tasks: DataFrame) -> DataFrame:
    skipped = tasks.filter("skipped")
    reachable = find_nearest_origin(
        build_seeds(tasks.filter("NOT skipped")),
        explode_predecessor_links(skipped, ATTEMPT_KEY),
        ATTEMPT_KEY,
    )
    causes = reachable.withColumnsRenamed(
        {"node": "task_id", "origin": "cause_task_id"}
    )
    return skipped.select(*ATTEMPT_KEY, "task_id").join(
        causes, [*ATTEMPT_KEY, "task_id"], "left"
    )


def find_critical_paths(
    history: DataFrame,
    definitions: DataFrame,
    graphs: DataFrame,
    max_folded: int = 5000,
) -> DataFrame:
    """Find the chain of tasks that determined the finish time of each run of a watched graph.

    The path is traced backwards from the last task to finish. Each step picks the latest predecessor
    that finished before the current task. Ties are broken by the lowest task id.
    """
    successes = (
        filter_not_null(
            filter_by_graphs(history.filter(is_success()), graphs),
            *GRAPH_RUN_KEY,
            "completed_time",
        )
        .groupBy(*GRAPH_RUN_KEY, *TASK)
        .agg(F.min("completed_time").alias("finish"))
    )
    tasks = snapshot(
        lookup_join(successes, definitions, TASK).drop("database_name", "schema_name")
    )
    paths = apply_by_group_size(
        tasks, GRAPH_RUN_KEY, max_folded, small=_fold_paths, large=_traverse_paths
    )
    return paths.select(
        *GRAPH_RUN_KEY,
        F.reverse("from_last.name").alias("task_path"),
        F.size("from_last").alias("path_length"),
        F.col("from_last")[0]["finish"].alias("finish_time"),
    )


def _latest_first_sort_key(
    finish_col: str, task_id_col: str, *extra_cols: str
) -> Column:
    return F.struct(-F.unix_micros(finish_col), task_id_col, *extra_cols)


def _fold_paths(tasks: DataFrame) -> DataFrame:
    """Scan tasks by descending finish time, extending the path with the first predecessor that finished earlier."""

    def extend_path(path: Column, task: Column) -> Column:
        current = F.element_at(path, -1)
        precedes = (task.finish < current.finish) & F.array_contains(
            current.predecessors, task.task_id
        )
        return F.when(precedes, F.concat(path, F.array(task))).otherwise(path)

    members = F.collect_list(
        _latest_first_sort_key("finish", "task_id", "name", "finish", "predecessors")
    )
    path = F.aggregate("members", F.slice("members", 1, 1), extend_path)
    return (
        tasks.groupBy(*GRAPH_RUN_KEY)
        .agg(F.sort_array(members).alias("members"))
        .withColumn("path", path)
        .select(
            *GRAPH_RUN_KEY, F.arrays_zip("path.name", "path.finish").alias("from_last")
        )
    )


def _traverse_paths(tasks: DataFrame) -> DataFrame:
    upstream = tasks.select(
        *GRAPH_RUN_KEY, F.col("task_id").alias("source"), F.col("finish").alias("ready")
    )
    reverse_edges = (
        explode_predecessor_links(tasks, [*GRAPH_RUN_KEY, "finish"])
        .join(upstream, [*GRAPH_RUN_KEY, "source"])
        .filter("ready < finish")
        .groupBy(*GRAPH_RUN_KEY, "target")
        .agg(F.min(_latest_first_sort_key("ready", "source"))["source"])
        .toDF(*GRAPH_RUN_KEY, "source", "target")
    )
    end_nodes = tasks.groupBy(*GRAPH_RUN_KEY).agg(
        F.min(_latest_first_sort_key("finish", "task_id"))["task_id"].alias("node")
    )
    return (
        traverse_chains(end_nodes, reverse_edges, GRAPH_RUN_KEY)
        .join(tasks.withColumnRenamed("task_id", "node"), [*GRAPH_RUN_KEY, "node"])
        .groupBy(*GRAPH_RUN_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("hops", "name", "finish"))).alias(
                "path"
            )
        )
        .select(
            *GRAPH_RUN_KEY, F.arrays_zip("path.name", "path.finish").alias("from_last")
        )
    )
