"""Graph traversals over task dependencies.

All traversals are joins and aggregations over an edge table, so no graph has to fit in one Spark task,
and the number of iterations is logarithmic in the chain length rather than linear. ``within`` lists
the grouping columns, such as a date or a graph run, that identify separate graphs in the same table.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.operators.joins import lookup_join
from runwatch.storage.scratch import ScratchDir, snapshot_to_parquet

# A node whose in-degree and out-degree both exceed this is a hub. No shortcut edges are built through hubs.
HUB_DEGREE = 16


def explode_predecessor_links(
    tasks: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one edge from each id in a task's ``predecessors`` (``source``) to the task (``target``)."""
    return tasks.select(
        *extra_cols,
        F.explode(F.array_distinct("predecessors")).alias("source"),
        F.col("task_id").alias("target"),
    )


def build_task_links(tasks: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the edges between ``tasks``, ignoring listed predecessors that have since been dropped."""
    existing_tasks = tasks.select(*within, F.col("task_id").alias("source"))
    return explode_predecessor_links(tasks, within).join(
        existing_tasks, [*within, "source"], "left_semi"
    )


def add_reverse_links(edges: DataFrame) -> DataFrame:
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(*other_cols, F.inline(F.array(forward, backward)))


def build_seeds(tasks: DataFrame) -> DataFrame:
    """Build the seeds for a search in which each task is its own origin."""
    return tasks.withColumns({"origin": F.col("task_id"), "node": F.col("task_id")})


def shortest_paths(
    seeds: DataFrame, edges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to every reachable ``node``.

    ``seeds`` gives each origin one or more start nodes, with an initial distance of ``hops`` (default 0).
    Edges are weighted by ``length`` (default 1).
    """
    return _search_paths(seeds, edges, within, per=["origin", "node"])


def find_nearest_origin(
    seeds: DataFrame, edges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`shortest_paths`, but keep only each node's nearest origin. Ties go to the smallest origin."""
    return _search_paths(seeds, edges, within, per=["node"])


def find_all_nearest_origins(
    seeds: DataFrame, edges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`find_nearest_origin`, but keep all ties. Intended for a small number of origins."""
    rank = F.rank().over(Window.partitionBy(*within, "node").orderBy("hops"))
    return (
        shortest_paths(seeds, edges, within)
        .withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank")
    )


def _search_paths(
    seeds: DataFrame, edges: DataFrame, within: Sequence[str], per: Sequence[str]
) -> DataFrame:
    """Extend paths along shortcut edges until convergence, keeping the shortest path for each ``per`` key.

    Shortcuts start as the original edges, and each iteration doubles the newest ones (path doubling).
    Doubling through a hub would pair all its neighbours, so paths cross it in two steps, a purely local slowdown.
    """
    paths = seeds.select(
        *within,
        "origin",
        "node",
        _column_or_default(seeds, "hops", 0),
        F.lit(True).alias("is_new"),
    )
    shortcuts = edges.filter("source != target").select(
        *within,
        "source",
        "target",
        _column_or_default(edges, "length", 1),
        F.lit(True).alias("is_longest"),
    )
    with ScratchDir(seeds.sparkSession) as scratch:
        state = None
        while True:
            state, paths, shortcuts = _snapshot_together(
                paths, shortcuts, scratch, replacing=state
            )
            if paths.filter("is_new").isEmpty():
                return snapshot_to_parquet(paths.drop("is_new"))

            extended = (
                lookup_join(
                    paths.withColumnRenamed("node", "source"),
                    shortcuts,
                    [*within, "source"],
                )
                .filter("is_new OR is_longest")
                .select(
                    *within,
                    "origin",
                    "target",
                    F.col("hops") + F.col("length"),
                    F.lit(True),
                )
            )
            paths = (
                paths.withColumn("is_new", F.lit(False))
                .union(extended)
                .groupBy(*within, *per)
                .agg(F.min(F.struct("hops", "origin", "is_new")).alias("best"))
                .select(*within, "best.origin", "node", "best.hops", "best.is_new")
            )
            shortcuts = shortcuts.withColumn("is_longest", F.lit(False)).union(
                _double_jumps(shortcuts.filter("is_longest"), within)
            )


def _column_or_default(df: DataFrame, name: str, default: int) -> Column:
    return F.col(name) if name in df.columns else F.lit(default).alias(name)


def _double_jumps(shortcuts: DataFrame, within: Sequence[str]) -> DataFrame:
    """Combine each pair of ``shortcuts`` that meet at a non-hub node into a single edge."""
    incoming = shortcuts.select(
        *within, "source", F.col("target").alias("via"), F.col("length").alias("first")
    )
    outgoing = shortcuts.select(
        *within, F.col("source").alias("via"), "target", "length"
    )
    hubs = (
        incoming.unionByName(outgoing, allowMissingColumns=True)
        .groupBy(*within, "via")
        .agg(F.least(F.count("source"), F.count("target")).alias("degree"))
        .filter(F.col("degree") > HUB_DEGREE)
    )
    return (
        lookup_join(
            lookup_join(incoming, hubs, [*within, "via"], "left_anti"),
            outgoing,
            [*within, "via"],
        )
        .filter("source != target")
        .groupBy(*within, "source", "target")
        .agg(F.min(F.col("first") + F.col("length")), F.lit(True))
    )


def _snapshot_together(
    paths: DataFrame,
    shortcuts: DataFrame,
    scratch: ScratchDir,
    replacing: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Snapshot both tables as one union so Spark computes them in parallel. Return the union and both parts."""
    combined = scratch.keep(paths.unionByName(shortcuts, allowMissingColumns=True))
    scratch.release(replacing)
    return (
        combined,
        combined.filter("hops IS NOT NULL").select(*paths.columns),
        combined.filter("hops IS NULL").select(*shortcuts.columns),
    )


def _two_step_paths(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    incoming, outgoing = (
        edges.withColumnRenamed(endpoint, "via") for endpoint in ("target", "source")
    )
    return (
        lookup_join(incoming, outgoing, [*within, "via"])
        .filter("source != target")
        .select(*within, "source", "target")
    )


def traverse_chains(
    start_nodes: DataFrame, edges: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Return every ``node`` on the chain from each group's start node, with its distance in ``hops``.

    The graph must be acyclic, with at most one outgoing edge per node. Paths then never merge or
    branch, so the stride can double on every iteration and no deduplication is needed.
    """
    frontier = start_nodes.select(
        *within, "node", F.lit(0).alias("hops"), F.lit(True).alias("is_new")
    )
    shortcuts = edges.select(*within, "source", "target")
    visited, stride = [], 1
    with ScratchDir(start_nodes.sparkSession) as scratch:
        while True:
            _, frontier, shortcuts = _snapshot_together(frontier, shortcuts, scratch)
            visited.append(frontier.filter("is_new").drop("is_new"))
            if shortcuts.isEmpty():
                return snapshot_to_parquet(functools.reduce(DataFrame.union, visited))

            # A node with no shortcut at this stride has no longer one either, so the join can drop it.
            current_and_next = F.expr(
                f"stack(2, source, hops, false, target, hops + {stride}, true)"
            )
            joined = lookup_join(
                frontier.withColumnRenamed("node", "source"),
                shortcuts,
                [*within, "source"],
            )
            frontier = joined.select(
                *within, current_and_next.alias("node", "hops", "is_new")
            )
            shortcuts, stride = _two_step_paths(shortcuts, within), 2 * stride
