"""Aggregate over the descendants of many nodes without materialising the transitive closure.

The graph is decomposed into a forest: a node with in-degree 1 belongs to its parent's tree, and every
other node is a root. A tree can only be entered through its root, so a node's reachable set is the
disjoint union of its own subtree and some whole trees. Subtrees are aggregated bottom-up, and
reachability pairs are stored only from nodes to roots, which is where paths merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.operators.graph import shortest_paths
from runwatch.operators.joins import lookup_join
from runwatch.storage.scratch import ScratchDir, snapshot_to_parquet


def compute_downstream_totals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate the nodes reachable from each ``is_origin`` node, excluding itself. ``edges`` must be distinct.

    Returns the origin ``node``, the ``count`` of reachable nodes, the maximum shortest-path distance as
    ``hops``, and the sorted union of their ``marks``, which are arrays of low-cardinality values.
    """
    with ScratchDir(nodes.sparkSession) as scratch:
        edges = scratch.keep(edges.filter("source != target"))
        single_parent = F.when(F.count("*") == 1, F.min("source")).alias("parent")
        parents = edges.groupBy(F.col("target").alias("node")).agg(single_parent)
        forest = scratch.keep(nodes.join(parents, "node", "left"))
        while True:
            aggregates, ancestors = _aggregate_subtrees(forest, edges, scratch)
            cycle_nodes = ancestors.filter("is_exact").select("node")
            if cycle_nodes.isEmpty():
                reachable_roots = _find_reachable_roots(aggregates, forest)
                own_roots = ancestors.select(
                    F.col("node").alias("origin"), F.col("ancestor").alias("node")
                )
                cycle_nodes = reachable_roots.join(
                    own_roots, ["origin", "node"], "left_semi"
                ).selectExpr("origin AS node")
                if cycle_nodes.isEmpty():
                    return snapshot_to_parquet(
                        _combine_totals(
                            aggregates.filter("exit IS NULL"), reachable_roots, forest
                        )
                    )
            # A node that re-enters its own tree would double-count its subtree, so promote it to a root.
            flagged = forest.join(
                cycle_nodes.withColumn("is_cut", F.lit(True)), "node", "left"
            )
            forest = scratch.keep(
                flagged.withColumn(
                    "parent", F.when(F.isnull("is_cut"), F.col("parent"))
                ).drop("is_cut")
            )


def _aggregate_subtrees(
    forest: DataFrame, edges: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Propagate each node's aggregates to its ancestors by pointer jumping.

    Returns ``(aggregates, ancestors)``. ``aggregates`` has one row per node with its subtree totals, plus
    one per ``exit``, a root that the subtree has an edge to. ``ancestors`` holds each node's root in
    ``ancestor``, unless ``is_exact`` is still true, which means its parent chain contains a cycle.
    """
    roots = forest.filter("parent IS NULL").selectExpr("node AS target")
    exit_edges = lookup_join(edges, roots, ["target"], "left_semi").selectExpr(
        "source", "target", "0L", "1", "array()", "array()"
    )
    aggregates = forest.selectExpr(
        "node",
        "NULL AS exit",
        "1L AS size",
        "0 AS hops",
        "coalesce(marks, array()) AS own_marks",
        "array() AS marks",
    ).union(exit_edges)
    ancestors = forest.selectExpr(
        "node", "coalesce(parent, node) AS ancestor", "parent IS NOT NULL AS is_exact"
    )
    stride, previous_active_count = 1, None
    while (active_count := ancestors.filter("is_exact").count()) not in (
        0,
        previous_active_count,
    ):
        propagated = lookup_join(
            aggregates, ancestors.filter("is_exact"), ["node"]
        ).selectExpr(
            "ancestor",
            "exit",
            "size",
            f"hops + {stride}",
            "array()",
            "concat(own_marks, marks)",
        )
        hops = F.when(F.isnull("exit"), F.max("hops")).otherwise(F.min("hops"))
        merged = (
            aggregates.union(propagated)
            .groupBy("node", "exit")
            .agg(
                F.sum("size"), hops, _union_arrays("own_marks"), _union_arrays("marks")
            )
        )
        ancestor_lookup = ancestors.toDF("ancestor", "next_ancestor", "next_is_exact")
        next_ancestors = lookup_join(ancestors, ancestor_lookup, ["ancestor"]).select(
            "node", "next_ancestor", "next_is_exact"
        )
        previous_tables = aggregates, ancestors
        aggregates = scratch.keep(merged.toDF(*aggregates.columns))
        ancestors = scratch.keep(next_ancestors.toDF(*ancestors.columns))
        for table in previous_tables:
            scratch.release(table)
        stride = 2 * stride
        previous_active_count = active_count
    return aggregates, ancestors


def _find_reachable_roots(aggregates: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to each reachable root ``node`` other than itself."""
    exit_edges = lookup_join(
        aggregates.filter("exit IS NOT NULL"),
        forest.select("node", "parent", "is_origin"),
        ["node"],
    )
    seeds = exit_edges.filter("is_origin").selectExpr(
        "node AS origin", "exit AS node", "hops"
    )
    root_edges = exit_edges.filter("parent IS NULL").selectExpr(
        "node AS source", "exit AS target", "hops AS length"
    )
    return shortest_paths(seeds, root_edges).filter("origin != node")


def _combine_totals(
    subtrees: DataFrame, reachable_roots: DataFrame, forest: DataFrame
) -> DataFrame:
    origin_subtrees = subtrees.join(
        forest.filter("is_origin"), "node", "left_semi"
    ).selectExpr("node", "size - 1 AS count", "hops", "marks")
    reachable_trees = lookup_join(
        reachable_roots.withColumnRenamed("hops", "to_top"), subtrees, ["node"]
    ).selectExpr("origin", "size", "to_top + hops", "concat(own_marks, marks)")
    return (
        origin_subtrees.union(reachable_trees)
        .groupBy("node")
        .agg(
            F.sum("count").alias("count"),
            F.max("hops").alias("hops"),
            _union_arrays("marks").alias("marks"),
        )
    )


def _union_arrays(array_col: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))
