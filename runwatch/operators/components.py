"""Compute connected components from an edge list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.operators.joins import lookup_join
from runwatch.storage.scratch import ScratchDir, snapshot_to_parquet

# Once a graph has contracted to this many edges, its components are resolved in a single array fold.
MAX_FOLDED_LINKS = 400


def connected_components(
    nodes: DataFrame, edges: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``component``, a representative ``node`` of each connected component. Edges are undirected.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node is relabelled with the
    minimum of itself and its neighbours under a random ordering, which shrinks any graph by a constant
    factor per iteration. ``partition_cols`` identifies independent graphs within the same table.
    """
    label_maps = []
    with ScratchDir(edges.sparkSession) as scratch:
        while True:
            edges = scratch.keep(
                edges.filter("source != target")
                .select(*partition_cols, "source", "target")
                .distinct()
            )
            if (
                edges.groupBy(*partition_cols)
                .count()
                .filter(F.col("count") > MAX_FOLDED_LINKS)
                .isEmpty()
            ):
                break
            label_map = scratch.keep(
                _find_min_neighbours(edges, partition_cols, seed=len(label_maps))
            )
            edges = _relabel_nodes(
                _relabel_nodes(edges, "source", label_map, partition_cols),
                "target",
                label_map,
                partition_cols,
            )
            label_maps.append(label_map)

        # Later label maps are smaller, so compose them in reverse order.
        component_map = _fold_components(edges, partition_cols)
        for label_map in reversed(label_maps):
            component_map = _relabel_nodes(
                label_map, "new", component_map, partition_cols
            )
        return _relabel_nodes(
            nodes.withColumn("component", F.col("node")),
            "component",
            snapshot_to_parquet(component_map),
            partition_cols,
        )


def _find_min_neighbours(
    edges: DataFrame, partition_cols: Sequence[str], seed: int
) -> DataFrame:
    def random_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("position"),
            F.col(endpoint).alias("new"),
        )

    min_endpoint = F.least(random_sort_key("source"), random_sort_key("target")).alias(
        "first"
    )
    return (
        edges.select(
            *partition_cols,
            min_endpoint,
            F.explode(F.array("source", "target")).alias("old"),
        )
        .groupBy(*partition_cols, "old")
        .agg(F.min("first")["new"].alias("new"))
    )


def _fold_components(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    def merge(components: Column, edge: Column) -> Column:
        overlapping = F.filter(
            components, lambda members: F.arrays_overlap(members, edge)
        )
        disjoint = F.filter(
            components, lambda members: ~F.arrays_overlap(members, edge)
        )
        return F.concat(disjoint, F.array(F.array_union(F.flatten(overlapping), edge)))

    return (
        edges.groupBy(*partition_cols)
        .agg(F.collect_list(F.array("source", "target")).alias("links"))
        .select(
            *partition_cols,
            F.explode(F.aggregate("links", F.slice("links", 1, 0), merge)).alias(
                "members"
            ),
        )
        .select(
            *partition_cols,
            F.col("members")[0].alias("new"),
            F.explode("members").alias("old"),
        )
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, label_map: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    lookup = label_map.select(
        *partition_cols, F.col("old").alias(node_col), F.col("new").alias("renamed")
    )
    return (
        lookup_join(df, lookup, [*partition_cols, node_col], "left")
        .withColumn(node_col, F.coalesce("renamed", node_col))
        .drop("renamed")
    )
