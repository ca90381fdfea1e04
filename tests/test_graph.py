"""Test graph traversals against a reference breadth-first search on long chains, hubs and cycles."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from runwatch.operators import graph
from runwatch.operators.components import connected_components
from runwatch.operators.downstream import compute_downstream_totals
from runwatch.storage.scratch import ScratchDir
from tests.builders import frame
from tests.comparison import values

EDGES_SCHEMA = "source long, target long"


def compute_bfs_distances(start: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


@pytest.fixture
def snapshot_sizes(monkeypatch) -> list[int]:
    """Record the row count of each snapshot that a traversal materializes."""
    sizes, original_keep = [], ScratchDir.keep

    def keep_and_record_size(scratch, df):
        snapshot = original_keep(scratch, df)
        sizes.append(snapshot.count())
        return snapshot

    monkeypatch.setattr(ScratchDir, "keep", keep_and_record_size)
    return sizes


def build_seed_nodes(spark, *nodes: int):
    return frame(spark, "origin long, node long", [(node, node) for node in nodes])


def test_shortest_paths_with_shortcuts_and_cycles(spark):
    rng = Random(5)
    edges = [(i, i + 1) for i in range(80)]
    edges += [(i, max(0, i + rng.randint(-6, 6))) for i in rng.choices(range(80), k=40)]
    origins = [0, 30, 31, 200]
    expected = [
        (o, node, hops)
        for o in origins
        for node, hops in compute_bfs_distances(o, edges).items()
    ]

    paths = graph.shortest_paths(
        build_seed_nodes(spark, *origins), frame(spark, EDGES_SCHEMA, edges)
    )
    assert values(paths, "origin", "node", "hops") == sorted(expected)

    nearest = {}
    for origin, node, hops in expected:
        nearest[node] = min(nearest.get(node, (hops, origin)), (hops, origin))
    paths = graph.find_nearest_origin(
        build_seed_nodes(spark, *origins), frame(spark, EDGES_SCHEMA, edges)
    )
    assert values(paths, "node", "hops", "origin") == sorted(
        (n, *best) for n, best in nearest.items()
    )


def test_long_chain_converges_in_few_iterations(spark, snapshot_sizes):
    edges = frame(spark, EDGES_SCHEMA, [(i, i + 1) for i in range(3000)])
    paths = graph.shortest_paths(build_seed_nodes(spark, 0), edges)
    assert values(paths, "node", "hops") == [(i, i) for i in range(3001)]
    assert len(snapshot_sizes) <= 14


def test_hub_does_not_cause_join_explosion(spark, snapshot_sizes):
    predecessors = range(1, 1001)
    hub = 5000
    successors = range(6000, 7000)
    edges = (
        [(0, i) for i in predecessors]
        + [(i, hub) for i in predecessors]
        + [(hub, i) for i in successors]
    )
    paths = graph.shortest_paths(
        build_seed_nodes(spark, 0), frame(spark, EDGES_SCHEMA, edges)
    )
    assert dict(values(paths, "node", "hops")) == compute_bfs_distances(0, edges)
    assert max(snapshot_sizes) < 3 * len(edges)


def test_hub_adds_no_iterations_to_disconnected_chain(spark, snapshot_sizes):
    chain = [(i, i + 1) for i in range(100)]
    hub = [(1000 + i, -1) for i in range(500)] + [(-1, 2000 + i) for i in range(500)]
    graph.shortest_paths(build_seed_nodes(spark, 0), frame(spark, EDGES_SCHEMA, chain))
    baseline_snapshot_count = len(snapshot_sizes)
    assert (
        graph.shortest_paths(
            build_seed_nodes(spark, 0, 1000), frame(spark, EDGES_SCHEMA, chain + hub)
        ).count()
        == 603
    )
    assert len(snapshot_sizes) == 2 * baseline_snapshot_count <= 18


@pytest.mark.parametrize("has_cycles", [False, True])
def test_downstream_totals_with_trees_diamonds_and_cycles(spark, has_cycles):
    rng = Random(2)
    edges = {
        (rng.randrange(max(0, i - 6), i), i)
        for i in [*range(1, 60), *rng.sample(range(1, 60), 12)]
    }
    if has_cycles:
        edges |= {
            (30, 22),
            (50, 41),
            (7, 7),
            (70, 71),
            (71, 72),
            (72, 70),
            (72, 73),
            (73, 55),
        }
        edges |= {(80, 81), (81, 82), (82, 83), (83, 81), (82, 84), (84, 85), (81, 86)}
    nodes = [
        (node, node % 4 > 0, [node % 7] if node % 3 else None) for node in range(90)
    ]
    expected = []
    for origin in (node for node, is_origin, _ in nodes if is_origin):
        distances = compute_bfs_distances(origin, edges)
        marks = sorted({node % 7 for node in distances if node % 3 and node != origin})
        expected.append((origin, len(distances) - 1, max(distances.values()), marks))
    nodes_df = frame(spark, "node long, is_origin boolean, marks array<int>", nodes)
    assert (
        values(
            compute_downstream_totals(nodes_df, frame(spark, EDGES_SCHEMA, edges)),
            "node",
            "count",
            "hops",
            "marks",
        )
        == expected
    )


def test_downstream_totals_of_long_chain_avoid_transitive_closure(
    spark, snapshot_sizes
):
    nodes = spark.range(10_000).selectExpr(
        "id AS node", "true AS is_origin", "array(1) AS marks"
    )
    totals = compute_downstream_totals(
        nodes, spark.range(9_999).selectExpr("id AS source", "id + 1 AS target")
    )
    assert values(totals, "node", "count", "hops") == [
        (i, 9_999 - i, 9_999 - i) for i in range(10_000)
    ]
    assert max(snapshot_sizes) <= 20_000 and len(snapshot_sizes) < 35


def test_stride_growth_resumes_after_hub(spark, snapshot_sizes):
    star = [(1, -i) for i in range(1, 1000)]
    chain = [(i, i + 1) for i in range(300)]
    paths = graph.find_all_nearest_origins(
        build_seed_nodes(spark, 0, -1),
        graph.add_reverse_links(frame(spark, EDGES_SCHEMA, star + chain)),
    )
    assert values(paths.filter("node IN (0, 300)"), "node", "origin", "hops") == [
        (0, 0, 0),
        (300, -1, 300),
        (300, 0, 300),
    ]
    assert len(snapshot_sizes) <= 14


def test_chain_traversal_stays_within_group(spark):
    edges = [("long", i, i + 1) for i in range(37)] + [
        ("long", 99, 5),
        ("short", 0, 7),
        ("none", 3, 4),
    ]
    start_nodes = frame(
        spark, "chain string, node long", [("long", 2), ("short", 0), ("none", 0)]
    )
    visited = graph.traverse_chains(
        start_nodes, frame(spark, f"chain string, {EDGES_SCHEMA}", edges), ["chain"]
    )
    expected = [("long", i, i - 2) for i in range(2, 38)]
    expected += [("none", 0, 0), ("short", 0, 0), ("short", 7, 1)]
    assert values(visited, "chain", "node", "hops") == expected


def test_connected_components_with_chain_star_and_isolated_nodes(spark):
    chain = [(i, i + 1) if i % 3 else (i + 1, i) for i in range(49_999)]
    star = [(50_000, i) for i in range(50_001, 70_000)]
    nodes = spark.range(70_002).toDF("node")
    components = connected_components(
        nodes, frame(spark, EDGES_SCHEMA, [*chain, *star, (70_000, 70_000)])
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("least"),
        F.max("node").alias("greatest"),
        F.count("*").alias("size"),
    )
    assert values(component_stats, "least", "greatest", "size") == [
        (0, 49_999, 50_000),
        (50_000, 69_999, 20_000),
        (70_000, 70_000, 1),
        (70_001, 70_001, 1),
    ]
