"""Extract the main text of web pages by learning each host's template from all of its pages.

The first pass merges the pages' element trees into one style tree per host. Spark aggregates the partial
sums, so no single task has to process all of a host's pages. The second pass removes boilerplate from
each page using its host's tree. See :mod:`runwatch.llm.style_tree` for how importance is scored.

Every node contributes to the weights, but only nodes shared by at least two pages are stored. A branch
unique to one page is scored from that page and aggregated into its parent, which gives the same weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from runwatch.llm.columns import extract_host
from runwatch.llm.dom import FLOW_TAGS, Page
from runwatch.llm.style_tree import (
    Branch,
    Node,
    article_key,
    compute_branch_weights,
    select_main_text,
    count_plain_chars,
    find_titled_elements,
    unshared_branches,
)
from runwatch.llm.tasks import Columns, iter_chunk_slices, map_batches, decode_strings
from runwatch.operators.joins import lookup_join
from runwatch.storage.scratch import ScratchDir, snapshot_to_parquet

# Broadcast the trees up to this total node count (16 bytes per node). Above it, pages are shuffled instead.
MAX_BROADCAST_NODES = 2_000_000

_MERGE_CHUNK_BYTES = 1 << 23
_PATH_COLUMNS = ["host", "node", "parent", "excluded", "suspect"]
_SUM_COLUMNS = [
    "pages",
    "chars",
    "link_chars",
    "branch_chars",
    "page_chars",
    "titled_pages",
    "with_title",
    "with_layout",
]
_FEATURES_SCHEMA = f"""host string, node long, parent long, excluded boolean, suspect boolean,
    {", ".join(f"{name} long" for name in _SUM_COLUMNS)},
    layouts map<long,long>, articles map<long,long>, blocks map<long,long>,
    branch struct<chars:long,important_chars:double,mass:double,peak:double>"""
_TEXTS_SCHEMA = "page_id long, url string, text string"

# Number of low bits in a block's fingerprint that store its text length.
_LENGTH_BITS = 20


def extract_main_text(
    pages: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``page_id``, ``url`` and ``html``.

    The text consists of the article's blocks in document order, separated by blank lines, with character
    references decoded and whitespace collapsed. It is empty if the HTML is null, empty or all boilerplate.
    Malformed markup is parsed on a best-effort basis. Pages without a host are cleaned using only their
    own markup. IDs are passed through, and duplicate rows count as separate pages. Empty input produces
    an empty result.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url", extract_host("url").alias("host"), "html"
    )
    trees = build_style_trees(pages.filter(F.col("host").isNotNull()))
    if trees.count() > max_broadcast_nodes:
        return map_batches(_with_weights(pages, trees), _clean_pages, _TEXTS_SCHEMA)
    table = trees.toArrow().sort_by("key")
    broadcast_trees = pages.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy(), table["weight"].to_numpy())
    )
    return map_batches(
        pages, partial(_clean_pages, trees=broadcast_trees), _TEXTS_SCHEMA
    )


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Return a ``key`` (host and node) and branch ``weight`` for each node shared by multiple pages of a host."""
    with ScratchDir(pages.sparkSession) as scratch:
        partial_stats = scratch.keep(
            map_batches(pages.select("host", "html"), _merge_pages, _FEATURES_SCHEMA)
        )
        count = F.col("count")
        length = F.pmod("key", F.lit(1 << _LENGTH_BITS))

        def group_counts_by_node(map_column: str) -> GroupedData:
            grouped = partial_stats.select(
                "host", "node", F.explode(map_column)
            ).groupBy("host", "node", "key")
            return grouped.agg(F.sum("value").alias("count")).groupBy("host", "node")

        entropy = F.log(F.sum(count)) - F.sum(count * F.log(count)) / F.sum(count)
        layouts = group_counts_by_node("layouts").agg(
            F.count("*").alias("layouts"), entropy.alias("layout_entropy")
        )
        articles = group_counts_by_node("articles").agg(
            entropy.alias("article_entropy")
        )
        blocks = group_counts_by_node("blocks").agg(
            F.sum(length * count * F.log(count)).alias("repetition")
        )
        node_totals = partial_stats.groupBy(*_PATH_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            F.struct(
                *[F.max(f"branch.{name}").alias(name) for name in Branch._fields]
            ).alias("branch"),
        )
        branch_aggs = [
            (F.max if name == "peak" else F.sum)(f"branch.{name}").alias(name)
            for name in Branch._fields
        ]
        unshared = (
            node_totals.filter("pages = 1 AND branch.chars IS NOT NULL")
            .groupBy("host", F.col("parent").alias("node"))
            .agg(F.struct(*branch_aggs).alias("unshared"))
        )
        nodes = (
            node_totals.filter("pages > 1")
            .drop("branch")
            .join(layouts, ["host", "node"])
            .join(articles, ["host", "node"])
            .join(blocks, ["host", "node"], "left")
            .join(unshared, ["host", "node"], "left")
            .fillna({"repetition": 0.0})
        )
        trees = nodes.groupBy("host").agg(
            F.collect_list(F.struct(*nodes.drop("host").columns)).alias("nodes")
        )
        return snapshot_to_parquet(
            map_batches(trees, _compute_tree_weights, "key long, weight double")
        )


def _with_weights(pages: DataFrame, trees: DataFrame) -> DataFrame:
    """Add a ``weights`` map of only the page's own node keys, so row size does not grow with the host's tree."""
    pages = pages.withColumn("page", F.xxhash64("host", "html"))
    nodes = map_batches(
        pages.select("page", "host", "html"), _list_nodes, "page long, keys array<long>"
    )
    node_weights = lookup_join(
        nodes.select("page", F.explode("keys").alias("key")), trees, ["key"]
    )
    weight_map = F.map_from_entries(F.collect_set(F.struct("key", "weight")))
    return lookup_join(
        pages,
        node_weights.groupBy("page").agg(weight_map.alias("weights")),
        ["page"],
        "left",
    )


def _list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["html"], _MERGE_CHUNK_BYTES):
            pages = zip(
                decode_strings(batch["host"][row_slice]),
                decode_strings(batch["html"][row_slice]),
            )
            yield batch["page"][row_slice], [
                _node_keys(host, _distinct_nodes(Page(html))) for host, html in pages
            ]


def _distinct_nodes(page: Page) -> list[int]:
    return list({element.node for element in page.elements})


def _node_keys(host: str, nodes: Iterable[int]) -> np.ndarray:
    return np.fromiter(nodes, np.int64) ^ (xxh3_64_intdigest(host.encode()) >> 1)


def _merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pre-aggregate each chunk of pages by host and node into sums and layout, article and block counts."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["html"], _MERGE_CHUNK_BYTES):
            trees: dict[str, dict[int, _NodeAccumulator]] = {}
            for host, html in zip(
                batch["host"][row_slice].to_pylist(),
                decode_strings(batch["html"][row_slice]),
            ):
                _accumulate_page(trees.setdefault(host, {}), Page(html))
            yield list(
                zip(
                    *[
                        (host, *row)
                        for host, tree in trees.items()
                        for row in _tree_to_rows(tree)
                    ]
                )
            )


def _tree_to_rows(tree: dict[int, _NodeAccumulator]) -> Iterator[tuple]:
    """Yield one row per node. Single-page nodes include branch scores, in case no other chunk contains them."""
    branches = unshared_branches(
        Node(*acc.fields()) for acc in tree.values() if acc.pages == 1
    )
    for node, acc in tree.items():
        counts = [
            [*counter.items()] for counter in (acc.layouts, acc.articles, acc.blocks)
        ]
        yield *acc.fields(), *counts, branches.get(node)


class _NodeAccumulator:
    """Statistics for one style tree node, accumulated across pages."""

    def __init__(self, path: tuple):
        self.path = path
        self.pages = self.chars = self.link_chars = self.branch_chars = 0
        self.page_chars = self.titled_pages = self.with_title = self.with_layout = 0
        self.layouts: Counter[int] = Counter()
        self.articles: Counter[int] = Counter()
        self.blocks: Counter[int] = Counter()

    def fields(self) -> tuple:
        return *self.path, *[getattr(self, name) for name in _SUM_COLUMNS]


def _accumulate_page(tree: dict[int, _NodeAccumulator], page: Page) -> None:
    root = page.elements[0]
    branch_chars = count_plain_chars(page)
    titled_elements = find_titled_elements(page)
    article_fingerprint = _fingerprint(article_key(page))
    for node, element in {element.node: element for element in page.elements}.items():
        if node not in tree:
            style = element.look
            tree[node] = _NodeAccumulator(
                (node, element.parent_node, style.excluded, style.suspect)
            )
        tree[node].pages += 1
        tree[node].page_chars += branch_chars[root]
        tree[node].titled_pages += root in titled_elements
        tree[node].articles[article_fingerprint] += 1
        tree[node].layouts[
            _fingerprint(" ".join([child.look.label for child in element.children]))
        ] += 1
    for node in {element.node for element in titled_elements}:
        tree[node].with_title += 1
    for node in {
        element.parent_node
        for element in page.elements[1:]
        if element.look.tag not in FLOW_TAGS
    }:
        tree[node].with_layout += 1
    for element, chars in branch_chars.items():
        tree[element.node].branch_chars += chars
    for element, text, link_chars in page.blocks:
        tree[element.node].chars += len(text)
        tree[element.node].link_chars += link_chars
    for node, text in {(block.element.node, block.text) for block in page.blocks}:
        tree[node].blocks[_fingerprint(text)] += 1


def _fingerprint(text: str) -> int:
    digest = xxh3_64_intdigest(text.encode()) >> (_LENGTH_BITS + 1)
    return (digest << _LENGTH_BITS) | min(len(text), (1 << _LENGTH_BITS) - 1)


def _compute_tree_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for host, nodes in zip(decode_strings(batch["host"]), batch["nodes"]):
            weights = compute_branch_weights(
                _build_node(**node.as_py()) for node in nodes.values
            )
            yield _node_keys(host, weights), list(weights.values())


def _build_node(unshared: dict | None, **fields: float) -> Node:
    return Node(**fields, unshared=unshared and Branch(**unshared))


def _clean_pages(
    batches: Iterator[pa.RecordBatch], trees: Broadcast | None = None
) -> Iterator[Columns]:
    """Extract each page's main text using the broadcast ``trees`` if given, or else its ``weights`` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["html"], _MERGE_CHUNK_BYTES):
            chunk, texts = batch[row_slice], []
            for row, (host, html) in enumerate(
                zip(chunk["host"].to_pylist(), decode_strings(chunk["html"]))
            ):
                page, weights = Page(html), {}
                if host is not None:
                    nodes = _distinct_nodes(page)
                    keys = _node_keys(host, nodes)
                    weights_by_key = (
                        _lookup_weights(keys, *trees.value)
                        if trees
                        else dict(chunk["weights"][row].as_py() or [])
                    )
                    weights = {
                        node: weights_by_key[key]
                        for node, key in zip(nodes, keys.tolist())
                        if key in weights_by_key
                    }
                    if len(weights) < len(nodes):
                        weights = _single_page_weights(page) | weights
                texts.append(select_main_text(page, weights))
            yield chunk["page_id"], chunk["url"], texts


def _lookup_weights(
    lookup_keys: np.ndarray, sorted_keys: np.ndarray, weights: np.ndarray
) -> dict[int, float]:
    indices = np.searchsorted(sorted_keys, lookup_keys)
    indices = indices[indices < np.searchsorted(sorted_keys, lookup_keys, "right")]
    return dict(zip(sorted_keys[indices].tolist(), weights[indices].tolist()))


def _single_page_weights(page: Page) -> dict[int, float]:
    tree: dict[int, _NodeAccumulator] = {}
    _accumulate_page(tree, page)
    return compute_branch_weights(Node(*acc.fields()) for acc in tree.values())
