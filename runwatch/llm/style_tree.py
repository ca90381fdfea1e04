"""Boilerplate removal using a per-host site style tree (Yi, Liu and Li, KDD 2003).

The tree merges the DOM trees of a host's pages. A node's importance measures how much it varies across
pages. *Presentation* importance is the entropy of its child layouts, and *content* importance is one minus
the entropy of its texts' distribution over pages. Both use the number of pages containing the node as the
log base, so they range from 0 (fixed template) to 1 (different on every page), even when those pages are
a small fraction of the host.

Entropy alone cannot distinguish rotating ads or user comments from the article, because they also differ
on every page. Three additional signals therefore lower a branch's importance: link text, markup that
identifies it as boilerplate, and being a sibling of the branch that holds most of the important text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from runwatch.llm.dom import FLOW_TAGS, HEADING_TAGS, Element, Page

MIN_IMPORTANCE = 0.4

# Per-layout decay factor for the weight of the children's importance relative to the node's own.
ATTENUATION = 0.9

# Minimum log base for entropies, so that two pages alone are never treated as a template.
MIN_PAGES = 4

# Share of the important text among siblings needed to be the main branch; lower if it contains the title.
MAIN_SHARE = 0.7
MAIN_SHARE_WITH_TITLE = 0.4
# A branch with the title and this much text is a full article, not just a lead, even next to a long comment thread.
MIN_BODY_CHARS = 600

# Share of page text at which an element with a suspect name counts as a page wrapper; lower if it contains the title.
WRAPPER_SHARE = 0.9
WRAPPER_SHARE_WITH_TITLE = 0.5

_ARTICLE_TAGS = ("article", "main")
_TITLE_TAGS = ("h1", "h2")
_PLAIN_TEXT_TAGS = HEADING_TAGS | {"p"}


class Branch(NamedTuple):
    """A branch's contribution to its parent. Fields aggregate by sum, except ``peak`` importance, which uses max."""

    chars: int
    important_chars: float
    mass: float
    peak: float


@dataclass(slots=True)
class Node:
    """Statistics for one DOM path, aggregated over a host's pages.

    ``layout_entropy`` is in nats. ``repetition`` is the sum, over the ``chars`` of the node's own text,
    of the log of the number of pages with the same block at this path. ``branch_chars`` is the sum of
    :func:`count_plain_chars`. ``article_entropy`` is the entropy of the pages' :func:`article_key`, so it
    is 0 for duplicates. ``unshared`` aggregates the children that appear on only one page. The defaults
    describe a single page.

    The node appears on ``pages`` pages, which total ``page_chars`` characters and of which ``titled_pages``
    have a title. It contains that title on ``with_title`` pages, and more than running text on ``with_layout``.
    """

    node: int
    parent: int | None
    excluded: bool
    suspect: bool
    pages: int
    chars: int
    link_chars: int
    branch_chars: int
    page_chars: int
    titled_pages: int
    with_title: int
    with_layout: int
    layouts: int = 1
    layout_entropy: float = 0.0
    article_entropy: float = 0.0
    repetition: float = 0.0
    unshared: Branch | None = None


def count_plain_chars(page: Page) -> dict[Element, int]:
    """Count the characters in each element's subtree, ignoring links and excluded elements."""
    char_counts = _count_own_plain_chars(page)
    for element in reversed(page.elements):
        char_counts[element] = (
            0
            if element.look.excluded
            else char_counts[element] + sum(map(char_counts.get, element.children))
        )
    return char_counts


def find_titled_elements(page: Page) -> set[Element]:
    """Return all ``h1`` and ``main`` elements and their ancestors, stopping at excluded elements."""
    titled = set()
    for element in reversed(page.elements):
        style = element.look
        if not style.excluded and (
            style.tag in ("h1", "main") or not titled.isdisjoint(element.children)
        ):
            titled.add(element)
    return titled


def article_key(page: Page) -> str:
    """Build a key from the headings and markup-selected main text, so duplicate pages match even if their ads differ."""
    headings = [
        block.text for block in page.blocks if block.element.look.tag in HEADING_TAGS
    ]
    return "\n".join([*headings, select_main_text(page, {})]) or "\n".join(
        block.text for block in page.blocks
    )


def compute_branch_weights(nodes: Iterable[Node]) -> dict[int, float]:
    """Return the importance-weighted characters per page for each node's branch, or 0 if the branch is noise."""
    sorted_nodes = _topological_sort(nodes)
    branches = _score_branches(sorted_nodes, sorted_nodes[0].pages)
    # If all pages have the same text, repetition cannot distinguish template from content.
    if not branches[0].mass:
        branches = _score_branches(sorted_nodes, math.inf, math.inf)
    return {
        n.node: round(branches[n.node].mass / n.pages, 6) if n.node in branches else 0.0
        for n in sorted_nodes
    }


def unshared_branches(nodes: Iterable[Node]) -> dict[int, Branch]:
    """Score the branches of single-page nodes, skipping boilerplate. The scores are independent of other pages."""
    return _score_branches(_topological_sort(nodes), 1)


def select_main_text(page: Page, site_weights: Mapping[int, float]) -> str:
    """Extract the non-noise text of the page's main branch. Nodes without a site weight fall back to markup rules."""
    weights: dict[Element, float] = _count_own_plain_chars(page)
    for element in reversed(page.elements):
        style = element.look
        subtree_weight = weights[element] + sum(
            weights[child] for child in element.children
        )
        weights[element] = subtree_weight and site_weights.get(
            element.node, 0.0 if style.excluded or style.suspect else subtree_weight
        )

    main = page.elements[0]
    title_path = _path_to_title(page, weights)
    while main_child := _find_main_child(main, weights, title_path):
        main = main_child
    selected = [main]
    for element in selected:
        # Keep an article's plain headings and paragraphs even if they repeat, e.g. "Summary" or on duplicate pages.
        plain_tags = _PLAIN_TEXT_TAGS if element.look.tag == "article" else ()
        selected += [
            c
            for c in element.children
            if weights[c] or site_weights.get(c.node) or c.look.label in plain_tags
        ]
    selected = set(selected)
    return "\n\n".join(block.text for block in page.blocks if block.element in selected)


def _count_own_plain_chars(page: Page) -> dict[Element, int]:
    char_counts = dict.fromkeys(page.elements, 0)
    for block in page.blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    return char_counts


def _is_boilerplate(node: Node) -> bool:
    """Return whether markup flags the node as boilerplate. A page-wrapping ``form`` or ``div.has-sidebar`` is exempt."""
    if node.with_title:
        wraps_page = node.branch_chars >= WRAPPER_SHARE_WITH_TITLE * node.page_chars
    else:
        wraps_page = (
            node.with_layout
            and not node.titled_pages
            and node.branch_chars >= WRAPPER_SHARE * node.page_chars
        )
    return node.excluded or (node.suspect and not wraps_page)


def _topological_sort(nodes: Iterable[Node]) -> list[Node]:
    """Sort the nodes of one or more trees so that parents precede their children."""
    nodes_by_id = {
        node.node: node for node in sorted(nodes, key=lambda node: node.node)
    }
    children: dict[int | None, list[Node]] = {}
    for node in nodes_by_id.values():
        children.setdefault(
            node.parent if node.parent in nodes_by_id else None, []
        ).append(node)
    sorted_nodes = children.pop(None, [])
    for node in sorted_nodes:
        sorted_nodes += children.pop(node.node, [])
    return sorted_nodes


def _score_branches(
    sorted_nodes: list[Node], host_pages: float, min_pages: float = MIN_PAGES
) -> dict[int, Branch]:
    """Score all non-boilerplate branches. A branch is noise if none of its nodes reaches ``MIN_IMPORTANCE``."""
    branches: dict[int, Branch] = {}
    branches_by_parent = {
        node.node: [node.unshared] for node in sorted_nodes if node.unshared
    }
    for node in reversed(sorted_nodes):
        children = branches_by_parent.pop(node.node, [])
        if _is_boilerplate(node):
            continue
        content_score = node.chars and (
            1 - _repetition_score(node, host_pages, min_pages)
        ) * (1 - node.link_chars / node.chars)
        total_chars = node.chars + sum(child.chars for child in children)
        own_mass = content_score * node.chars
        weighted_chars = own_mass + sum(child.important_chars for child in children)
        content_weight = ATTENUATION**node.layouts if children else 1.0
        presentation_score = node.layout_entropy / math.log(max(node.pages, min_pages))
        importance = (
            1 - content_weight
        ) * presentation_score + content_weight * weighted_chars / max(total_chars, 1)

        peak = max(importance, content_score, *[child.peak for child in children])
        mass = (
            0.0
            if peak < MIN_IMPORTANCE
            else own_mass + sum(child.mass for child in children)
        )
        branches[node.node] = Branch(total_chars, importance * total_chars, mass, peak)
        branches_by_parent.setdefault(node.parent, []).append(branches[node.node])
    return branches


def _repetition_score(node: Node, host_pages: float, min_pages: float) -> float:
    """Score from 0 to 1 how much the node's text repeats, host-wide or across the distinct articles on its own pages.

    The latter discounts duplicate pages. Otherwise a quote unique to one heavily duplicated article would be dropped.
    """
    mean_repetition = node.repetition / node.chars
    duplicate_repetition = math.log(node.pages) - node.article_entropy
    local_score = (mean_repetition - duplicate_repetition) / max(
        node.article_entropy, math.log(min_pages)
    )
    return min(
        max(mean_repetition / math.log(max(host_pages, min_pages)), local_score), 1.0
    )


def _path_to_title(page: Page, weights: Mapping[Element, float]) -> dict[Element, bool]:
    """Map the title and each ancestor to whether its path down to the title includes an ``article`` or ``main``.

    The title is the first of the highest-level headings that have not been pruned.
    """
    parents: dict[Element, Element | None] = {page.elements[0]: None}
    headings = []
    for element in page.elements:
        if element in parents:
            parents.update(
                (child, element) for child in element.children if weights[child]
            )
            if element.look.tag in _TITLE_TAGS:
                headings.append(element)

    path, in_article = {}, False
    element = min(headings, key=lambda heading: heading.look.tag, default=None)
    while element:
        in_article = path[element] = in_article or element.look.tag in _ARTICLE_TAGS
        element = parents[element]
    return path


def _find_main_child(
    parent: Element,
    weights: Mapping[Element, float],
    title_path: Mapping[Element, bool],
) -> Element | None:
    """Return the child that contains the entire article, or None."""
    candidates = [child for child in parent.children if weights[child]]
    best = max(
        candidates,
        key=lambda child: (child in title_path, weights[child]),
        default=None,
    )
    if best is None or best.look.tag in FLOW_TAGS or parent.look.tag == "article":
        return None
    siblings = [child for child in candidates if child is not best]
    # A sibling with the same label, such as a second section, continues the same text.
    if any(
        child.look.label == best.look.label and best.look.tag in ("article", "section")
        for child in siblings
    ):
        return None
    if title_path.get(best):
        return best
    if any(child.look.tag in FLOW_TAGS for child in siblings):
        return None
    share = weights[best] / sum(weights[child] for child in candidates)
    has_body = best in title_path and (
        share >= MAIN_SHARE_WITH_TITLE or weights[best] >= MIN_BODY_CHARS
    )
    return best if has_body or share >= MAIN_SHARE else None
