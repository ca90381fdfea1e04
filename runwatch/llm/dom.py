"""A lenient HTML parser that extracts block elements and the text between their tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Body text elements, which can occur any number of times in an article.
FLOW_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption address summary".split()
)
# Block elements that define the page layout.
CONTAINER_TAGS = frozenset(
    "div section article main header hgroup table thead tbody tfoot tr td th center details".split()
)
# Elements whose text is never part of an article.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label fieldset svg template object audio video".split()
)
# Elements whose content is neither markup nor page text.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
# Elements that have neither content nor an end tag.
VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sharing sidebar social sponsor
    sponsored subscribe widget
    """.split())

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_BLOCK_TAGS = FLOW_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | {"form"}
# Same-label sibling containers past this limit share one node, since they form a list rather than a layout.
_MAX_NUMBERED_SIBLINGS = 20

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_LINE_BREAK = re.compile(r"\s*<br[\s/>]", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HIDDEN_HINT = re.compile("hidden|none", re.IGNORECASE)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


class ElementStyle(NamedTuple):
    """An element's presentation style and boilerplate flags.

    ``excluded`` marks boilerplate tags and hidden elements. ``suspect`` marks forms and elements with a
    boilerplate keyword in their id, class or role.
    """

    tag: str
    label: str
    excluded: bool = False
    suspect: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``node`` is a hash of its path from the root, stable across pages with the same layout."""

    look: ElementStyle
    node: int
    parent_node: int | None
    children: list[Element] = field(default_factory=list)
    seen: Counter | None = None


class Block(NamedTuple):
    """Text delimited by block tags or double line breaks, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed page, with ``elements`` in pre-order and text ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements = [Element(ElementStyle("html", "html"), 0, None)]
        self.blocks: list[Block] = []
        self._open = list(self.elements)
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._hiding: list[str] = []

        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            is_end, tag, attributes = markup.groups()
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
                if is_end:
                    self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
                else:
                    self._start(tag, attributes)
            elif tag == "hr" or (tag == "br" and _LINE_BREAK.match(html, position)):
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
            elif tag in RAW_TEXT_TAGS and not is_end:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag and tag not in VOID:
                self._inline(tag, bool(is_end), attributes)
        self._text(html[position:])
        self._end_block()

    def _inline(self, tag: str, is_end: bool, attributes: str) -> None:
        """Track open links and hidden inline elements. An unclosed hidden element ends with its block."""
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        matches_hidden_tag = self._hiding[-1:] == [tag]
        if is_end:
            if matches_hidden_tag:
                self._hiding.pop()
        elif matches_hidden_tag or (
            _HIDDEN_HINT.search(attributes)
            and _parse_element_style(tag, attributes).excluded
        ):
            self._hiding.append(tag)

    def _text(self, raw_text: str) -> None:
        if self._hiding:
            return
        self._pieces.append(unescape(raw_text))
        if self._in_link:
            self._link_chars += len(self._pieces[-1])

    def _end_block(self) -> None:
        self._hiding.clear()
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                # Wrap text directly inside a container in an implicit paragraph.
                element = (
                    self._open[-1]
                    if self._open[-1].look.tag in FLOW_TAGS
                    else self._add(_parse_element_style("p", ""))
                )
                self.blocks.append(
                    Block(element, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if self._open[-1].look.tag == "p" and tag not in BOILERPLATE_TAGS:
            self._close(("p",))
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            if self._innermost(tags_to_close) > self._innermost(boundary_tags):
                self._close(tags_to_close)
        if tag == "svg" and attributes.endswith("/"):
            return

        style = _parse_element_style(tag, attributes)
        if tag == "header" and not self._innermost(("article", "main")):
            style = style._replace(excluded=True)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(self._add(style))

    def _add(self, style: ElementStyle) -> Element:
        """Append a child to the current open element and return it.

        Same-label containers are distinguished by position, while same-label flow elements share a node.
        """
        parent, path_segment = self._open[-1], style.label
        if style.tag not in FLOW_TAGS:
            parent.seen = parent.seen or Counter()
            parent.seen[path_segment] += 1
            path_segment = f"{path_segment} {min(parent.seen[path_segment], _MAX_NUMBERED_SIBLINGS)}"
        element = Element(
            style,
            xxh3_64_intdigest(path_segment.encode(), parent.node) >> 1,
            parent.node,
        )
        parent.children.append(element)
        self.elements.append(element)
        return element

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags: Iterable[str]) -> None:
        """Close the innermost element matching ``tags`` and its descendants. Unmatched end tags are ignored."""
        if depth := self._innermost(tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().look.tag].pop()
            self._in_link = False


@lru_cache(maxsize=1 << 14)
def _parse_element_style(tag: str, attributes: str) -> ElementStyle:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Strip digits (e.g. post-1234), which vary between pages that share a layout.
    names = re.sub(
        r"\d+", "", " ".join(values.get(name, "") for name in ("id", "class", "role"))
    )
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)
    }
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    label = ".".join([tag, *sorted(set(names.split()))])
    return ElementStyle(
        tag,
        label,
        tag in BOILERPLATE_TAGS or bool(hidden),
        tag == "form" or bool(words & BOILERPLATE_KEYWORDS),
    )
