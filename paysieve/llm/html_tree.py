"""Parse an HTML page into a tree of visible block elements and text nodes."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by layout and parsing behavior, following the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr
    picture q rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": (["a"], ["td", "th"]),
    "li": (["li"], ["ul", "ol", "menu"]),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    "tr": (["tr"], ["table"]),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block element, or a text node if ``tag`` is empty.

    Nodes are stored in document order and reference each other by list index. A node's subtree
    spans from its own index to ``end`` (exclusive). All counts include descendants.
    """

    tag: str
    parent: int
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into a list of nodes, body first. Handles malformed or deeply nested input."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    nodes = builder.nodes
    for index in reversed(range(len(nodes))):
        node = nodes[index]
        node.end = max(node.end, index + 1)
        if index:
            parent = nodes[node.parent]
            parent.end = max(parent.end, node.end)
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + bool(node.tag)
            parent.link_tags += node.link_tags
    return nodes


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the state that applies to its text."""

    tag: str
    block: int
    unseen: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    """Builds the node list. Formatting tags like ``<b>`` neither split text nor count as tags."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", parent=0)]
        self._open = [_OpenElement("body", 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS or tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].unseen:
                self._end_run()
                self.nodes[self._open[-1].block].tags += 1
            return
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if is_block and self._depths["p"]:
            self._end_innermost(["p"], _SKIPPED_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end_innermost(*_IMPLICIT_CLOSE_RULES[tag])
        attributes = {name: value or "" for name, value in attrs}
        _, block_index, is_hidden, in_link = self._open[-1]
        is_hidden = is_hidden or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if is_block and not is_hidden:
            self._end_run()
            self.nodes.append(Node(tag, block_index, attributes))
            block_index = len(self.nodes) - 1
        elif tag == "a" and "href" in attributes and not is_hidden:
            in_link = True
            self._links += 1
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, block_index, is_hidden, in_link))

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE_TAGS and self._depths[tag]:
            depth = self._depths[tag][-1]
            if self._open[depth].block != self._open[-1].block:
                return
        self._end_innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag], [])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._run.append(data)
            if self._open[-1].linked:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment, as browsers do. The base method raises on most such input."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # Drop a truncated trailing tag or comment, which would otherwise be emitted as text.
        if re.match("<[!/?a-zA-Z]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_run()

    def _end_innermost(self, tags, boundary_tags) -> None:
        depth = self._innermost(tags)
        if depth > self._innermost(boundary_tags):
            if self._open[depth - 1].block != self._open[-1].block:
                self._end_run()
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            node = Node(
                "", self._open[-1].block, text=text, chars=len(text), tags=self._links
            )
            node.link_chars, node.link_tags = self._link_chars, self._links
            self.nodes.append(node)
        self._run, self._link_chars, self._links = [], 0, 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
