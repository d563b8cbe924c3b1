"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links. Each node gets a density score on that basis,
and the node with the highest sum of child densities contains the article. The minimum density on
the path from that node to the body is the threshold for including other parts of the page.

Density cannot distinguish an article from a long comment or notice, so markup is used as well:
boilerplate such as navigation, adverts and comments is excluded, an element marked as an article
is selected in full, and text in the same container as the headline gets a higher weight.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame

from paysieve.llm.columns import make_scalar_udf, sanitize_text, with_struct_fields
from paysieve.llm.html_tree import HEADING_TAGS, Node, parse_page

# Boilerplate is detected by tag, by ARIA role, and by keywords in class names and ids.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_PATTERN = re.compile(
    r"""\b(?:ads?|advert\w*|alert|aside|banner|breadcrumbs?|comments?|consent|cookies?|copyright
    |disqus|foot|footer|gdpr|header|login|masthead|menu|modal|nav|navigation|newsletter|notice
    |pagination|popup|promo|related|replies|reply|share|sharing|side|signup|social|sponsor\w*
    |subscribe|teaser|toolbar|topbar|widget|(?:main|side|site|sub|top)(?:footer|header|menu|nav)
    )(?:area|bar|box|links|list|slot|wrap)?\b""",
    re.VERBOSE,
)
# Class names that describe an element's state or topic rather than its purpose.
_QUALIFIER_PATTERN = re.compile(r"\b(?:category|tag|has|is|no|with|without)[-_]\S*")
_ARTICLE_HEADER_PATTERN = re.compile(r"(?:article|entry|post|story)[-_]*header")
# Content elements, as opposed to layout containers.
_CONTENT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre table tbody tfoot thead tr ul".split()
)

# Without this floor, density would not grow with text length on a page with no links.
_MIN_PAGE_LINK_RATIO = 0.1
_MAX_LINK_RATIO = 2 / 3
_MIN_DENSITY_SUM_RATIO = 0.4
_HEADLINED_WEIGHT = 4


def extract_main_text(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main ``text`` of each full page and its length in code points, ``n_chars``.

    Blocks are trimmed and joined by newlines in document order, with character references decoded
    and whitespace collapsed; ``<br>`` ends a block. The text is empty if the page is null, empty
    or has only links and boilerplate. Density ties go to the first node. Duplicate rows are
    preserved, and empty input produces empty output.
    """

    def extract(page: str) -> tuple[str, int]:
        text = extract_page_text(page)
        return text, len(text)

    return with_struct_fields(
        df,
        make_scalar_udf(extract, "text string, n_chars long")(sanitize_text(html_col)),
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = _Page(parse_page(html))
    return "\n".join(text for root in page.content_roots() for text in page.texts(root))


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled up when the node has few links relative to its page."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    page_link_ratio = max(body.link_chars / body.chars, _MIN_PAGE_LINK_RATIO)
    base = math.log(
        node.chars / non_link_chars * node.link_chars
        + page_link_ratio * node.chars
        + math.e
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    return node.chars / tags * math.log(inverse_link_ratio, base)


class _Page:
    """A page's nodes and their densities. Nodes are referenced by index."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.furniture = _flag_boilerplate(nodes)
        self.density = [composite_density(node, nodes[0]) for node in nodes]
        self.density_sum = [0.0] * len(nodes)
        self.headlines = [
            idx
            for idx, node in enumerate(nodes)
            if node.tag == "h1" and not node.link_chars and not self.furniture[idx]
        ]
        self.stories = set(map(self._box_with_more_text, self.headlines))
        under_headline = [False] * len(nodes)
        for idx, node in enumerate(nodes[1:], 1):
            # The body spans the whole page, so only its text and content children share a headline.
            shares_headline = (
                bool(node.parent) or not node.tag or node.tag in _CONTENT_TAGS
            )
            under_headline[idx] = under_headline[node.parent] or (
                node.parent in self.stories and shares_headline
            )
            if not self.furniture[idx]:
                weight = (
                    _HEADLINED_WEIGHT
                    if under_headline[idx] and node.tag not in HEADING_TAGS
                    else 1
                )
                self.density_sum[node.parent] += weight * self.density[idx]

    def content_roots(self) -> list[int]:
        """Return the root indices of the article's subtrees, in document order."""
        candidates = [
            idx for idx, node in enumerate(self.nodes) if not _is_link_list(node)
        ]
        path = [max(candidates, key=self.density_sum.__getitem__, default=0)]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        containers = [idx for idx in path if self.nodes[idx].tag not in _CONTENT_TAGS]
        articles = [idx for idx in containers if _is_article(self.nodes[idx])]
        roots = articles[:1] or sorted(
            [containers[0], *self._further_parts(containers[0], path)]
        )
        return [*self._headline(roots), *roots]

    def texts(self, root: int) -> Iterator[str]:
        """Yield the text blocks in a subtree, skipping boilerplate and link lists."""
        idx = root
        while idx < self.nodes[root].end:
            node = self.nodes[idx]
            if self.furniture[idx] or _is_link_list(node):
                idx = node.end
                continue
            if node.text:
                yield node.text
            idx += 1

    def _further_parts(self, main_idx: int, path: list[int]) -> Iterator[int]:
        """Yield additional article subtrees outside the main container.

        Each root and its ancestors must meet the density threshold. It must also either continue
        the main container, or share its headline and be large or start with a heading.
        """
        threshold = min(self.density[idx] for idx in path)
        headline_root = next(filter(self._has_headline, path), 0)
        ancestors, idx = set(path), 1
        while idx < len(self.nodes):
            node = self.nodes[idx]
            is_skipped = (
                idx == main_idx or self.furniture[idx] or self.density[idx] < threshold
            )
            is_large = (
                self.density_sum[idx]
                >= _MIN_DENSITY_SUM_RATIO * self.density_sum[path[0]]
            )
            is_section = (
                node.tags > 1
                and node.parent in ancestors
                and node.parent >= headline_root
            )
            is_major_section = is_section and (
                is_large or (headline_root and self._is_chapter(idx))
            )
            is_continuation = (
                _is_article_continuation(node, self.nodes[main_idx]) or is_major_section
            )
            is_selected = not is_skipped and idx not in ancestors and is_continuation
            if is_selected:
                yield idx
            idx = node.end if is_skipped or is_selected else idx + 1

    def _box_with_more_text(self, headline_idx: int) -> int:
        container_idx = self.nodes[headline_idx].parent
        while (
            container_idx
            and self.nodes[container_idx].chars == self.nodes[headline_idx].chars
        ):
            container_idx = self.nodes[container_idx].parent
        return container_idx

    def _is_chapter(self, idx: int) -> bool:
        """Check for a leading heading and no links. The link check excludes teasers and comments."""
        node = self.nodes[idx]
        return (
            node.end > idx + 1
            and self.nodes[idx + 1].tag in HEADING_TAGS
            and not node.link_chars
        )

    def _has_headline(self, root: int) -> bool:
        return bisect_left(self.headlines, root) < bisect_left(
            self.headlines, self.nodes[root].end
        )

    def _headline(self, roots: list[int]) -> list[int]:
        """Return the nearest preceding headline if the article has none.

        Headlines are too short to be selected by density.
        """
        if any(map(self._has_headline, roots)):
            return []
        return [idx for idx in self.headlines if self.nodes[idx].end <= roots[0]][-1:]


def _flag_boilerplate(nodes: list[Node]) -> list[bool]:
    """Flag nodes marked as boilerplate, along with their descendants.

    Markers are ignored on page-level wrappers, such as a form around the whole page, and on the
    header that contains an article's own headline.
    """
    main_counts = list(accumulate((_is_main(node) for node in nodes), initial=0))
    headline_counts = list(accumulate((node.tag == "h1" for node in nodes), initial=0))
    non_link_chars = nodes[0].chars - nodes[0].link_chars
    is_boilerplate, in_article = [False], [False]
    for idx, node in enumerate(nodes[1:], 1):
        markers = _get_boilerplate_markers(node)
        has_headline = headline_counts[node.end] > headline_counts[idx]
        if markers == {"header"}:
            is_article_header = in_article[
                node.parent
            ] or _ARTICLE_HEADER_PATTERN.search(_get_class_and_id_text(node))
            is_exempt = has_headline and is_article_header
        else:
            is_exempt = (
                has_headline and 2 * (node.chars - node.link_chars) > non_link_chars
            )
        is_exempt = is_exempt or main_counts[node.end] > main_counts[idx]
        is_boilerplate.append(
            is_boilerplate[node.parent] or bool(markers and not is_exempt)
        )
        in_article.append(
            in_article[node.parent] or _is_article(node) or _is_main(node)
        )
    return is_boilerplate


def _get_boilerplate_markers(node: Node) -> set[str]:
    markers = {node.tag} & _BOILERPLATE_TAGS
    if node.attributes:
        markers |= _BOILERPLATE_ROLES.intersection(
            node.attributes.get("role", "").split()
        )
        words = re.sub(
            "[^a-z]", " ", _QUALIFIER_PATTERN.sub("", _get_class_and_id_text(node))
        )
        markers.update(_BOILERPLATE_PATTERN.findall(words))
    return markers


def _get_class_and_id_text(node: Node) -> str:
    """Return the lowercased class names and id, skipping heading ids as they repeat the text."""
    node_id = "" if node.tag in HEADING_TAGS else node.attributes.get("id", "")
    names = f"{node.attributes.get('class', '')} {node_id}"
    return re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()


def _is_main(node: Node) -> bool:
    return node.tag == "main" or node.attributes.get("role") == "main"


def _is_article(node: Node) -> bool:
    return node.tag == "article" or node.attributes.get("role") == "article"


def _is_link_list(node: Node) -> bool:
    """Return whether a node is mostly links. A single-link heading or paragraph is still content."""
    is_container = (
        node.tag and node.tag not in _CONTENT_TAGS and node.tag not in ("td", "th")
    )
    return node.link_chars > _MAX_LINK_RATIO * node.chars and bool(
        is_container or node.link_tags > 1
    )


def _is_article_continuation(node: Node, main_node: Node) -> bool:
    """Return whether a node looks like another section or sibling paragraph of ``main_node``."""
    css_class = node.attributes.get("class", "")
    if (node.tag, css_class) == (main_node.tag, main_node.attributes.get("class", "")):
        return bool(css_class) or (
            node.tag == "section" and node.parent == main_node.parent
        )
    return node.tag in _CONTENT_TAGS and node.parent == main_node.parent != 0
