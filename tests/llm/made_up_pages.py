"""Synthetic web pages with random layouts and known article content."""

from __future__ import annotations

from random import Random

from tests.llm.support import generate_prose

# How a page labels its containers: semantic tags, descriptive or random classes, or not at all.
MARKUP_STYLES = ("elements", "classes", "meaningless", "none")


class SyntheticPage:
    """A generated page: its ``html`` and the expected text ``blocks`` of its article."""

    def __init__(self, seed: int, markup_style: str):
        self._random = Random(seed)
        self._marking = markup_style
        self.blocks: list[str] = []
        main_html = self._article() + self._some(
            self._comments(), self._teasers(), self._sidebar()
        )
        cookie_banner = self._box(
            "div", "cookie", f"<p>{self._text(20, 40)}</p><button>ok</button>"
        )
        self.html = (
            self._some(cookie_banner)
            + self._box("header", "header", self._box("nav", "menu", self._links(7)))
            + self._perhaps_in("main", "container", main_html)
            + self._box(
                "footer", "footer", f"<p>{self._text(8, 25)}</p>{self._links(3)}"
            )
        )

    def _article(self) -> str:
        def build_section() -> str:
            return self._box(
                "section", "part", self._block("h2", 2, 5) + self._block("p", 15, 120)
            )

        headline = self._block("h1", 4, 9)
        has_sections = self._chance()
        parts = range(self._random.choice([1, 2, 3, 5, 9]))
        body = "".join(
            build_section() if has_sections else self._block("p", 15, 120)
            for _ in parts
        )
        if self._chance():
            body += (
                "<ul>" + "".join(self._block("li", 2, 9) for _ in range(4)) + "</ul>"
            )
        headline = self._perhaps_in("header", "entry-header", headline)
        return self._box(
            "article", "post", headline + self._perhaps_in("div", "content", body)
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            comment_html = (
                f"<a href=/reader>{self._text(1, 2)}</a><p>{self._text(8, 60)}</p>"
            )
            return self._box("article", "comment", comment_html)

        thread = "".join(build_comment() for _ in range(self._random.randint(1, 8)))
        return self._box("section", "comments", f"<h3>{self._text(1, 2)}</h3>{thread}")

    def _teasers(self) -> str:
        def build_teaser() -> str:
            teaser_html = f"<h3><a href=/more>{self._text(4, 8)}</a></h3><p>{self._text(10, 25)}</p>"
            return self._box("article", "card", teaser_html)

        return self._box(
            "section", "related", "".join(build_teaser() for _ in range(4))
        )

    def _sidebar(self) -> str:
        about_html = f"<h3>{self._text(1, 3)}</h3><p>{self._text(15, 40)}</p>"
        return self._box("aside", "sidebar", about_html + self._links(5))

    def _box(self, tag: str, css_class: str, inner_html: str) -> str:
        random_class = f"c{self._random.randrange(10**6)}"
        css_class = {"meaningless": random_class, "none": ""}.get(
            self._marking, css_class
        )
        tag = tag if self._marking == "elements" else "div"
        return f"<{tag} class='{css_class}'>{inner_html}</{tag}>"

    def _perhaps_in(self, tag: str, css_class: str, inner_html: str) -> str:
        return self._box(tag, css_class, inner_html) if self._chance() else inner_html

    def _some(self, *fragments: str) -> str:
        return "".join(fragment for fragment in fragments if self._chance())

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        self.blocks.append(self._text(min_words, max_words))
        return f"<{tag}>{self.blocks[-1]}</{tag}>"

    def _links(self, count: int) -> str:
        items = (f"<li><a href=/{i}>{self._text(1, 3)}</a></li>" for i in range(count))
        return f"<ul>{''.join(items)}</ul>"

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            generate_prose(
                self._random, self._random.randint(min_words, max_words)
            ).split()
        )

    def _chance(self) -> bool:
        return self._random.random() < 0.4
