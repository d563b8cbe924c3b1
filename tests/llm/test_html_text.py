"""Test main-text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import queries
from paysieve.llm.html_text import extract_main_text, extract_page_text
from paysieve.sources.parquet import read_table
from tests.llm.made_up_pages import MARKUP_STYLES, SyntheticPage
from tests.llm.support import generate_prose, with_extra_columns
from tests.support import data_dir, collect_dicts, table, collect_tuples

TEXTS = [
    " ".join(generate_prose(Random(seed), n_words).split())
    for seed, n_words in enumerate([70, 3, 90, 50])
]
PARAGRAPHS = [f"<p>{text}</p>" for text in TEXTS]
STORY = "<h1>Title</h1>" + "".join(PARAGRAPHS)
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(8)) + "</ul>"
)
COOKIE_NOTICE = (
    "This site keeps small files on your device. By staying, you agree to that."
)
COMMENTS = (
    f"<div><a href='/me'>A reader</a><p>{generate_prose(Random(9), 200)}</p></div>" * 4
)

LAYOUTS = {
    "marked": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article>"
    f"<aside>{COMMENTS}</aside><footer>{COOKIE_NOTICE}</footer>",
    "unmarked": f"<div>{LINKS}</div><div>{COOKIE_NOTICE}</div><div><div>{STORY}</div><div>{LINKS}</div>"
    f"</div><div><p>{COOKIE_NOTICE}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>{COOKIE_NOTICE}</table>",
    "long comments": f"<div class=post>{STORY}</div><div id=readerComments>{COMMENTS}</div>",
    "compound names": f"<div>{STORY}<p class=cookiebar>{COOKIE_NOTICE}<p id=adbox2>{COOKIE_NOTICE}</p>"
    f"<ol class=commentlist>{COMMENTS}</ol></div>",
    "unmarked comments": f"{LINKS}<div><div class=q1>{STORY}</div><div>{COMMENTS}</div></div>",
    "unlike parts": f"{LINKS}<div><h1>Title</h1><div class=q1>{''.join(PARAGRAPHS[:2])}</div>"
    f"<div class=q2>{''.join(PARAGRAPHS[2:])}</div></div><div>{''.join(PARAGRAPHS[:2])}</div>",
    "comments inside": f"<article>{STORY}<section class=comments>{COMMENTS}</section></article>",
    "split": f"{LINKS}<h1>Title</h1><div class=part>{''.join(PARAGRAPHS[:3])}</div>"
    f"<div class=ad-slot>{COOKIE_NOTICE}</div><div class=part>{PARAGRAPHS[3]}</div>",
    "form around all": f"<form>{LINKS}<div class=has-sidebar>{STORY}</div></form>",
    "own header": f"<article><header><h1>Title</h1></header>{''.join(PARAGRAPHS)}{LINKS}"
    f"<form><p>{COOKIE_NOTICE}<button>Send</button></form></article>",
    "line breaks": f"{LINKS}<div><h1>Title</h1>{'<br><br>'.join(TEXTS)}</div><div>{COOKIE_NOTICE}</div>",
    "unclosed": f"{LINKS}<div><h1>Title</h2><p><b>{'<p>'.join(TEXTS)}<a href='x",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>a='</p>'</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body><!-- <p>gone</p> -->{LAYOUTS[layout]}"
    assert extract_page_text(page).split("\n") == ["Title", *TEXTS]


@pytest.mark.parametrize(
    ("marking", "least_share"), list(zip(MARKUP_STYLES, [1, 1, 0.97, 0.97]))
)
def test_exact_match_rate_on_random_layouts(marking, least_share):
    pages = [SyntheticPage(seed, marking) for seed in range(300)]
    exact_matches = sum(
        extract_page_text(page.html).split("\n") == page.blocks for page in pages
    )
    assert exact_matches >= least_share * len(pages)


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = """<article><h2> A &amp;lt;\n\tB </h2>
    <p>un<b>bro</b>ken <a href=/>link</a>&nbsp;&#x1F600;
    <script>x</script>tail <span hidden>secret</span></p><ul><li>one<li>two</ul>
    <p><a href=/>only a link</a></p><table><tr><td>left<td>right</table>loose</article>"""
    blocks = ["A &lt; B", "unbroken link \U0001f600 tail", "one", "two", "only a link"]
    assert extract_page_text(page).split("\n") == [*blocks, "left", "right", "loose"]


def test_long_list_is_extracted_with_enclosing_article():
    items = "".join(f"<li>{text}" for text in TEXTS * 5)
    page = f"{LINKS}<div><p>Intro<ol>{items}</ol></div>"
    assert extract_page_text(page).split("\n") == ["Intro", *TEXTS * 5]


@pytest.mark.parametrize(
    "page", ["", "<", LINKS, f"<nav>{LINKS}</nav><footer>{COOKIE_NOTICE}</footer>"]
)
def test_handles_pages_without_an_article(page):
    assert extract_page_text(page) == ("<" if page == "<" else "")


def test_handles_deeply_nested_and_very_long_pages():
    assert (
        extract_page_text("<div><span>" * 20_000 + "deep" + "</p></b>" * 20_000)
        == "deep"
    )
    assert extract_page_text("<p>again and again" * 50_000).count("\n") == 49_999


FRAGMENTS = """< > </ <! <![ <!-- --> <? & &# ; ' = x <p> </p> <div> </div> <a href=x> </a> <li>
<td> <table> <script> </script> <article> <nav> <main> <h1> <br/> <svg> </body>""".split()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "\n"]), max_size=25))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_extract_main_text_handles_edge_case_rows(spark):
    rows = [
        {"html": page} for page in (None, "", "<p>\U0001f600</p>", "<p>\U0001f600</p>")
    ]
    pages = with_extra_columns(table(spark, rows, "html STRING"), "text", "n_chars")
    extracted = extract_main_text(pages).select("text", "n_chars")
    assert sorted(collect_tuples(extracted)) == [("", 0)] * 2 + [("\U0001f600", 1)] * 2
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark):
    sample_dir = data_dir("sf0.01")
    pages = read_table(spark, sample_dir, "pages").select("page_id", "html")
    for row in collect_dicts(
        queries.page_texts(spark, sample_dir).join(pages, "page_id")
    ):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert row["text"] == "\n".join(filter(None, blocks))
