"""Tests for main text extraction on synthetic HTML pages, some deliberately malformed."""

import html
import math
import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from criticlens.llm import queries
from criticlens.llm.extraction import extract_main_text
from criticlens.llm.kernels.density import Subtree, main_text
from tests.llm.support import generate_prose, table, with_conflicting_columns

BLOCKS = ["A title", *(generate_prose(n, 40 + 20 * n) for n in range(4))]
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>{''.join(PARAGRAPHS)}"
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
COMMENTS_HTML = "".join(
    f"<article><p>{generate_prose(50 + n, 150)}</p></article>" for n in range(6)
)
MALFORMED_HTML_FRAGMENTS = (
    "<p> </p> <a> </div> <div> <![x <!-- < & &#0; x <td> <li>".split()
)
LAYOUTS = {
    "unlabelled": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>© Us <a>Terms</a></div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a>Top</a> | <a>Help</a></table>",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><div id="userComments">{COMMENTS_HTML}</div>',
    "wrapped": f'<form><div class="has-sidebar">{ARTICLE_HTML}<aside>{generate_prose(9, 50)}</aside></div></form>',
    "inside": (
        f"<header><h1>Site</h1></header><article><header><h1>{BLOCKS[0]}</h1></header>"
        f'{PARAGRAPHS[0]}<div class="ad-slot">Buy</div><p hidden>No</p><ul>{NAV_LINKS_HTML}</ul>'
        f'<script>"</p>"</script><!-- x --><div>{"".join(PARAGRAPHS[1:])}</div></article>'
    ),
    "split": (
        f"<ul>{NAV_LINKS_HTML}</ul><h1>{BLOCKS[0]}</h1><div>{''.join(PARAGRAPHS[:2])}</div>"
        f"<div><a>One</a> <a>Two</a></div><div>{''.join(PARAGRAPHS[2:])}</div>"
    ),
    "unlabelled notices": (
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{generate_prose(7, 14)}</div><div>{ARTICLE_HTML}</div>"
        f"<div>© Us. {generate_prose(8, 10)}</div>"
    ),
    "attributes": f'<div class="no-ads">{ARTICLE_HTML}</div><div class="comments">{COMMENTS_HTML}</div>',
    "broken notice": f'<article>{ARTICLE_HTML}<p class="notice">We use<br>cookies</p></article>',
    "cut off": f"<nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML.replace('</p>', '')}<a href='",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_decodes_character_references_and_normalises_whitespace():
    page = "<article><p> a &amp;lt;\n b<b>o</b>ld&nbsp;&#x1F634; <a>link</a><br>next<ul><li>x</ul>y"
    assert main_text(page) == "a &lt; bold 😴 link\nnext\nx\ny"


def test_decodes_character_references_with_thousands_of_digits():
    zeros, nines = "0" * 5000, "9" * 5000
    page = f'<p title="&#{nines};">&#{zeros}65; &#{zeros}1114109; &#{zeros}; &#{nines};</p>'
    assert main_text(page) == "A \U0010fffd \ufffd \ufffd"


def test_density_matches_published_formula():
    node = Subtree(chars=200, link_chars=20, tags=5, link_tags=2)
    body = Subtree(1000, 300)
    expected = 40 * math.log(
        200 / 20 * 5 / 2, math.log(200 / 180 * 20 + 0.3 * 200 + math.e)
    )
    assert node.density(body) == pytest.approx(expected)


@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_parser_handles_malformed_html(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_handles_edge_case_pages(spark):
    expected = {None: "", "": "", "bare": "bare", f"<nav>{NAV_LINKS_HTML}</nav>": ""}
    expected["<div>" * 50_000 + "deep"] = "deep"
    expected["<p><b>word" * 20_000] = "\n".join(["word"] * 20_000)
    pages_df = table(spark, "pages", [(None, None, page) for page in expected] * 2)
    actual = extract_main_text(with_conflicting_columns(pages_df)).collect()
    assert (
        len(actual) == 2 * len(expected)
        and {row.html: row.text for row in actual} == expected
    )
    assert extract_main_text(table(spark, "pages", [])).isEmpty()


def test_page_texts_returns_article_for_each_page(spark, data_dir):
    expected = set()
    for page_id, url, page in pd.read_parquet(f"{data_dir}/pages.parquet").values:
        text_nodes = re.split(
            "<[^>]+>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(x).split()) for x in text_nodes if x.strip()
        )
        expected.add((page_id, url, text, len(text)))
    assert set(queries.page_texts(spark, data_dir).collect()) == expected
