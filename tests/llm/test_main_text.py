"""Tests for main text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import re
from collections import Counter
from itertools import chain

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import row_multiset, random_text, table
from ultralake.llm import jobs
from ultralake.llm.main_text import extract_main_text, main_text

FIRST = random_text(60, 1)
SECOND = random_text(50, 2)
THIRD = random_text(55, 3)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(12))
COMMENTS_HTML = f"<p>{random_text(200, 4)}</p>" * 3


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>© Example <a href=/>Terms</a></div>",
        f"<div>We use cookies on this site.</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy shoes</table>",
        f'<main><article>{ARTICLE_HTML}<div class="share-bar">Share</div></article></main>',
        f'<div>{ARTICLE_HTML}</div><section id="readerComments">{COMMENTS_HTML}</section>',
        f"<header><h1>Site</h1></header><article>{ARTICLE_HTML}<aside>{COMMENTS_HTML}</aside></article>",
        f'<form><div class="layout-sidebar"><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></div></form>',
        f"<div><h1>Title</h1><div><p>{FIRST}<p>Short.<p>{SECOND}</div></div><ul>{LINKS_HTML}</ul>",
        f"<article><header><h1>Title</h1></header>"
        f"<div>{FIRST}<br>Short.<br>{SECOND}</div></article>",
        f"<div><div>Title</div><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div></div>{LINKS_HTML}",
        f'<title>Site</title><script>s = "<p>x</p>"</script>{ARTICLE_HTML}<p hidden>Hidden<!-- open',
        f"<p>{THIRD}</p><article>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul></article>"
        f'<article class="comments">{COMMENTS_HTML}</article>',
        f"<main><h1>Title</h1><section><p>{FIRST}<p>Short.</section><p>{SECOND}</main>",
        f"<div><h2>Title</h2><table><tr><td><p>{FIRST}<p>Short.</table><ul><li>{SECOND}</ul></div>",
        f"<div><h1>Site</h1><ul>{LINKS_HTML}</ul><div>{ARTICLE_HTML.replace('h1', 'h2')}</div>© Site</div>",
    ],
    ids=range(15),
)
def test_extracts_article_from_various_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


def test_density_threshold_keeps_both_dense_subtrees_and_drops_links():
    subtrees = [
        f"<div><div><p>{text}</p><p>{THIRD}</p></div></div>" for text in (FIRST, SECOND)
    ]

    assert (
        main_text(f"<ul>{LINKS_HTML}</ul>".join(subtrees))
        == f"{FIRST}\n{THIRD}\n{SECOND}\n{THIRD}"
    )


def paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


@pytest.mark.parametrize("sizes", [(10, 4), (4, 10), (10, 4, 2), (3, 10, 1)])
def test_extracts_all_article_sections_regardless_of_size(sizes):
    section_lines = [
        [random_text(60, 100 * i + n) for n in range(size)]
        for i, size in enumerate(sizes)
    ]
    sections = "</section><section>".join(map(paragraphs, section_lines))
    page = f"<nav>{LINKS_HTML}</nav><main><section><h1>Title</h1>{sections}</section></main>"

    assert main_text(page).split("\n") == ["Title", *chain(*section_lines)]


def test_density_threshold_applies_recursively_to_sibling_subtree():
    lines = [random_text(60, n) for n in range(18)]
    first, second, third, last = map(
        paragraphs, (lines[:10], lines[10:14], lines[14:17], lines[17:])
    )
    page = f"<ul>{LINKS_HTML}</ul><div>{first}</div><div><div>{second}</div><div>{third}</div>{last}</div>"

    assert main_text(page).split("\n") == lines


@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize(
    "lead", [["Lead."], [FIRST], [FIRST, SECOND, THIRD] * 4], ids=range(3)
)
def test_keeps_body_outside_titled_article(tag, lead):
    body = [random_text(60, 10 + n) for n in range(8)]
    lead_html = f"<article><h1>Title</h1>{paragraphs(lead)}</article>"
    page = f"<nav>{LINKS_HTML}</nav>{lead_html}<{tag}>{paragraphs(body)}</{tag}>"

    assert main_text(page).split("\n") == ["Title", *lead, *body]


def test_keeps_denser_second_article_without_boilerplate_markers():
    page = f"<p>{THIRD}</p><article>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul></article><article>{COMMENTS_HTML}</article>"

    assert main_text(page) == ARTICLE_TEXT + f"\n{random_text(200, 4)}" * 3


def test_strips_inline_tags_decodes_entities_and_normalizes_whitespace():
    page = "<p> Caf&eacute; <b>au</b>\n\t<a href=/>lait</a>s &amp;amp; &#x1F3C3; 1 < 2</p><p>&lt;b&gt;"

    assert main_text(page) == "Café au laits &amp; 🏃 1 < 2\n<b>"


TAGS = "p div a article form li td h1 script svg span nav".split()
HTML_FRAGMENTS = [
    *(f"<{t}>" for t in TAGS),
    *(f"</{t}>" for t in TAGS),
    "<a href=x>",
    "<i class=ad>",
]
HTML_FRAGMENTS += [
    "text",
    "<![x",
    "<!--",
    "<",
    ">",
    "&#",
    "&#99999999999;",
    "<?",
    "<br/>",
    "<!DOCTYPE",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=20).map("".join))
def test_malformed_html_does_not_raise(page):
    assert "\n\n" not in main_text(page)


def test_returns_text_for_every_input_row(spark):
    long_text = random_text(100_000, 5)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", ARTICLE_HTML),
        (None, "u", ARTICLE_HTML),
    ]
    rows += [(3, "u", "<div>" * 5000 + long_text), (4, "u", f"<ul>{LINKS_HTML}</ul>")]
    schema = "page_id long, url string, html string"

    extracted_df = extract_main_text(table(spark, rows, schema))

    expected_texts = "", "", ARTICLE_TEXT, ARTICLE_TEXT, long_text, ""
    assert row_multiset(extracted_df) == Counter(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(table(spark, [], schema)).collect() == []


def test_sample_page_text_matches_article_element(spark, data_dir):
    text_by_page_id = dict(
        row_multiset(
            jobs.page_texts(spark, str(data_dir / "sf0.01")), "page_id", "text"
        ).keys()
    )

    for page in pq.read_table(data_dir / "sf0.01/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]+>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
        assert text_by_page_id[page["page_id"]] == "\n".join(lines)
