"""Tests for main text extraction on synthetic pages and the sample dataset."""

from __future__ import annotations

import html
import re

import pytest

from termsieve.llm import queries
from termsieve.llm.main_text import extract_main_text, main_text
from tests.llm import corpora
from tests.support import in_order, collect_sorted_rows

FIRST_PARAGRAPH = (
    "The first paragraph goes on for a while, as paragraphs in articles tend to do."
)
SECOND_PARAGRAPH = (
    "The second one is hardly shorter and says just as little about anything at all."
)
BODY_HTML = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>So.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n\n{FIRST_PARAGRAPH}\n\nSo.\n\n{SECOND_PARAGRAPH}\n\nEnd."
MENU_LINKS_HTML = "".join(
    f'<li><a href="/{n}">A menu entry with the number {n}</a>' for n in range(30)
)
BOILERPLATE_TEXT = (
    "Words that are no part of the article, and there are many of them. " * 9
)


@pytest.mark.parametrize(
    "page",
    [
        BODY_HTML,
        f"<div><ul>{MENU_LINKS_HTML}</ul></div><div>Buy now</div><div>{BODY_HTML}</div><div>(c) Site</div>",
        f"<table><tr><td>Hello, guest<td>{BODY_HTML}<td><p>Weather: fine</table>",
        f"<header>{BOILERPLATE_TEXT}</header>{BODY_HTML}<aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
        f"<div class='cookie-notice'>{BOILERPLATE_TEXT}</div>{BODY_HTML}<section id=comments><p>{BOILERPLATE_TEXT}</section>",
        f"<div>{BOILERPLATE_TEXT}</div><article class='tag-ads'>{BODY_HTML}</article><div>{BOILERPLATE_TEXT}</div>",
        f"<div class='has-sidebar'>{BODY_HTML}<form><label>{BOILERPLATE_TEXT}</label></form></div>",
        f"<div id=content-with-sidebar>{BODY_HTML}</div>",
        f"<div class=sidebar-left><p>{BOILERPLATE_TEXT}</p><main>{BODY_HTML}</main></div>",
        f"<main><article>{BODY_HTML}<ul>{MENU_LINKS_HTML}</ul></article><div class=x>{BOILERPLATE_TEXT}</div></main>",
        f"<div class=x>{BODY_HTML}</div><div class=y><article>A teaser</article></div>",
        "".join(
            f"<div class=row><p>{block}</div>" for block in EXPECTED_TEXT.split("\n\n")
        ),
        "<div id=x>Hi</div><div>{}</div><div id=y>Bye</div>".format(
            EXPECTED_TEXT.replace("\n", "<br>")
        ),
        f"<form><div>Log in</div><div>{BODY_HTML}</div></form>",
        f"<title>{BOILERPLATE_TEXT}</title><script>a<b;'</p>{BOILERPLATE_TEXT}'</SCRIPT ><!-- <p>{BOILERPLATE_TEXT} -->{BODY_HTML}",
        f"<p hidden>{BOILERPLATE_TEXT}<div style='display: none'>{BOILERPLATE_TEXT}</div>{BODY_HTML}<style>{BOILERPLATE_TEXT}",
        BODY_HTML.replace(
            "<p>End",
            f'<div class="adSlot"><div><p>{BOILERPLATE_TEXT}</div></div><p>End',
        ),
        f"<main><article><header><h1>Title</h1></header>{BODY_HTML[14:]}</article></main>",
        f"<p title='a > b'></p>{BODY_HTML}<p class=\"cut off",
    ],
)
def test_extracts_only_article_text(page):
    assert main_text(page) == EXPECTED_TEXT


def test_falls_back_to_text_distribution_without_semantic_markup():
    page = f"<div><p>{FIRST_PARAGRAPH}</div><div><p>Buy now</div><div><p>{SECOND_PARAGRAPH}</div>"
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    assert (
        main_text(page, surge=0.05)
        == f"{FIRST_PARAGRAPH}\n\nBuy now\n\n{SECOND_PARAGRAPH}"
    )


def test_keeps_short_article_with_headline():
    assert main_text(
        f"<div><h1>Title</h1><p>So.</div><div><p>{BOILERPLATE_TEXT}"
    ).startswith("Title\n\nSo.")


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;lt;\n\t<b>b</b>c&nbsp; <a href=x>&#233;</a>&lt;i&gt; 1 < 2<br>d<br> <br>e</p>"
    assert main_text(page) == "a&lt; bc é<i> 1 < 2 d\n\ne"
    assert main_text(f"<p>a&#{'9' * 5000};b&#{'0' * 5000}99;") == "a\ufffdbc"


def test_extracts_exact_article_text_from_sample_dataset(spark, medium_dir):
    expected = []
    for page in corpora.stored(medium_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>?", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, medium_dir)) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<", ""),
        (f"<ul>{MENU_LINKS_HTML}", ""),
        ("plain", "plain"),
    ] * 2
    cases += [
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, "deep"),
        ("<a " * 100_000, ""),
    ]
    cases += [
        (f"<p>{FIRST_PARAGRAPH}" * 30_000, "\n\n".join([FIRST_PARAGRAPH] * 30_000))
    ]
    pages = corpora.with_conflicting_columns(
        spark.createDataFrame(cases, "html string, text string"), "text"
    )
    result_df = extract_main_text(pages)
    assert collect_sorted_rows(result_df, "html", "text") == in_order(cases)
    corpora.assert_conflicting_columns_preserved(result_df)


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []
