"""Test visible text extraction from HTML. Some inputs are intentionally malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextclose.llm.html_text import extract_text, render
from tests.llm.corpora import assert_passes_through, make_edge_case_documents

CASES = {
    "blanks collapse across inline tags": (
        "<p> a \n <b> b </b> <i>c</i>d </p>",
        "a b cd",
    ),
    "margins collapse": (
        "<div><h1>A</h1></div><div><p>b</p></div>c<div>d</div>",
        "A\n\nb\n\nc\nd",
    ),
    "line breaks add up": ("a<br>b<br><br>c<br><p>d", "a\nb\n\nc\n\nd"),
    "references": (
        "a&amp;b&nbsp;&nbsp;&#x41;&#0066;&copy; &zzz; 1 < 2",
        "a&b  AB© &zzz; 1 < 2",
    ),
    "a block ends a paragraph": ("<p hidden><b>a<p>b<div>c</div>", "b\n\nc"),
    "stray end tags": ("a</div></span>b</p>c", "ab\n\nc"),
    "an inline end tag stops at a block": ("<b><p>a</b>b</p>", "ab"),
    "the head is implied": ("<title>t</title><meta charset=x><style>p{}</style>a", "a"),
    "raw text": (
        '<script>x = "</p><p>no"</SCRIPT >a<textarea><b>&lt;</textarea>',
        "a<b><",
    ),
    "comments and declarations": (
        "<!DOCTYPE html><?xml?>a<!-- <p>no -->b<!-->c<!-- d",
        "abc",
    ),
    "a bracket in an attribute": ("<a title='a > b' href=x>link</a>", "link"),
    "hidden": (
        'a<i hidden>x</i><i style="top:0; DISPLAY: none">x</i><template>x</template>',
        "a",
    ),
    "visibility is inherited and can be undone": (
        '<div style="visibility:hidden">x<b>x<i style="visibility:visible">a</i></b></div>',
        "a",
    ),
    "style rules": (
        "<style>/* c */.ad, #x {display:none} @media print {p {display:none}} b.on {display:block}"
        '</style><p>a<i class="big ad">x</i><i id=x>x</i><b class="ad on">b</b>',
        "a\nb",
    ),
    "the later rule wins": (
        '<style>.off {display:none} .on {display:block}</style><p class="on off">a',
        "a",
    ),
    "the more specific rule wins": (
        "<style>.tab.on, #b {display:block} .tab {display:none}</style>"
        '<p class="tab on">a<p class=tab>x<p class=tab id=b>b',
        "a\n\nb",
    ),
    "an important rule beats an inline style": (
        "<style>.no {display: none !important} .off {display:none}</style>"
        '<p class=no style="display:block">x<p class=off style="display:block">a',
        "a",
    ),
    "rules for descendants and children": (
        "<style>NAV .sub, div>b {display:none}</style>"
        "<nav>a<i><i class=sub>x</i></i></nav><div><b>x</b><i class=sub><b>b</b></i></div>",
        "a\nb",
    ),
    "rules for attributes": (
        """<style>[data-off], i[role='note'], .all * {display:none}</style>"""
        "<b data-off>x</b><i role=note>x</i><i role=main class=all>a<b>x</b></i>",
        "a",
    ),
    "rules below the root, which itself stays": (
        "<html class=js><style>body, .js > body.home .old {display:none}</style>"
        "<body class=home>a<p class=old>x",
        "a",
    ),
    "conditional selectors do not apply": (
        "<style>p:hover, h1 + p, :is(a, p, b) i, p[x^=y], {display:none}</style><p>a",
        "a",
    ),
    "sheets for print and in templates do not apply": (
        "<style media=print>p {display:none}</style><template><style>p {display:none}</style>"
        '</template><style media="print, screen"><!-- b {display:none} --></style><p>a<b>x',
        "a",
    ),
    "any heading's end tag ends a heading": ("<h1 hidden>x</h2><p>a", "a"),
    "closed details and dialogs": (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>x</dialog>",
        "a\nb",
    ),
    "self-closing tags of drawings": (
        "<svg><title/><desc>x</desc><text>a</text></svg>",
        "a",
    ),
    "preformatted": ("<pre>\n  a  b\n\n  <b>c</b>\n</pre>d", "  a  b\n\n  c\n\nd"),
    "nested lists with implied ends": (
        "<ol start=9><li>a<ul><li>b<li>c<br>d</ul><li hidden>x<li>e<li value=1>f</ol>g",
        "9. a\n   * b\n   * c\n     d\n10. e\n1. f\n\ng",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d",
        "a\n  b\nc\n\n  d",
    ),
    "a table with implied rows": (
        "<table><caption>Sums</caption><th>name<th>count<tr><td>a<td align=right>7</table>",
        "Sums\nname  count\na         7",
    ),
    "spans and tall cells": (
        "<table><tr><td rowspan=2>a<td>b<br>bb<td>c<tr><td>d<td>e<tr><td colspan=2>wide cell<td>f",
        "a  b       c\n   bb\n   d       e\nwide cell  f",
    ),
    "wide characters": ("<table><tr><td>日本<td>a<tr><td>x<td>b", "日本  a\nx     b"),
    "nested tables and stray content": (
        "<table>stray<tbody><tr><td>a<td><table><td>b<td>c</table><td>d</table>",
        "stray\na  b  c  d",
    ),
}


@pytest.mark.parametrize(("html", "text"), CASES.values(), ids=CASES)
def test_renders_expected_text(html, text):
    assert render(html) == text


TAGS = "p div b a li ul ol table tr td th tbody caption pre h1 dd select option form br".split()
TAG_SOUP = st.lists(
    st.sampled_from(
        [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + ["?"] * 9
    )
)


@settings(deadline=None, max_examples=500)
@given(TAG_SOUP)
def test_tag_soup_renders_each_visible_word_exactly_once(parts):
    html = "".join(f"[{i}]" if part == "?" else part for i, part in enumerate(parts))
    assert sorted(re.findall(r"\[\d+\]", render(html))) == sorted(
        re.findall(r"\[\d+\]", html)
    )


@pytest.mark.parametrize(
    "start", ["<div>", "<b>", "<ul><li>", "<table><td>", "<td>", "<a x='>'>"]
)
def test_deep_nesting_preserves_all_text(start):
    assert render(f"{start}word " * 3000).count("word") == 3000


def test_handles_oversized_and_unterminated_markup():
    assert render("a&#" + "9" * 10_000 + ";") == "a�"
    assert render("a" + "<b x='" * 50_000) == render("a" + "<!--" * 50_000) == "a"


def test_matches_long_selectors_and_many_rules_without_backtracking():
    rules = "div " * 60 + "b {display:none}" + "div i {display:inline}" * 5000
    assert (
        render(f"<style>{rules}</style>" + "<div>" * 100 + "<i>a</i><b>x</b>" * 500)
        == "a" * 500
    )


def test_extract_text_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    pages = docs.selectExpr("*", "'<p>' || text AS html")
    extracted_df = extract_text(pages)
    assert_passes_through(extracted_df, pages, ["text"])
    assert all(row.text == render(row.html or "") for row in extracted_df.collect())
    assert extract_text(pages.limit(0)).count() == 0
