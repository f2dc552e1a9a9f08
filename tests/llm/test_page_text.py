"""Tests for main text extraction. All sites and pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermatch.llm import page_text, queries
from ledgermatch.llm.alignment import longest_common_subsequence
from ledgermatch.llm.html_lines import extract_text_lines
from ledgermatch.llm.page_text import extract_main_text
from ledgermatch.llm.tables import SCHEMAS
from ledgermatch.sources.tables import create_local_dataframe
from tests.llm.brute_force import lcs_length
from tests.llm.support import prose, read_rows, add_extra_columns
from tests.support import to_multiset, collect_tuples


def create_pages_df(spark, rows):
    pages_df = create_local_dataframe(spark, rows, SCHEMAS["pages"])
    return add_extra_columns(pages_df, ["text", "slice", "address"])


def make_non_semantic_page(section, *paragraphs):
    """Build an HTML page with no semantic tags to separate boilerplate from article text."""
    blocks = [
        f"Welcome to {section}",
        "Log in",
        *paragraphs,
        f"Imprint of {section}",
        "Log in",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@given(st.text("abcd", max_size=30), st.text("abce", max_size=30))
def test_alignment_is_a_longest_common_subsequence(left, right):
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)

    assert positions == sorted(set(positions))
    assert all(left[i] in right_iter for i in positions)
    assert len(positions) == lcs_length(left, right)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a &amp;lt;\n\t<b>b</b>c&nbsp;&#233; <p>d<br>e", ["a &lt; bc é", "d", "e"]),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- c -->x",
            ["x"],
        ),
        (
            "<nav><ul><li>a<li>b</ul></nav><form>f</form><aside>s</aside>x<footer>f",
            ["x"],
        ),
        (
            "<div class='top adBanner'><p>ad</div><p id=user-comments>c<p class=read>x",
            ["x"],
        ),
        ("<div class=has-sidebar>x</div><p hidden>h<p style='display: none'>h", ["x"]),
        (
            "<header>h</header><article><header><h1>x</h1>by me</header>y</article>",
            ["x", "y"],
        ),
        ("<form>f<main>x</main></form></b></div>a < b<![odd]>", ["x", "a < b"]),
        (
            "<form>f<article>x</article><div class=comments><article>c</article></div>",
            ["x"],
        ),
        (
            "<article class='post tag-social category-ads'>x<p class=social>s</article>",
            ["x"],
        ),
        ("<article><h2 id=related-work>x</h2></article><h2 id=comments>c</h2>", ["x"]),
        (
            "<pre>x <span class=hljs-comment># y</span></pre><p class=comment>c",
            ["x # y"],
        ),
        ("<article>x<aside><header><h1>s</h1></header></aside></article>", ["x"]),
        ("<div>" * 20_000 + "x", ["x"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_content_lines_from_html(markup, lines):
    assert [
        line.text for line in extract_text_lines(markup) if not line.is_furniture
    ] == lines


def test_removes_section_templates_regardless_of_slice_size(spark, monkeypatch):
    rows, expected = [], {}
    for page_id in range(120):
        host = "abbb"[page_id % 4]
        section = ("blog", "news", "shop")[page_id % 3]
        article = [prose(page_id, 4), prose(-page_id - 1, 20)]
        url = f"https://{host}.example/{section}/{page_id}?from=/x#top"
        rows.append(
            (page_id, url, make_non_semantic_page(f"{host} {section}", *article))
        )
        expected[page_id] = "\n".join(article)
    monkeypatch.setattr(page_text, "MIN_SLICE_PAGES", 1000)
    unsliced_df = extract_main_text(create_pages_df(spark, rows))
    monkeypatch.setattr(page_text, "MIN_SLICE_PAGES", 1)

    assert dict(collect_tuples(unsliced_df, "page_id", "text")) == expected
    assert to_multiset(extract_main_text(create_pages_df(spark, rows))) == to_multiset(
        unsliced_df
    )


def test_preserves_articles_with_duplicate_pages_and_shared_sentences(spark):
    article = prose(1, 40)
    other_article = prose(2, 40)
    semantic_template = (
        "<article><h1>Title</h1><p>{}<p>Yes.</p><div>Print this</div></article><p>{}"
    )
    rows = [
        (1, "http://a.example/1", make_non_semantic_page("a", article)),
        (2, "http://A.example:80/1-print", make_non_semantic_page("a", article)),
        (3, "http://a.example/2", make_non_semantic_page("a", other_article)),
        (4, "http://b.example/1", semantic_template.format(article, "One remark")),
        (5, "http://b.example/2", semantic_template.format(other_article, "Another")),
    ]
    actual = {
        row.page_id: row
        for row in extract_main_text(create_pages_df(spark, rows)).collect()
    }

    assert (actual[1].text, actual[1].paired_with, actual[1].n_shared) == (
        article,
        3,
        4,
    )
    assert (actual[2].text, actual[2].paired_with, actual[2].n_shared) == (
        article,
        3,
        4,
    )
    assert actual[4].text == f"Title\n{article}\nYes."


def test_pairs_duplicates_with_a_different_article_at_any_distance(spark, monkeypatch):
    article = prose(1, 40)
    other_article = prose(2, 40)
    rows = [
        (i, f"http://a.example/1?visit={i}", make_non_semantic_page("a", article))
        for i in range(60)
    ]
    rows += [(60, "http://a.example/2", make_non_semantic_page("a", other_article))]
    rows += [(100, "http://b.example/100", make_non_semantic_page("b", other_article))]
    rows += [
        (
            i,
            f"http://b.example/{i}",
            make_non_semantic_page("b", article) if i % 5 else None,
        )
        for i in range(101, 115)
    ]
    rows += [(i, f"http://c.example/{i}", f"<p>{article}") for i in range(200, 205)]
    expected = {i: (article, 60) for i in range(60)}
    expected |= {i: (article, 100) for i in range(101, 115) if i % 5}
    expected |= {i: (article, None) for i in range(200, 205)}
    monkeypatch.setattr(page_text, "MIN_SLICE_PAGES", 1)
    actual = extract_main_text(create_pages_df(spark, rows)).collect()

    assert len(actual) == len(rows)
    assert {
        r.page_id: (r.text, r.paired_with) for r in actual if r.page_id in expected
    } == expected


def test_handles_edge_case_rows(spark):
    long_page_lines = [f"Line {i}" for i in range(30_000)]
    rows = [
        (1, None, "<p>No address"),
        (2, "", "<p>No address<p>Nor has this one"),
        (3, "http://a.example/", None),
        (4, "http://a.example/", ""),
        (None, "http://a.example/long", "<p>".join(long_page_lines)),
        *[(6, "http://b.example/", "Twice")] * 2,
    ]

    assert Counter(
        collect_tuples(
            extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
        )
    ) == Counter(
        [(1, "No address"), (2, "No address\nNor has this one"), (3, ""), (4, "")]
        + [(None, "\n".join(long_page_lines)), (6, "Twice"), (6, "Twice")]
    )
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()


def test_query_returns_exact_article_text(spark, medium_dir):
    expected = set()
    for page_id, markup in read_rows(medium_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.add((page_id, text, len(text)))
    actual_df = queries.page_texts(spark, medium_dir)

    assert set(collect_tuples(actual_df, "page_id", "text", "n_chars")) == expected
