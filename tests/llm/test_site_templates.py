"""Tests that main text extraction removes site templates and boilerplate identified by markup. All pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_df,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm import queries, runtime
from tillmark.llm.page_outline import parse_outline
from tillmark.llm.site_templates import extract_main_text

_PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple, 1 < 2", "plain & simple, 1 < 2"),
        (
            "<P>in<B>line</B>\n\t stays<br>whole<p>&#233;&nbsp;&lt;p&gt;",
            "inline stays whole é <p>",
        ),
        (
            '<title>t</title><script>var p = "</p><p>no";</script><!-- <p>no --><style>p{}</style><p title="a>b">yes',
            "yes",
        ),
        (
            "<header>no</header><nav>no</nav><main><h1>A</h1><aside>no</aside>b</main><footer>no",
            "A b",
        ),
        (
            "<p>no<article><header><h1>A</h1><p>no</header><p>b<div class='ad-slot'>no</div>c<footer>no</article>no",
            "A b c",
        ),
        (
            "<article>a<section id=comments><p>no</section><article>no</article><form>no</form></article>",
            "a",
        ),
        (
            "<aside><article>no</article></aside><div class='post has-sidebar'>a<span hidden>no</span> b</div>no",
            "a b",
        ),
        (
            "<form><div>no</div><article>a <button>no</button><a href=/x>linked words</a></article></form>",
            "a linked words",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul><p>Some text with <a href=/>a link</a>.",
            "Some text with a link.",
        ),
        (
            "<table><tr><td class=sidebar>no<td>a<tr><td>b</table><p class=cookieNotice>no<p>c</div></span>",
            "a b c",
        ),
        (
            "<article>a<svg/>b<div style='display: none'>no</div><!-- never closed <p>no",
            "ab",
        ),
        (f"a&#{'9' * 5000};", "a\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article class='post comments-open'><h1>A</h1><p>b<div class=comments>no</div></article>",
            "A b",
        ),
        (
            "<div class=masthead><h1>no</div><div class=sidebar-left><article><h1>A</h1>b</article><aside>no",
            "A b",
        ),
        (
            "<div class=content-sidebar-wrap><div class=content><h1>A</h1>b</div><div class=sidebar>no</div>",
            "A b",
        ),
        ("<form><div class=content><h1>A</h1>b<form>no</form></div></form>", "A b"),
        (
            "<p>The page's own text<div class=modal><div class=content><h1>no</h1></div></div>",
            "The page's own text",
        ),
        (
            "<div class=banner><h1>no</div><article></article><div id=comments><article>no</article></div>",
            "",
        ),
        (
            "<main><h1>A</h1><p>longer text<section><article><a href=/x>no</a></article></main>",
            "A longer text",
        ),
        ("<article>a <video>no</video>b</article>", "a b"),
    ],
    ids=lambda value: value[:20],
)
def test_parse_outline_extracts_main_text_from_markup(page, text):
    assert " ".join(parse_outline(page).blocks) == text


_HTML_FRAGMENTS = ["<", ">", "</", "<!--", '"', "=", " ", "&", "&#", "9" * 5000, "word"]
_HTML_FRAGMENTS += [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "a article body div li main nav p script span td".split()
]


@given(st.lists(st.sampled_from(_HTML_FRAGMENTS)).map("".join))
def test_parse_outline_handles_malformed_html(page):
    _, blocks, subtrees = parse_outline(page)
    assert all(0 <= start < end <= len(blocks) for _, start, end in subtrees)


def test_extracts_full_articles_from_sample_pages(spark, corpus_dir, read_rows):
    def extract_article(page):
        text = " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        return text, len(text)

    expected = [
        (page_id, url, *extract_article(page))
        for page_id, url, page in read_rows("pages", "page_id", "url", "html")
    ]
    assert sorted_rows(queries.page_texts(spark, corpus_dir)) == sorted_rows(expected)


@pytest.mark.parametrize("broadcast_entries", [0, 1000])
def test_removes_only_boilerplate_repeated_within_host(
    spark, as_on_a_cluster, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    rows, expected = [], []

    def add_page(url, markup, expected_text):
        unique_text = generate_text(len(rows), 12)
        expected.append((len(rows), url, expected_text.format(unique_text)))
        rows.append((len(rows), url, markup.format(unique_text)))

    page_template = (
        "<div><p>Welcome to us</p></div><div><p>{}</p></div><div>Imprint</div>"
    )
    for url in ("http://a.test/1", "https://A.test:8080/2?x", "//user@a.test#3"):
        add_page(url, page_template, "{}")
    for url in (
        "http://small.test/1",
        "http://small.test/2",
        None,
        None,
        None,
        "no host",
    ):
        add_page(url, page_template, "Welcome to us {} Imprint")
    for page_index in range(12):
        add_page(
            "http://copies.test/",
            "<p>One text under many addresses</p>",
            "One text under many addresses",
        )
        repeated_phrase = "A pet phrase" if page_index % 2 else ""
        add_page(
            "http://blog.test/",
            f"<article><p>{repeated_phrase}<p>{{}}<div>Follow us</div></article>",
            f"{repeated_phrase} {{}}".strip(),
        )
    assert sorted_rows(
        extract_main_text(create_df(spark, rows, _PAGES_SCHEMA))
    ) == sorted_rows(expected)


# Each site maps to a list of page groups: (page count, URL path prefix, markup, expected text).
_MIXED_SITES = {
    "on both kinds": [
        (14, "", "<article><p>{}<p>Notice</article>", "{}"),
        (6, "", "<p>{}<p>Notice", "{}"),
    ],
    "on too few of either kind alone": [
        (8, "", "<article><p>{}<p>Notice</article>", "{}"),
        (2, "", "<p>{}<p>Notice", "{}"),
    ],
    "on the rarer kind": [
        (13, "", "<article><p>{}</article>", "{}"),
        (1, "", "<article><p>{}<p>Notice</article>", "{} Notice"),
        (6, "", "<p>{}<p>Notice", "{}"),
    ],
    "in one section": [
        (10, "de/", "<article><p>{}<p>Hinweis</article>", "{}"),
        (30, "en/", "<article><p>{}</article>", "{}"),
        (
            3,
            "story/",
            "<p>{}<p>One story in three versions",
            "{} One story in three versions",
        ),
        (10, "shop/", "<p>{}<p>Free delivery", "{}"),
        (20, "", "<p>{}", "{}"),
    ],
    "in one layout": [
        (
            10,
            "",
            "<body class='recipe post-{1}'><article><p>{0}<p>Print this</article>",
            "{}",
        ),
        (30, "", "<body class='news post-{1}'><article><p>{0}</article>", "{}"),
    ],
    "on many pages but a small share": [
        (100, "", "<p>{}<p>Notice", "{}"),
        (99, "", "<p>{}<p>A quotation", "{} A quotation"),
        (100, "", "<p>{}", "{}"),
        (100, "", "<article><p>{}<p>A pet phrase</article>", "{} A pet phrase"),
        (100, "", "<article><p>{}</article>", "{}"),
    ],
}


@pytest.mark.parametrize("broadcast_entries", [0, 1000])
def test_removes_templates_from_hosts_with_mixed_page_types(
    spark, as_on_a_cluster, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    rows, expected = [], []
    for site, page_groups in _MIXED_SITES.items():
        for page_count, path_prefix, markup, expected_text in page_groups:
            for page_id in range(len(rows), len(rows) + page_count):
                url, unique_text = (
                    f"http://{site.replace(' ', '-')}.test/{path_prefix}{page_id}",
                    generate_text(page_id, 12),
                )
                rows.append((page_id, url, markup.format(unique_text, page_id)))
                expected.append((page_id, url, expected_text.format(unique_text)))
    result = sorted_rows(extract_main_text(create_df(spark, rows, _PAGES_SCHEMA)))
    mismatches_by_host = Counter(
        url.split("/")[2] for _, url, _ in set(expected).difference(result)
    )
    assert not mismatches_by_host and len(result) == len(expected), dict(
        mismatches_by_host
    )


def test_returns_text_for_every_edge_case_row(spark):
    long_text = generate_text(1, 90_000)
    rows = [
        (1, None, None),
        (2, "http://a.test", ""),
        (None, "", "<p>a"),
        (3, "http://a.test", "<nav>no"),
    ] * 2
    pages = with_conflicting_columns(
        create_df(
            spark, [*rows, (4, "http://a.test", f"<p>{long_text}")], _PAGES_SCHEMA
        ),
        "host",
        "text",
    )
    expected = [(1, ""), (2, ""), (None, "a"), (3, "")] * 2 + [(4, long_text)]
    assert sorted_rows(extract_main_text(pages).drop("url")) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], _PAGES_SCHEMA)).count() == 0
