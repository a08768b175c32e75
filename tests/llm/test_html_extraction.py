"""Test main-text extraction on synthetic HTML pages with known article text."""

import time

import pytest

from rillwatch.llm.corpus import MAX_BROADCAST_ROWS_CONF
from rillwatch.llm.html_extraction import extract_main_text, rank_paths_by_host
from rillwatch.llm.html_page import Page
from tests.llm.support import (
    TextGenerator,
    create_df,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.data import setting

PAGES_SCHEMA = "page_id long, url string, html string"
LINKS_HTML = "".join(f'<li><a href="/{n}">link {n}</a>' for n in range(5))
UNCLOSED_HTML_FRAGMENTS = [
    "<div>",
    "<b>x",
    "</p>",
    "<a ",
    '<a b="',
    "<!--",
    "<",
    "<script ",
]
BOILERPLATE_TEXT = "Words that do not belong to it. " * 20


def extract_top_container_text(html):
    page = Page(html)
    return page.text(max(page.containers(), key=lambda container: container.score))


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "plain &lt;text&gt; &amp;amp; &#233;&#x41; a < b &am",
            "plain <text> &amp; éA a < b &am",
        ),
        (
            "<p>un<b>broken</b>\n\t word<br>next<p><i>open<P>last",
            "unbroken word next open last",
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT><!-- <p>c --><p title="a>b">kept',
            "kept",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></div></p>",
            "a b c d e",
        ),
        ("<p>cut off <a href='x", "cut off"),
        (
            f"<nav>{BOILERPLATE_TEXT}</nav><article>a</article><aside>{BOILERPLATE_TEXT}</aside><footer>f</footer>",
            "a",
        ),
        (
            f"<article><p>a<div class='inlineAd'>{BOILERPLATE_TEXT}</div><form>f</form><p>b</article>",
            "a b",
        ),
        (
            f"<main><p>text<section id=comments><article>{BOILERPLATE_TEXT}</article></section></main>",
            "text",
        ),
        (
            f"<div><p>see <a href=x>this link</a></p><ul>{LINKS_HTML}</ul></div>",
            "see this link",
        ),
        (
            "<article>a<p hidden>b</p><p style='display: none'>c<p role=alert>d</article>",
            "a",
        ),
        (
            f"<form><div class=has-sidebar><main>a</main><div id=sidebar>{BOILERPLATE_TEXT}</div></div>",
            "a",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1><p>By</header>text",
            "T text",
        ),
        (
            "<div class=x><h1>Title</h1><div class=y><p>the body</div></div>",
            "Title the body",
        ),
        (
            "<article><section>one long part</section><section>two</section>",
            "one long part two",
        ),
        (
            "<main><h1>Title</h1><article>the text below it</article>",
            "Title the text below it",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_top_container_text(html) == text


@pytest.mark.parametrize("unit", UNCLOSED_HTML_FRAGMENTS)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    extract_top_container_text(unit * 50_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_host_consensus_overrides_page_level_score(spark, broadcast_rows):
    text_gen = TextGenerator(9)
    rows = []
    expected = []
    for n in range(24):
        # The two hosts use the same CSS class names with the roles swapped.
        host, main_class, other_class = [
            ("A.example", "k", "m"),
            ("b.example", "m", "k"),
        ][n % 2]
        article = text_gen.text(4)
        boilerplate = text_gen.text(30 if n < 4 else 1)
        html = f'<div class="{main_class} id-{n}"><p>{article}</div><div class="{other_class}"><p>{boilerplate}'
        rows.append((n, f"https://user@{host.lower() if n > 9 else host}:80/{n}", html))
        expected.append((n, article, f"body>div.{main_class}", True))
    assert extract_top_container_text(rows[0][2]) != expected[0][1]
    pages_df = create_df(spark, rows, PAGES_SCHEMA)

    with setting(spark, MAX_BROADCAST_ROWS_CONF, broadcast_rows):
        result_df = extract_main_text(pages_df, min_votes=3)

    assert collect_sorted_tuples(
        result_df, "page_id", "text", "path", "by_consensus"
    ) == sort_rows(expected)
    top_paths = collect_sorted_tuples(
        rank_paths_by_host(pages_df).filter("rank = 1"), "host", "path", "votes"
    )
    assert top_paths == [
        ("a.example", "body>div.k", 10),
        ("b.example", "body>div.m", 10),
    ]


@pytest.mark.parametrize(
    "part",
    [
        "<div><p>{text}</div>",
        "<div class='part part-{n}'><p>{text}</div>",
        "<div class=row><div class=text><p>{text}</div></div>",
    ],
)
def test_extracts_all_parts_of_multipart_article(spark, part):
    text_gen = TextGenerator(12)
    texts = [text_gen.text(num_sentences) for num_sentences in (1, 12, 2)]
    separator = f"<div id=advert>{part.format(n=9, text=BOILERPLATE_TEXT)}</div><div class=u>no</div>"
    html = separator.join(part.format(n=n, text=text) for n, text in enumerate(texts))
    rows = [
        (1, "http://a.example/1", html),
        (2, "http://a.example/2", html),
        (3, None, html),
    ]

    result_df = extract_main_text(create_df(spark, rows, PAGES_SCHEMA))

    expected = [(n, " ".join(texts), n < 3) for n in (1, 2, 3)]
    assert (
        collect_sorted_tuples(result_df, "page_id", "text", "by_consensus") == expected
    )


def test_handles_edge_case_pages(spark):
    url = "http://a.example/"
    long_text = TextGenerator(10).text(5000)
    rows = [(1, url, "<article>same</article>")] * 2 + [
        (2, url, None),
        (3, url, "<main>other"),
    ]
    rows += [(None, None, "<p>no id"), (4, "not a url", f"<p>{long_text}")]
    rows += [(5, url, "<article></article>x")]
    rows += [
        (
            6,
            None,
            "<div class=t>in two parts</div><div class=u>no</div><div class=t>here",
        )
    ]

    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    )

    texts = ["same", "same", "", "other", "no id", long_text, "", "in two parts here"]
    expected = [
        (page_id, page_url, text) for (page_id, page_url, _), text in zip(rows, texts)
    ]
    assert collect_sorted_tuples(result_df, "page_id", "url", "text") == sort_rows(
        expected
    )
