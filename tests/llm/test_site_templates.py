"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter
from random import Random
from urllib.parse import urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    random_text,
    read_rows,
    collect_row_counts,
    with_conflicting_columns,
)
from tickerloom.frames import create_small_df
from tickerloom.llm import queries
from tickerloom.llm.page_article import find_article, select_content_by_markup
from tickerloom.llm.page_outline import parse_outline
from tickerloom.llm.site_templates import extract_main_text, find_templates

_HTML_FRAGMENTS = [*"<>/!&#;[-='\" x", "<p>", "</p>", "<li>", "<nav>", "<h1>", "<a>"]


def _create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def _make_unmarked_page(page_number: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from the article."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f"<div><div>Home News About</div><div><p>Offer number {page_number % 4}</p></div></div>"
        f"<div>{body}<p>Follow us for more.</p></div><div>All rights reserved</div>"
    )


def _extract_article_text(source: str) -> str:
    blocks = re.split("<[^>]*>", re.search("<article>(.*)</article>", source, re.S)[1])
    return "\n".join(
        " ".join(html.unescape(block).split()) for block in blocks if block.strip()
    )


def _extract_by_markup(source: str) -> list[str]:
    page = parse_outline(source)
    return [
        page.blocks[n].unmarked
        for n in select_content_by_markup(page, range(len(page.blocks)))
    ]


def _render_html(tree) -> str:
    """Render a (tag, content) tree as HTML, where content is text or a list of subtrees."""
    tag, content = tree
    return f"<{tag}>{content if isinstance(content, str) else ''.join(map(_render_html, content))}</{tag}>"


def _expected_subtrees(tree, path=()) -> list[tuple]:
    """Return the unhashed structure and content keys of each subtree, in post-order."""
    tag, content = tree
    children = (
        []
        if isinstance(content, str)
        else [_expected_subtrees(child, (*path, tag)) for child in content]
    )
    structure = (path, tag, frozenset(child[-1][0] for child in children))
    return [
        *(pair for child in children for pair in child),
        (structure, (path, _render_html(tree))),
    ]


def test_page_texts_extracts_article_from_every_sample_page(spark, corpus_dir):
    pages = read_rows(corpus_dir, "pages", "page_id", "url", "html")
    expected = Counter(
        (n, url, text := _extract_article_text(page), len(text))
        for n, url, page in pages
    )
    assert (
        collect_row_counts(
            queries.page_texts(spark, corpus_dir).drop("n_template_blocks")
        )
        == expected
    )


def test_page_texts_requires_templates_but_not_semantic_markup(
    spark, sample_dir, tmp_path
):
    def accuracy(extracted_df):
        texts = dict(extracted_df.select("page_id", "text").collect())
        return sum(texts[page_id] == text for page_id, text in expected.items()) / len(
            expected
        )

    pages = read_rows(sample_dir, "pages", "page_id", "url", "html")
    host_counts = Counter(urlsplit(url).hostname for _, url, _ in pages)
    expected = {
        n: _extract_article_text(page)
        for n, url, page in pages
        if host_counts[urlsplit(url).hostname] >= 5
    }
    semantic_tags = re.compile('(</?)(?:nav|article|footer|div class="ad")>')
    unmarked_df = _create_pages_df(
        spark, [(n, url, semantic_tags.sub(r"\1div>", page)) for n, url, page in pages]
    )
    unmarked_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert accuracy(queries.page_texts(spark, str(tmp_path))) > 0.9
    assert (
        accuracy(extract_main_text(unmarked_df, find_templates(unmarked_df.limit(0))))
        == 0
    )
    assert (
        accuracy(extract_main_text(_create_pages_df(spark, pages), use_markup=False))
        > 0.9
    )


def test_templates_match_brute_force_subtree_counts(spark):
    def make_page(n: int):
        rng = Random(n)
        boilerplate = [
            ("ul", [("li", f"menu {item}") for item in range(rng.randint(1, 3))]),
            ("aside", [(rng.choice(["p", "h3", "pre"]), f"offer {rng.randrange(9)}")]),
            ("footer", [("div", "imprint"), ("address", f"day {n}")]),
        ]
        article = [
            ("p", random_text(3 * n, 40)),
            ("p", rng.choice(["quoted", random_text(3 * n + 1, 9)])),
        ]
        return "body", [
            *rng.sample(boilerplate, 2),
            ("section", [*article, ("p", "share this")]),
        ]

    rows, expected = [], {}
    for host, page_ids in {
        "big": range(40),
        "small": range(40, 49),
        "tiny": range(50, 54),
    }.items():
        counts, hashes = Counter(), {}
        for n in page_ids:
            rows.append((n, f"https://{host}/", _render_html(make_page(n))))
            counts.update(
                {key for pair in _expected_subtrees(make_page(n)) for key in pair}
            )
            for pair, subtree in zip(
                _expected_subtrees(make_page(n)), parse_outline(rows[-1][2]).subtrees
            ):
                hashes.update(zip(pair, subtree))
        for subtree_key, count in counts.items():
            is_content_key = len(subtree_key) == 2
            in_article = "section" in str(subtree_key)
            if count >= 5 and (
                not in_article or (is_content_key and count >= 0.8 * len(page_ids))
            ):
                expected.setdefault(host, set()).add(hashes[subtree_key])
    actual = find_templates(_create_pages_df(spark, rows)).collect()
    assert {row.host: set(row.subtrees) for row in actual} == expected and len(
        expected
    ) == 2


def test_frequency_alone_removes_host_template_and_keeps_duplicate_articles(
    spark, as_at_scale
):
    quote = random_text(1, 30)
    duplicate = [random_text(2, 30), random_text(3, 30)]
    articles = [[random_text(100 + n, 30), *[quote] * (n % 2)] for n in range(30)] + [
        duplicate
    ] * 200
    urls = ["https://A.example/x", "http://user@a.example:80?q", "//a.example#top"]
    rows = [
        (n, urls[n % 3], _make_unmarked_page(n, texts))
        for n, texts in enumerate(articles)
    ]
    rows.append((999, "https://b.example/", _make_unmarked_page(0, [quote])))
    extracted_df = extract_main_text(_create_pages_df(spark, rows), use_markup=False)
    texts = {page.page_id: page.text for page in extracted_df.collect()}
    assert texts.pop(999).startswith("Home News About\nOffer number 0")
    assert texts == {n: "\n".join(paragraphs) for n, paragraphs in enumerate(articles)}


def test_extracts_text_from_edge_case_pages(spark):
    paragraphs = [random_text(n, 20) for n in range(3000)]
    cases = [
        (1, "https://a.example/", None, ""),
        (2, "", "", ""),
        (None, None, "<p>No address", "No address"),
        *[(4, "not a url", "just  text", "just text")] * 6,
        (5, "https://a.example/", "<div>" * 20_000 + "deep", "deep"),
        (
            6,
            "https://a.example/",
            "<p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
    ]
    extracted_df = extract_main_text(
        _create_pages_df(spark, [case[:3] for case in cases])
    )
    assert collect_row_counts(extracted_df, "page_id", "url", "text") == Counter(
        (*c[:2], c[3]) for c in cases
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P>a &amp;lt; b&#233;&nbsp;\n c<b>d</b><br>e<p>f</i></p>g",
            ["a &lt; bé cd e", "f", "g"],
        ),
        ("<title>t</title><script>'<p>x'</script><!-- <p>y --><p hidden>z<p>a", ["a"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            [*"abcdef"],
        ),
        ("<header><h1>Site</h1></header><p>a</p><aside>b</aside><form>c</form>", ["a"]),
        (
            "<div>x</div><article><header><h1>T</h1></header><p>a<div class=ad>y",
            ["T", "a"],
        ),
        (
            "<article><p>a</article><div id=comments><article><p>reader</article></div>",
            ["a"],
        ),
        ("<form><div class='with-sidebar'><main><p>a</main></div></form><p>b", ["a"]),
        (
            "<div class=has-nav><h1>T</h1><p>a<p>b</div><div class=cookie-bar>c",
            ["T", "a", "b"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/n>News</a></div><p>see <a>this</a>",
            ["see this"],
        ),
        ("<div class='read shadow'>a</div><![odd]>b", ["a", "b"]),
        (
            "<main><p>The long story</main><article><p>Teaser</article>",
            ["The long story"],
        ),
        ("<h1>T</h1><article class='post category-social'><p>a</article>", ["T", "a"]),
        (
            "<article><p>abc<section id=related-work><h2>R</h2><p>d</section>",
            ["abc", "R", "d"],
        ),
        (
            "<form><nav><a>Home</a></nav><h2>T</h2><p>a<p>b<footer>c</footer></form>",
            [*"Tab"],
        ),
        ("<article><p>a<span class=ad>Buy <b>now</b></span>b</article>", ["a b"]),
        (
            "<article><p>a<div class=responses><article><p>reader</article></div></article>",
            ["a"],
        ),
        ("<article><pre>x <span class=comment># y</span></pre></article>", ["x # y"]),
        ("<div class=ad>Buy</div><article></article><footer>Imprint</footer>", []),
    ],
)
def test_selects_article_blocks_by_markup(source, blocks):
    assert _extract_by_markup(source) == blocks


@given(st.lists(st.sampled_from(_HTML_FRAGMENTS)))
def test_malformed_html_produces_normalized_blocks(fragments):
    page = parse_outline("".join(fragments))
    assert all(
        block.text and block.text == " ".join(block.text.split())
        for block in page.blocks
    )
    body_blocks, core_blocks, prose_blocks = find_article(
        page.blocks, range(len(page.blocks)), False
    )
    assert (
        set(body_blocks)
        <= set(core_blocks) & set(prose_blocks)
        <= set(range(len(page.blocks)))
    )
    assert all(_extract_by_markup("".join(fragments)))
