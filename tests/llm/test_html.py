"""Tests for HTML main content extraction. All pages are synthetic."""

import re
from collections import Counter
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import jobs
from starhouse.llm.html.boosting import BoostedTrees
from starhouse.llm.html.extraction import (
    select_best_subtrees,
    default_extractor,
    fit_extractor,
)
from starhouse.llm.html.layouts import generate_example_pages
from starhouse.llm.html.tree import Forest
from tests.llm.corpus import prose, read_corpus_rows, with_extra_columns, write_corpus
from tests.support import collect_multiset, make_df

TITLE, *PARAGRAPHS = (prose(Random(n_words), n_words) for n_words in (6, 70, 3, 45, 90))
ASIDE = prose(Random(0), 40, "bb")
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "<ul>" + "<li><a href='/x'>Other page</a></li>" * 5 + "</ul>"

LAYOUTS = {
    "semantic": f"""
        <header><h1><a href=/>Site</a></h1><nav>{LINKS}</nav></header>
        <main><article><header><h1>{TITLE}</h1></header>{BODY}<footer>Filed</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{ASIDE}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><footer><p>{ASIDE}</p></footer>""",
    "named": f"""
        <div class="cookieBanner"><p>{ASIDE}</p><button>Accept</button></div>
        <div class="page has-sidebar"><div id="top-nav">{LINKS}</div>
        <div class="post"><h1>{TITLE}</h1><div class="entry-content">{BODY}
        <div class="ad-slot"><p>{ASIDE}</p></div><div class="share">{LINKS}</div></div></div>
        <div class="sidebar"><p>{ASIDE}</p></div></div><div class="site_footer">{ASIDE}</div>""",
    "unnamed": f"""
        <div class=x1>{LINKS}</div><div class=x2><div class=x3><h1>{TITLE}</h1>{BODY}</div>
        <div class=x4><h3>More</h3>{LINKS}</div></div><div class=x5>All rights reserved</div>""",
    "table": f"""
        <table><tr><td colspan=2><a href=/>Home</a> <a href=/a>About</a>
        <tr><td>{LINKS}<td><h1>{TITLE}</h1>{BODY}<tr><td colspan=2>All rights reserved</table>""",
    "outweighed by comments": f"""
        <nav>{LINKS}</nav><article><h1>{TITLE}</h1>{BODY}<span class=sponsored>{ASIDE}</span>
        <div class=comments>{f"<div><p>{ASIDE}</p><p>{ASIDE}</p></div>" * 30}</div>
        <form><p>{ASIDE}</p><textarea>Your reply</textarea></form></article>""",
    "one form": f"""
        <form><div id=menu>{LINKS}</div><div id=content><h1>{TITLE}</h1>{BODY}</div>
        <div id=footer>All rights reserved</div></form>""",
    "bare": f"<h1>{TITLE}</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    assert default_extractor().extract([LAYOUTS[layout]]) == [
        "\n".join([TITLE, *PARAGRAPHS])
    ]


def test_extraction_error_is_low_on_unseen_random_layouts():
    pages, main_texts = zip(*generate_example_pages(400, seed=1))
    char_counts = Counter()
    for actual, expected in zip(default_extractor().extract(pages), main_texts):
        actual = set(actual.split("\n"))
        expected = set(expected.split("\n"))
        char_counts.update(
            right=sum(map(len, actual & expected)),
            wrong=sum(map(len, actual ^ expected)),
        )
    assert char_counts["wrong"] < 0.04 * char_counts["right"]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;<i> d </i></p>", ["a bc d"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x41; &am &copy", ["<b> &amp; éA &am ©"]),
        ("<P><b>a<br><p>b<div>c</div>d</p></span>e", ["a", "b", "c", "d", "e"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>", ["a", "b", "c"]),
        ("a<script>x = '</p>'</SCRIPT >b<style>p{}</style><!-- <p>c -->d", ["abd"]),
        (
            "<title>a</title><p title='>' hidden>b<p>c<span style='display: none'>d</span>",
            ["c"],
        ),
        ("<svg/>a<svg><text>b</text></svg><select><option>c</select>", ["a"]),
        ("﻿<!DOCTYPE html><![CDATA[x]]>1 < 2 <3 <p", ["1 < 2 <3"]),
        ("a<!-- never closed <p>b", ["a"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
    ],
    ids=range(10),
)
def test_visible_text_is_split_into_blocks(html, blocks):
    assert list(filter(None, Forest.parse([html]).texts)) == blocks


MALFORMED_HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div class=ad>",
    "</div>",
    "<li>",
    "<td>",
    "<a>",
    "</a>",
    "<",
    "x ",
    "&#",
]


@settings(database=None, deadline=None, max_examples=40)
@given(
    st.lists(
        st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS), max_size=30).map("".join),
        max_size=3,
    )
)
def test_extraction_from_malformed_html_is_independent_of_batching(pages):
    extractor = default_extractor()
    assert extractor.extract(pages) == [extractor.extract([page])[0] for page in pages]


def test_select_best_subtrees_matches_brute_force():
    rng = Random(11)
    for _ in range(60):
        parents = [0] + [rng.randrange(node) for node in range(1, 8)]
        scores = [rng.uniform(-3, 3) for _ in parents]
        valid_masks = (
            list(mask)
            for mask in product([False, True], repeat=8)
            if all(
                mask[parent] or not mask[node] for node, parent in enumerate(parents)
            )
        )
        assert select_best_subtrees(parents, scores) == max(
            valid_masks, key=np.array(scores).dot
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000)).astype(np.float32)
    labels = (features[0] > 0.5) != (features[2] > 0)
    model = BoostedTrees.fit(features[:, :4000], labels[:4000], trees=30, depth=3)
    assert np.mean((model.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.96


def test_fit_extractor_learns_from_custom_annotations(spark):
    def make_annotated_page(page_id: int) -> tuple[str, str]:
        return (
            f"<article><p>{ASIDE} {page_id}</p></article><aside>note {page_id}</aside>",
            f"note {page_id}",
        )

    rows = [*map(make_annotated_page, range(80)), (None, "x"), ("x", None)]
    annotated = with_extra_columns(make_df(spark, "html string, text string", rows))
    assert fit_extractor(annotated, max_pages=50).extract(
        [make_annotated_page(99)[0]]
    ) == ["note 99"]
    with pytest.raises(ValueError, match="no annotated page"):
        fit_extractor(annotated.filter("false"))


def test_job_extracts_article_from_every_page(spark, medium_folder):
    def extract_article(html: str) -> str:
        article_html = html[html.index("<article>") : html.index("</article>")]
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    assert collect_multiset(jobs.page_texts(spark, medium_folder)) == Counter(
        (
            page["page_id"],
            page["url"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in read_corpus_rows(medium_folder, "pages")
    )


def test_job_handles_null_duplicate_long_and_deeply_nested_pages(spark, tmp_path):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", ""),
        ("<article><p>\U0001f600</p></article>", "\U0001f600"),
        ("<article><p>\U0001f600</p></article>", "\U0001f600"),
        (
            f"<nav>{LINKS}</nav><article>{BODY * 2000}</article>",
            "\n".join(PARAGRAPHS * 2000),
        ),
        (f"{'<div>' * 20_000}<article>{BODY}", "\n".join(PARAGRAPHS)),
    ]
    corpus_dir = write_corpus(tmp_path, pages=[(None, None, html) for html, _ in cases])
    expected = Counter((None, None, text, len(text)) for _, text in cases)
    assert collect_multiset(jobs.page_texts(spark, corpus_dir)) == expected


def test_job_returns_no_rows_for_empty_input(spark, tmp_path):
    assert jobs.page_texts(spark, write_corpus(tmp_path)).collect() == []
