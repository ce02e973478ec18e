"""Main text of small pages made up here."""

import time

import numpy as np
import pytest

from relata.llm.html import best_run, extract_text, learn_weights, main_text
from relata.llm.labelled_pages import labelled_pages

WEIGHTS = learn_weights(labelled_pages())
FIRST, SECOND = "the first words of the text", "and the words that follow them"


@pytest.mark.parametrize("page", [
    '<article><p>{}</p><img src="/ads/x.jpg" alt="share"><p>{}</p></article>',
    '<body class="has-sidebar"><article class="post comments-open"><p>{}</p><p>{}</p></article></body>',
    "<html><head><title>name</title><body><p>{}</p><p>{}</p></body></html>",
    "<head><title>name</title><p>{}<p>{}",
    '<p class="ad">buy<p>{}<p>{}',
    '<ul><li class="cookie-notice">accept<li>menu</ul><p>{}</p><p>{}</p>',
    '<form id="page"><nav>menu</nav><main><p>{}</p><p>{}</p></main></form>',
    '<p>{}</p><div class="ad"><div>buy</div> now</div><p>{}</p>',
])
def test_only_notices_are_left_out(page):
    text = main_text(page.format(FIRST, SECOND), WEIGHTS)
    assert FIRST in text and SECOND in text and "buy" not in text and "accept" not in text


ARTICLE = "<h1>A title</h1><p>One text &amp; more\n of it.</p><ul><li>item</li></ul><p>The end.</p>"


@pytest.mark.parametrize("beside", [
    '<div class="comment-list"><p>I liked the first words of the text a lot</p></div>',
    '<div class="share-buttons">Share this text with all your friends</div>',
    '<div class="footer">All rights reserved by the people who wrote it</div>',
    "<footer><p>All rights reserved by the people who wrote it</p></footer>",
    '<section id="comments"><ol><li><p>I liked the first words of the text a lot</p></li></ol></section>',
    "<p>Words that follow the text</p>",
])
def test_only_the_article_stays(beside):
    page = f"<html><body><nav><ul><li>menu</li></ul></nav>{beside}<article>{ARTICLE}</article>{beside}</body></html>"
    assert main_text(page, WEIGHTS) == "A title\n\nOne text & more of it.\n\nitem\n\nThe end."


@pytest.mark.parametrize("around", ["{}", "<div>{}</div>", '<div class="x1"><div>{}</div></div>', '<div class="post-content">{}</div>'])
def test_pages_that_mark_nothing(around):
    text = f"<h1>A title of the text</h1><p>{FIRST}</p><p>{SECOND}</p>"
    page = f"<body><nav><ul><li>menu</li></ul></nav>{around.format(text)}<div class='comments'><p>I liked it</p></div><footer>All rights reserved</footer>"
    assert main_text(page, WEIGHTS) == f"A title of the text\n\n{FIRST}\n\n{SECOND}"


def test_share_text_inside_the_article_goes():
    page = f'<article>{ARTICLE}<div class="share-buttons">Share this text with all your friends</div><p>After it.</p></article>'
    assert main_text(page, WEIGHTS).endswith("The end.\n\nAfter it.")


def test_best_run_equals_brute_force():
    rng = np.random.default_rng(4)
    for n in [0, 1, *rng.integers(2, 40, 200)]:
        scores = rng.integers(-5, 5, n).tolist()
        sums = [sum(scores[a:b]) for a in range(n) for b in range(a, n + 1)]
        start, end = best_run(scores)
        assert sum(scores[start:end]) == max([0, *sums])


@pytest.mark.parametrize("part", ["<a ", '<p x="', "<div>", "</p>", "<", "<!--", "<p>&amp", "<p>x", "<script>", "x=' "])
def test_long_broken_pages_take_linear_time(part):
    began = time.monotonic()
    main_text(part * (1_000_000 // len(part)), WEIGHTS)
    assert time.monotonic() - began < 30


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "<p>two words of text</p>", 5), (3, "<p>two words of text</p>", 5), (None, "<br>", 5)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    got = [r["text"] for r in extract_text(pages, pages).collect()]
    assert got == ["", "", "two words of text", "two words of text", ""]
    assert extract_text(pages.limit(0), pages.limit(0)).count() == 0
