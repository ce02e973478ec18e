"""Personal data: patterns against plain searches, the best path against all paths, and context.

All names, numbers and addresses here are made up for the tests.
"""

import itertools
import random
import re
import time

import numpy as np
import pytest

from relata.llm.personal import KINDS, LABELLED, ShapeTagger, email_spans, find_personal_data, marked_runs


@pytest.fixture(scope="module")
def tagger():
    return ShapeTagger(LABELLED)


def test_emails_equal_a_plain_search():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices("ab.@-% é", k=rng.randrange(16)))
        assert [s[1:] for s in email_spans(text)] == [m.span() for m in plain.finditer(text)], text


def test_long_words_take_linear_time():
    start = time.monotonic()
    assert email_spans("x" * 1_000_000 + "@y") == []
    assert email_spans("é" * 1_000_000 + "@y.example") == []
    assert len(email_spans("a@b.c%" * 100_000)) == 100_000
    assert time.monotonic() - start < 10


def test_best_tags_equal_all_paths(tagger):
    runs = ["call 555-010-2030 or 555 0199", "a@b.example 10.0.0.1", "at (020) 555-0199 1.2.3.4"]
    for words, tags in zip(map(str.split, runs), tagger.decode([r.split() for r in runs])):
        scores = tagger.scores(tagger.chain(words))
        paths = itertools.product(range(len(KINDS) + 1), repeat=len(words))
        total = lambda p: sum(scores[i][t] for i, t in enumerate(p)) + sum(tagger.move[a, b] for a, b in zip(p, p[1:]))
        assert np.isclose(total(tags), max(map(total, paths)))


def test_runs_hold_the_words_around():
    text = "one two three 4 five six seven eight 9"
    words = [[text[a:b] for a, b in run] for run in marked_runs(text)]
    assert words == [["two", "three", "4", "five", "six"], ["seven", "eight", "9"]]
    assert marked_runs("no marks") == marked_runs("") == []


def test_context_decides(spark):
    texts = ["they said ssn 123-45-6789 aloud", "please call 555-013-4567 today", "the order 555-013-4567 came", None, ""]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in find_personal_data(docs, LABELLED).collect()}
    assert [rows[i].spans for i in range(5)] == ["", "phone:12:24", "", "", ""]
