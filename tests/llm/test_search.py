"""Ranked search against scoring every document for every query, on words made up for the test."""

import math
import random
import re
from collections import Counter

from relata.llm import search as module
from relata.llm.search import search

DOCS, ITEMS = "doc_id long, text string, score int", "item_id long, text string, rank int"


def brute_force(docs, items, most):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(d, Counter(words(t))) for d, t, *_ in docs]
    n, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    out = []
    for item, text, *_ in dict.fromkeys(items):
        scores = []
        for d, c in counts:
            m = 10 + 90 * c.total() * n // max(1, length)
            total = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(words(text)) if c[w]
            )
            if total and d is not None:
                scores.append((-total, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:most])]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["The", "the", "É", "é", "x1", "a_b", "c-d", "日本", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = [(i, text(rng.randrange(1, 40)), 0) for i in range(700)]
    docs += [(700, None, 0), (701, "", 0), (702, "?! .", 0), (None, text(9), 0), (703, docs[5][1], 0), docs[5], (704, "w1 " * 50_000, 0)]
    items = [(i, text(6), 0) for i in range(12)] + [(12, None, 0), (13, "absent", 0), (14, "", 0), (0, "W1 w1", 0)]
    items.append(items[0])
    got = lambda: sorted(map(tuple, search(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS)).collect()))
    want = brute_force(docs, items, 10)
    assert got() == want
    monkeypatch.setattr(module, "BLOCK_CHARS", 60)  # several blocks of queries
    assert got() == want


def test_search_of_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", 0)], DOCS)
    assert search(none, spark.createDataFrame([(1, "a", 0)], ITEMS)).count() == 0
    assert search(some, spark.createDataFrame([], ITEMS)).count() == 0
