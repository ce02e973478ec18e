"""Periodic runs against testing every start and period, on words made up for the test."""

import hashlib
import random

import pytest

from relata.llm import periods
from relata.llm.periods import find_runs, run_digests


def brute_force(words, least=12):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, 2 * q):
                found.setdefault((start, end - start), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, length, q) for (s, length), q in found.items())


def texts():
    rng = random.Random(7)
    out = ["", None, "  \n", "one", "a " * 11, "a " * 12, "é \t" * 30, "a b " * 6 + "a", "x y " * 13]
    for size in (2, 2, 3, 5):  # few different words give many overlapping runs
        out += [" ".join(rng.choices("abcdefgh"[:size], k=rng.randrange(5, 130))) for _ in range(40)]
    morse = ["a"]
    while len(morse) < 128:
        morse += ["b" if w == "a" else "a" for w in morse]
    out += [" ".join(morse), " ".join(morse * 3)]
    for _ in range(60):
        own = [f"w{rng.randrange(30)}" for _ in range(rng.randrange(1, 60))]
        head, tail = ([f"w{rng.randrange(30)}" for _ in range(rng.randrange(20))] for _ in range(2))
        out.append(" ".join(head + (own * 6)[: rng.randrange(1, 6 * len(own))] + tail))
    return out


@pytest.mark.parametrize("chunk", [40, periods.CHUNK_WORDS])
def test_runs_equal_brute_force(chunk, monkeypatch):
    monkeypatch.setattr(periods, "CHUNK_WORDS", chunk)
    every = texts()
    found = periods._find(every, 12)
    for text, row in zip(every, found.itertuples(index=False), strict=True):
        words = (text or "").encode().split()
        runs = brute_force(words)
        assert list(zip(row.starts, row.lengths, row.periods)) == runs, text
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_one_word_a_hundred_thousand_times():
    row = periods._find(["on " * 100_000], 12).iloc[0]
    assert (list(row["starts"]), list(row["lengths"]), list(row["periods"]), row["collapsed"]) == ([0], [100_000], [1], "on")


def test_digests_and_clashing_columns(spark):
    rows = [(1, "x " + "a b c " * 5, "own"), (2, None, "own"), (2, None, "own"), (None, "a", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in run_digests(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(got[1]) == (1, 1, 1, 15, 3, 5000, sha("1,15,3\n"), sha("x a b c"))
    assert tuple(got[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert find_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]
    assert find_runs(docs.limit(0)).count() == 0
