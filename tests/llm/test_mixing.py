"""Mixing of sources on small rows made up here."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from relata.llm.mixing import mix_sources, route, with_targets

DOCS = "doc_id long, text string, sources array<string>, size string"


def shares(sizes: list[int], weights: list[int], passes: int) -> list[float]:
    """Shares of all tokens by weight, filled up source by source."""
    left, open_, out = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > passes * sizes[i]}
        for i in full or open_:
            out[i] = float(passes * sizes[i]) if full else unit * weights[i]
        left -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def test_targets_equal_filling_up_one_by_one(spark):
    assert shares([10, 100], [3, 1], 3) == [30.0, 80.0]
    rng = np.random.default_rng(1)
    for sizes in ([10, 100], [0, 0], [5], [int(10 ** e) for e in rng.uniform(0, 6, 40)]):
        held = spark.createDataFrame([(f"s{i:02}", n) for i, n in enumerate(sizes)], "source string, held long")
        got = [r["target"] for r in with_targets(held, (3, 1), 3, sum(sizes)).orderBy("source").collect()]
        assert np.allclose(got, shares(sizes, [(3, 1)[i % 2] for i in range(len(sizes))], 3))


def test_route_equals_brute_force():
    patterns, wanted = [([0], 2), ([0, 1], 2), ([1], 1)], [4.0, 3.0]
    got = route(patterns, wanted, 2)

    def cost(taken: tuple[int, ...]) -> int:
        return sum(2 * (k // size) + 1 for (_, size), n in zip(patterns, taken) for k in range(n))

    fits = [t for t in product(range(5), range(5), range(3)) if sum(t) == 7 and t[0] <= 4 and t[2] <= 3]
    assert sum(got) == 7 and cost(got) == min(map(cost, fits))


def test_overlapping_sources_come_near_their_targets(spark):
    own = [["a"], ["b"], ["a", "b"], ["c"], [None, "d"], None]
    rows = [(i, "one two", own[i % 6], "x") for i in range(1200)]
    got = mix_sources(spark.createDataFrame(rows, DOCS))
    assert got.count() == 1200 and got.where("taken > 3 * size").isEmpty()
    taken = got.groupBy("sources").agg(F.sum("taken")).collect()
    taken = {tuple(r[0] or [None]): r[1] for r in taken}
    # Weights 1, 2, 3, 1, 2 of 2,400 words; c stops at three times its 400.
    assert abs(taken["c",] - 800) <= 2
    assert abs(taken["a",] + taken["b",] + taken["a", "b"] - 800) <= 4
    assert abs(taken[None,] + taken[None, "d"] - 800) <= 4


def test_many_sources(spark):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.array(F.hex("id")).alias("sources"))
    total, least, most = mix_sources(docs).agg(F.sum("taken"), F.min("taken"), F.max("taken")).first()
    assert total > 0 and least >= 0 and most <= 6


def test_odd_rows(spark):
    rows = [(1, "a b", ["s"], "x"), (1, "a b", ["s"], "x"), (2, None, ["s"], "x"), (3, " ", [None], None), (None, "a b c", None, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mix_sources(docs).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 2, 2, 3] and all(r["taken"] <= 3 * r["size"] for r in got)
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("doc_id in (2, 3)")).agg(F.sum("taken")).first()[0] == 0
