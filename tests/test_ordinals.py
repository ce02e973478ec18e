"""Distributed numbering and ranking: exact results whatever the split, even with a hot group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from relata.operators.ordinals import number_rows, rank_within_groups


def _skewed_rows(n=3000, seed=7):
    """Made-up rows: region 'hot' holds two thirds of them, values with many ties, a null
    region."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        region = "hot" if r < 0.66 else ("cold" if r < 0.9 else None)
        rows.append((i, region, float(rng.randint(0, 50))))
    return rows


def test_number_rows_is_a_dense_permutation(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, region string, value double")
    for parts in (1, 3, 8):
        numbered = number_rows(
            df.repartition(5), [F.col("value").desc(), F.col("id").asc()], "pos", partitions=parts
        ).collect()
        got = [r.id for r in sorted(numbered, key=lambda r: r.pos)]
        expected = [r[0] for r in sorted(rows, key=lambda r: (-r[2], r[0]))]
        assert got == expected
        assert sorted(r.pos for r in numbered) == list(range(1, len(rows) + 1))


def test_number_rows_from_offset(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "id long")
    got = sorted(r.n for r in number_rows(df, [F.col("id")], "n", start=101).collect())
    assert got == list(range(101, 111))


def test_rank_within_hot_group_matches_brute_force(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, region string, value double")
    expected = {}
    for i, region, value in rows:
        same = [v for _, g, v in rows if g == region]
        expected[i] = 1 + sum(1 for v in same if v > value)
    for parts in (2, 8, 16):
        ranked = rank_within_groups(
            df.repartition(7), ["region"], "value", "rank", partitions=parts
        )
        got = {r.id: r["rank"] for r in ranked.collect()}
        assert got == expected


def test_ties_become_one_row_before_they_are_ranked(spark):
    tied = spark.range(200_000).selectExpr("id", "cast(null as string) region", "1.5D value")
    other = spark.createDataFrame([(-1, None, 2.0), (-2, None, None), (-3, "a", 1.5)], "id long, region string, value double")
    ranked = rank_within_groups(tied.union(other), ["region"], "value", "rank", partitions=4)
    got = {(r.region, r.value, r["rank"]): r["count"] for r in ranked.groupBy("region", "value", "rank").count().collect()}
    assert got == {(None, 1.5, 2): 200_000, (None, 2.0, 1): 1, (None, None, 200_002): 1, ("a", 1.5, 1): 1}
