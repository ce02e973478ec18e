"""Each operator against brute force, a round trip or stated results, on small rows made up here."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from relata.llm.digests import digest, likeness, window_entropy
from relata.llm.embeddings import embedding_groups, tree_leaves
from relata.llm.language import identify_language
from relata.llm.lines import dedup_lines
from relata.llm.mixing import mix_sources, route
from relata.llm.packing import even_windows, pack
from relata.llm.personal import LABELLED, find_personal_data
from relata.llm.urls import RULES, judge_urls, labelled_urls
from relata.sources.sinks import write_parquet


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((60, 16))[rng.integers(0, 60, 1500)] + 0.28 * rng.standard_normal((1500, 16))
    x[7] = x[9]
    rows = [(i, [float(v) for v in np.float32(v)], 1) for i, v in enumerate(x)]
    rows += [(1500, None, 1), (1501, [0.0] * 16, 1), (1502, [float("nan")] * 16, 1), (1503, rows[0][1], None)]
    got = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93).toPandas()
    u = np.float32(x).astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    want = (u @ u.T >= 0.93).sum(1) - 1
    links = got.sort_values("vec_id")["n_links"].to_numpy()
    assert len(got) == 1504 and (links[1500:] == 0).all()
    assert (links[:1500] <= want).all() and links.sum() >= 0.99 * want.sum()


def test_near_copies_are_not_multiplied(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((9000, 32))
    x[:5000] = x[0] + 0.1 * x[:5000]
    vectors = spark.createDataFrame([(i, [float(c) for c in v], 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    assert tree_leaves(vectors.withColumnRenamed("vec_id", "id")).count() < 4 * 5 * len(x)
    got = embedding_groups(vectors, 0.93).toPandas().sort_values("vec_id")
    u = np.float32(x).astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    assert (got["n_links"].to_numpy() == (u @ u.T >= 0.93).sum(1) - 1).all()
    assert (got["component_id"].to_numpy()[:5000] == 0).all()


def test_lines_within_one_edit_go_once(spark):
    line = "a line that is long enough to count"
    rows = [(1, f"{line}\nshort"), (2, f"first\n{line}s\nshort"), (3, None), (4, line[1:]), (5, "")]
    got = {r[0]: r[1] for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: f"{line}\nshort", 2: "first", 3: None, 4: "", 5: ""}


def test_short_lines_go_when_equal_and_blank_ones_stay(spark):
    rows = [(1, "short\n\n \nend"), (2, "shore\n\n \nshort\nend")]
    got = {r[0]: (r[1], r[2]) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("short\n\n \nend", 0), 2: ("shore\n\n ", 2)}


def test_many_lines_that_share_a_half_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = "0123456789" * 4
    lines = list(dict.fromkeys(
        base[:i] + "abcd"[c] + base[i + gap :] for i, c, gap in zip(rng.integers(20, 40, 400), rng.integers(0, 4, 400), rng.integers(0, 3, 400))
    ))

    def near(x: str, y: str) -> bool:
        if len(x) > len(y):
            x, y = y, x
        cut = [i for i in range(len(y)) if x[:i] == y[:i] and x[i + (len(x) == len(y)) :] == y[i + 1 :]]
        return len(y) - len(x) <= 1 and bool(cut)

    label = list(range(len(lines)))
    for _ in lines:
        new = [min(label[j] for j, y in enumerate(lines) if j == i or near(x, y)) for i, x in enumerate(lines)]
        if new == label:
            break
        label = new
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r["doc_id"] for r in dedup_lines(docs).where("text <> ''").collect()}
    assert got == {i for i, own in enumerate(label) if own == i}


def test_mix_reaches_quotas(spark):
    assert route([([0], 10), ([0, 1], 10)], [15, 15], 3) in ([15, 15], [10, 20], [20, 10])
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.array(F.concat(F.lit("s"), F.col("id") % 3)).alias("sources"))
    got = mix_sources(docs).groupBy("sources").agg(F.sum("taken"), F.first("target")).collect()
    assert all(abs(taken - target) <= 2 for _, taken, target in got)


def test_packing_is_gapless(spark):
    sizes = [int(n) for n in np.random.default_rng(1).integers(1, 900, 300)]
    assert np.bincount(even_windows(sizes, 1000), sizes).max() <= 1000
    docs = spark.createDataFrame([(1, "some words " * 3000), (2, None), (3, "a\nb")], "doc_id long, text string")
    got = pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").toPandas()
    assert got.groupby("doc_id")["length"].sum().to_dict() == {1: 6001, 2: 1, 3: 3}
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 4096


def test_language_of_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")], "text string, lang string")
    rows = spark.createDataFrame([("the dog",), ("die hund",), (None,), ("12 !",)], "text string")
    assert [r[1] for r in identify_language(rows, labelled).collect()] == ["en", "de", "und", "und"]


def test_window_entropy_equals_counting():
    data = np.random.default_rng(2).integers(0, 9, 200).astype(np.uint8)
    for i, got in enumerate(window_entropy(data)):
        p = np.unique(data[i : i + 32], return_counts=True)[1] / 32
        assert got == pytest.approx(-(p * np.log2(p)).sum())
    assert digest("") == "" and likeness(digest("short"), digest("short")) == 1


def test_personal_data(spark):
    text = "mail a@b.example or +1 (578) 555-6437, 1.2.3.999, card 4111 1111 1111 1111; 10.0.0.1"
    rows = find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), LABELLED).collect()
    found = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in rows[0]["base"].split(","))]
    assert found == [("email", "a@b.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (578) 555-6437")]
    assert rows[1]["base"] == ""


def test_url_verdicts(spark, out_dir):
    write_parquet(spark.range(3), f"{out_dir}/counted")  # sessions that observed a write judge urls too
    rows = ["http://a.com/x", "http://b.example.com/en/1", "http://www.example.com/en/1", "https://spam-farm.example.org/en/2?x", None, "x"]
    got = judge_urls(spark.createDataFrame([(u,) for u in rows], "url string"), labelled_urls(spark), RULES).collect()
    assert [r["rule"] for r in got] == ["com/", "example.com/en/", "www.example.com/en/", None, None, None]
    assert [r["verdict"] for r in got][:4] == ["allow", "block", "allow", "block"]
