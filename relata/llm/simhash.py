"""SimHash near duplicates through a Gray-order hierarchical index."""

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.components import components
from relata.llm.tiles import TILE_ROWS, tiles
from relata.sources.scratch import materialize

FANOUT = 16


def fingerprint(text: str | None, words: int) -> int:
    """Signed 64-bit SimHash of the word shingles; zero for null or blank text."""
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    h = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = sum(
        np.unpackbits(h[i : i + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        for i in range(0, len(h), 65536)
    )
    return int(np.packbits(ones * 2 > len(h)).view(">i8")[0])


def near_codes(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each code the position of its group's first member, linking codes within ``distance``.

    Codes are sorted by Gray rank; every tree node keeps the bits its codes share, and a search
    drops a node once the differences gathered on the way down exceed ``distance``.
    """
    rank = codes.copy()
    for s in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(s)
    order = np.argsort(rank, kind="stable")
    c, n = codes[order], len(codes)
    levels = [(c, np.full(n, ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        value, mask = levels[-1]
        at = np.arange(0, len(value), FANOUT)
        ones, either = np.bitwise_and.reduceat(value, at), np.bitwise_or.reduceat(value, at)
        same = np.bitwise_and.reduceat(mask, at) & ~(ones ^ either)
        levels.append((ones & same, same))
    label = np.arange(n)
    for start in range(0, n, 256):
        q = np.arange(start, min(n, start + 256))
        node, gone, seen = np.zeros_like(q), np.zeros(len(q), np.int64), np.zeros(len(q), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            value, mask = levels[depth]
            if depth < len(levels) - 1:
                kids = node[:, None] * FANOUT + np.arange(FANOUT)
                live = kids < len(value)
                q, gone, seen = (np.broadcast_to(x[:, None], kids.shape)[live] for x in (q, gone, seen))
                node = kids[live]
            gone = gone + np.bitwise_count((c[q] ^ value[node]) & mask[node] & ~seen)
            near = gone <= distance
            q, node, gone, seen = q[near], node[near], gone[near], mask[node[near]]
        while len(q):
            a, b = label[q], label[node]
            low, high = np.minimum(a, b), np.maximum(a, b)
            if (low == high).all():
                break
            np.minimum.at(label, high, low)
            while (label != label[label]).any():
                label = label[label]
    out = np.empty(n, np.int64)
    out[order] = order[label]
    return out


def simhash_groups(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id for every row of ``docs``.

    Codes within ``distance`` bits agree on one of distance + 1 bit blocks, so codes are dealt by
    block value. A large block is cut into chunks that meet pairwise: no task holds all of it.
    """

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, words)).astype("int64")

    marked = materialize(docs.select("doc_id", code("text").alias("code")), "fingerprints")
    blocks = distance + 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    keys = F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("code", 64 - cuts[i + 1]), 64 - cuts[i + 1] + cuts[i]).alias("bits"))
        for i in range(blocks)
    ))
    dealt = marked.select("code").distinct().select("code", F.inline(keys))
    dealt = tiles(dealt, ["block", "bits"], "code")
    # Small blocks share a call: the index compares whole codes, so only true links come out.
    calls = marked.count() * blocks // TILE_ROWS + 1
    dealt = dealt.withColumn("call", F.pmod(F.xxhash64("block", "bits", "low", "high"), F.lit(calls)))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        codes = rows["code"].to_numpy()
        first = codes[near_codes(codes.view(np.uint64), distance)]
        return pd.DataFrame({"a": codes, "b": first})[codes != first]

    edges = dealt.groupBy("call").applyInPandas(link, "a long, b long")
    groups = components(edges)
    found = marked.join(groups, marked["code"] == groups["node"], "left")
    found = found.withColumn("group", F.coalesce("component", "code"))
    least = found.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three bits apart."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, distance=3)
