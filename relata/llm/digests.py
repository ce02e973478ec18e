"""Similarity digests of texts from their improbable byte windows."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW, POPULAR, BITS, PER_FILTER = 32, 8, 2048, 160
TYPICAL_ENTROPY = 3.6  # of 32 bytes of prose, in bits; the further from it, the rarer
_SUM = np.array([0.0, *(k * np.log2(k) for k in range(1, WINDOW + 2))])
_STEP = np.diff(_SUM)


def window_entropy(a: np.ndarray) -> np.ndarray:
    """Entropy of every window of ``WINDOW`` bytes, from the distances between equal bytes."""
    n = len(a)
    order = np.argsort(a, kind="stable")
    before = np.full(n, -1)
    same = a[order[1:]] == a[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    change, at, p = np.zeros(n + WINDOW + 1), np.arange(n), before
    for k in range(1, WINDOW):
        near = (p >= 0) & (p > at - WINDOW)
        at, p = at[near], p[near]
        if not len(at):
            break
        change[at + 1] += _STEP[k] - _STEP[k - 1]
        change[p + 1 + WINDOW] -= _STEP[k] - _STEP[k - 1]
        p = before[p]
    return np.log2(WINDOW) - np.cumsum(change)[WINDOW : n + 1] / WINDOW


def digest(text: str) -> str:
    """Hex of chained Bloom filters; a text under ``WINDOW`` bytes is one feature, an empty one none."""
    data = text.encode("utf-8", "replace")
    if len(data) < WINDOW:
        chosen = [data] if data else []
    else:
        rarity = np.abs(window_entropy(np.frombuffer(data, np.uint8)) - TYPICAL_ENTROPY)
        key = ((1 << 20) - np.round(rarity * 1000).astype(np.int64) << 40) | np.arange(len(rarity))
        least, width = key, 1
        while width < WINDOW and len(least) > width:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        wins = np.bincount(least & ((1 << 40) - 1))
        chosen = [data[i : i + WINDOW] for i in np.flatnonzero(wins >= min(POPULAR, wins.max()))]
    marks = np.fromiter((xxhash.xxh64_intdigest(f) for f in dict.fromkeys(chosen)), np.uint64)
    out = []
    for i in range(0, len(marks), PER_FILTER):
        bits = np.zeros(BITS, np.uint8)
        for k in range(5):
            bits[(marks[i : i + PER_FILTER] >> np.uint64(11 * k)) & np.uint64(BITS - 1)] = 1
        out.append(np.packbits(bits).tobytes().hex())
    return "".join(out)


def likeness(a: str, b: str) -> float:
    """0 to 1: shared bits beyond chance, each filter of the shorter chain at its best match."""
    if not a or not b or a == b:
        return float(a == b)
    x, y = sorted((np.frombuffer(bytes.fromhex(s), np.uint64).reshape(-1, BITS // 64) for s in (a, b)), key=len)
    held = np.bitwise_count(y).sum(1, dtype=float)
    scores = []
    for row in x:
        own, both = float(np.bitwise_count(row).sum()), np.bitwise_count(y & row).sum(1, dtype=float)
        chance, most = own * held / BITS, np.minimum(own, held)
        scores.append(np.clip((both - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return float(np.mean(scores))


def with_next(docs: DataFrame, partitions: int) -> DataFrame:
    """doc_id, text, bucket, guest in id order: each bucket ends with the next one's first rows."""
    cuts = [i / partitions for i in range(partitions)]
    low, cut = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", cuts, 10000)).first()
    starts = sorted({low, *(cut or [])} - {None}) or [0]
    at = F.greatest(F.lit(1), F.size(F.filter(F.lit(starts), lambda s: s <= F.col("doc_id"))))
    home = F.struct(at.alias("bucket"), F.lit(False).alias("guest"))
    away = F.struct(F.when(at == 1, len(starts)).otherwise(at - 1).alias("bucket"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id").isin(starts), F.array(home, away)).otherwise(F.array(home))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.inline(places))
    return rows.repartitionByRange(partitions, "bucket").sortWithinPartitions("bucket", "guest", "doc_id", "text")


def digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document and of its text with the last half taken from the next document."""
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for doc, text, bucket, guest in batch.itertuples(index=False):
                mark = digest(text)
                if last and last[2] == bucket:
                    half = len(last[1]) // 2
                    edited = last[1][: len(last[1]) - half] + text[:half]
                    new = digest(edited)
                    sha = hashlib.sha256(edited.encode()).hexdigest()
                    out.append((last[0], len(last[1]), sha, last[3], new, likeness(last[3], new), likeness(last[3], mark)))
                last = None if guest else (doc, text, bucket, mark)
            yield pd.DataFrame(out, columns=columns)

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInPandas(run, schema)
