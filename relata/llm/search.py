"""Ranked lexical search in reverse: documents stream through an index of the queries' terms."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 16_000_000  # query text indexed, and broadcast, at a time
CHUNK_DOCS = 256

# Term characters are ASCII letters and digits, and everything beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order; none for null."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class QueryIndex:
    """Inverted index over the terms of a block of queries: which queries hold each term."""

    def __init__(self, texts: list[str | None]):
        own = [set(terms(t)) for t in texts]
        self.place = {t: i for i, t in enumerate(sorted(set().union(*own)))}
        held = sorted((self.place[t], q) for q, ts in enumerate(own) for t in ts)
        rows = np.array(held, np.int64).reshape(-1, 2)
        self.queries = rows[:, 1]
        self.starts = np.searchsorted(rows[:, 0], np.arange(len(self.place) + 1))
        self.size = len(texts)

    def counts(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms per text, and (text, term, times) of every indexed term in them."""
        sizes, found = [], []
        for text in texts:
            words = terms(text)
            sizes.append(len(words))
            found.append(np.fromiter((i for i in map(self.place.get, words) if i is not None), np.int64))
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        cells, times = np.unique(rows * max(1, len(self.place)) + np.concatenate([*found, np.empty(0, np.int64)]), return_counts=True)
        return np.array(sizes, np.int64), *np.divmod(cells, max(1, len(self.place))), times


def best_of(found: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` best rows (score, then least document) of every query."""
    found = found.sort_values(["query", "score", "doc_id"], ascending=[True, False, True], kind="stable")
    return found[found.groupby("query").cumcount() < most]


def _search_block(docs: DataFrame, texts: list[str | None], most: int) -> DataFrame:
    """(query, doc_id, score): each task keeps ``most`` rows a query, so few rows are merged."""
    context = docs.sparkSession.sparkContext
    index = context.broadcast(QueryIndex(texts))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, docs_seen, length = np.zeros(len(index.value.place), np.int64), 0, 0
        for batch in batches:
            sizes, _, term, _ = index.value.counts(batch["text"])
            holders += np.bincount(term, minlength=len(holders))
            docs_seen, length = docs_seen + int((sizes > 0).sum()), length + int(sizes.sum())
        held = np.flatnonzero(holders)
        yield pd.DataFrame({"term": [-2, -1, *held], "n": [length, docs_seen, *holders[held]]})

    rows = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    totals = dict(map(tuple, rows))
    length, n_docs = totals.pop(-2, 0) or 0, totals.pop(-1, 0) or 0
    holders = np.zeros(len(index.value.place), np.int64)
    holders[list(totals)] = list(totals.values())
    weights = context.broadcast(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, starts, size = index.value.queries, index.value.starts, index.value.size
        best = pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype="int64")
        floor = np.zeros(size, np.int64)  # a query's worst kept score, once it has ``most`` rows
        for batch in batches:
            for at in range(0, len(batch), CHUNK_DOCS):
                part = batch.iloc[at : at + CHUNK_DOCS]
                sizes, row, term, times = index.value.counts(part["text"])
                middle = 10 + 90 * sizes * n_docs // max(1, length)
                points = weights.value[term] * (1_000_000_000 * times // (1000 * times + 8 * middle[row]))
                fan = starts[term + 1] - starts[term]
                spot = np.arange(fan.sum()) + np.repeat(starts[term] - np.cumsum(fan) + fan, fan)
                cell = np.repeat(row, fan) * size + queries[spot]
                # Sums stay far below 2^53, so adding them as doubles is exact.
                sums = np.bincount(cell, np.repeat(points, fan), len(part) * size).astype(np.int64).reshape(-1, size)
                row, query = np.nonzero((sums > 0) & (sums >= floor))
                if len(row):
                    new = pd.DataFrame({"query": query, "doc_id": part["doc_id"].to_numpy()[row], "score": sums[row, query]})
                    best = best_of(pd.concat([best, new]), most)
                    full = best.groupby("query")["score"].agg(["size", "min"])
                    full = full[full["size"] == most]
                    floor[full.index.to_numpy()] = full["min"]
        yield best

    found = docs.where("doc_id is not null").select("doc_id", "text")
    return found.mapInPandas(score, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` best documents for each of ``queries``.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are ignored. Queries
    are indexed in blocks of bounded text, and all documents stream through each block's index.
    Null texts have no terms; documents without id count in the statistics but are not returned.
    Repeated rows of ``queries`` count once, those of ``docs`` each; equal scores go by doc_id.
    """
    spark, found = docs.sparkSession, []

    def close(block: list) -> None:
        names = [(i, len(found), r["item_id"]) for i, r in enumerate(block)]
        names = spark.createDataFrame(names, "query long, block long, item_id long")
        found.append(_search_block(docs, [r["text"] for r in block], most).join(names, "query"))
        block.clear()

    block, chars = [], 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        block.append(row)
        chars += len(row["text"] or "")
        if chars > BLOCK_CHARS:
            close(block)
            chars = 0
    if block:
        close(block)
    schema = "item_id long, rank int, doc_id long, score long"
    if not found:
        return spark.createDataFrame([], schema)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item_id", "block", "query").orderBy(F.desc("score"), "doc_id")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
