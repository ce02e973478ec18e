"""Periodic runs of words: stretches that repeat themselves at a fixed distance."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_WORDS = 1 << 19  # words searched together; a longer text is searched alone


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit hash of each pair."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Grams:
    """Hashes of the n words from every position, for any n, built up by doubling."""

    def __init__(self, words: np.ndarray):
        self.doubled = [_mixed(words.astype(np.uint64), np.uint64(1))]

    def __call__(self, n: int) -> np.ndarray:
        level = n.bit_length() - 1
        while len(self.doubled) <= level:
            last = self.doubled[-1]
            self.doubled.append(_mixed(last, self._later(last, 1 << len(self.doubled) - 1)))
        whole = self.doubled[level]
        return whole if n == 1 << level else _mixed(whole, self._later(whole, n - (1 << level)))

    @staticmethod
    def _later(codes: np.ndarray, by: int) -> np.ndarray:
        """Codes ``by`` positions on; beyond the end, values that equal no other."""
        end = np.arange(by, dtype=np.uint64)
        return np.concatenate([codes[by:], _mixed(end, np.uint64(len(codes)))])[: len(codes)]


def _seeds(grams: Grams, low: int, high: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(lag, position) of equal grams ``low`` to ``high`` - 1 apart, first ones at multiples of ``size``.

    By lag, then position. There are at most 2 (high - low) / size for each word, however often
    a gram occurs.
    """
    code = grams(size)
    bits = np.uint64((len(code) + high).bit_length())
    keys = np.sort((code >> bits << bits) | np.arange(len(code), dtype=np.uint64))
    near = np.diff(keys) < high
    keys = keys[np.append(near, False) | np.insert(near, 0, False)]
    spots = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(spots % size == 0)
    start = np.searchsorted(keys, keys[first] + np.uint64(low))
    count = np.searchsorted(keys, keys[first] + np.uint64(high)) - start
    at = np.repeat(spots[first], count)
    other = spots[np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)]
    same = code[at] == code[other]
    lag, at = (other - at)[same], at[same]
    order = np.lexsort((at, lag))
    return lag[order], at[order]


def periodic_runs(words: np.ndarray, longest: int, least: int) -> np.ndarray:
    """(start, length, period) of every run of at least ``least`` words and two periods.

    ``words`` are ids, with two edges of unique ids in front and one after each text; no text has
    more than ``longest`` words. A run of period q repeats max(least - q, q) words at lag q, so it
    holds an aligned gram of half that size: grams seed the search. Seeds that touch on one lag
    lie in one stretch, which is extended once, at its outer ends.
    """
    grams, found, low, high = Grams(words), [np.empty((0, 3), np.int64)], 1, max(2, 2 * least // 3)
    while 2 * low <= longest:
        size = (min(max(least - q, q) for q in range(low, min(high, low + least))) + 1) // 2
        lag, at = _seeds(grams, low, high, size)
        fresh = np.ones(len(at), bool)
        fresh[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + size)
        lag, start, end = lag[fresh], at[fresh], at[np.append(fresh[1:], True)[: len(at)]] + size
        for level in reversed(range((size - 1).bit_length())):
            code, step = grams(1 << level), 1 << level
            before = np.maximum(start - step, 0)
            start = np.where(code[before] == code[start - step + lag], start - step, start)
            after = np.minimum(end + lag, len(code) - 1)
            end = np.where(code[end] == code[after], end + step, end)
        length = end + lag - start
        found.append(np.stack([start, length, lag], 1)[length >= np.maximum(least, 2 * lag)])
        low, high = high, 2 * high
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats at multiples of its period.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]], least: int) -> list[tuple]:
    """(starts, lengths, periods, text without repeats) of each text, given as words."""
    place: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts])
    ids = [np.array([-1, -2])]
    for i, text in enumerate(texts):
        ids += [np.fromiter((place.setdefault(w, len(place)) for w in text), np.int64, len(text)), np.array([-3 - i])]
    begin = 2 + np.cumsum(sizes + 1) - sizes - 1
    runs = periodic_runs(np.concatenate(ids), int(sizes.max(initial=0)), least)
    cuts = np.searchsorted(runs[:, 0], np.append(begin, begin[-1] + sizes[-1] + 1))
    out = []
    for text, start, a, b in zip(texts, begin, cuts, cuts[1:]):
        own = runs[a:b] - [start, 0, 0]
        if len(own):
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            text = [text[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        out.append((own[:, 0], own[:, 1], own[:, 2], b" ".join(text).decode()))
    return out


def _find(texts: pd.Series, least: int) -> pd.DataFrame:
    out, waiting, words = [], [], 0
    for text in texts:
        waiting.append((text or "").encode("utf-8", "replace").split())
        words += len(waiting[-1])
        if words > CHUNK_WORDS:
            out += _search(waiting, least)
            waiting, words = [], 0
    if waiting:
        out += _search(waiting, least)
    return pd.DataFrame(out, columns=["starts", "lengths", "periods", "collapsed"])


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``docs`` with runs, an array of (start, length, period) in words, and collapsed.

    A run is a longest stretch in which words one period apart are equal; it has at least
    ``least`` words and two periods. ``collapsed`` is the text with each run's first period only,
    its words joined by single spaces. Words end at ASCII white space. Null and blank texts have
    no runs and an empty ``collapsed``. Input columns of these names are replaced; every row is
    searched on its own, so repeated rows get equal results.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        return _find(texts, least)

    found = docs.withColumn("_found", find(F.col("text").cast("string")))
    runs = F.arrays_zip(
        F.col("_found.starts").alias("start"), F.col("_found.lengths").alias("length"), F.col("_found.periods").alias("period")
    )
    runs = runs.cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    return found.withColumns({"runs": runs, "collapsed": F.col("_found.collapsed")}).drop("_found")


def run_digests(docs: DataFrame) -> DataFrame:
    """doc_id, number of runs, the longest run and checksums of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.select("doc_id", "runs", "collapsed", longest.alias("run"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("run.start")).alias("start"),
        F.col("run.length").alias("length"),
        (-F.col("run.period")).alias("period"),
        F.expr("1000 * run.length div -run.period").alias("exponent_milli"),
        "runs_sha256",
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
