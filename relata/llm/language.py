"""Language identification with bit-sliced Bloom filters of letter trigrams."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SLOTS = 1 << 20
MASK_BITS = 64
NOT_LETTERS = regex.compile(r"\P{L}+")


def trigrams(text: str | None) -> np.ndarray:
    """Hashes of the letter trigrams, words padded with one space; empty without letters."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not words:
        return np.empty(0, np.uint32)
    c = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32)
    return (c[:-2] * np.uint32(0x9E3779B1)) ^ (c[1:-1] * np.uint32(0x85EBCA77)) ^ (c[2:] * np.uint32(0xC2B2AE3D))


def slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return grams >> np.uint32(12), (grams * np.uint32(0x27D4EB2F)) >> np.uint32(12)


class LanguageFilters:
    """Masks of languages per slot, 64 languages each: a lookup ands two masks and has them all at once."""

    def __init__(self, texts: list[str], langs: list[str]):
        self.langs = sorted(set(langs))
        self.masks = np.zeros((-(-len(self.langs) // MASK_BITS), SLOTS), np.uint64)
        if not self.langs:
            return
        own = {lang: [] for lang in self.langs}
        for text, lang in zip(texts, langs):
            own[lang].append(trigrams(text))
        counted = []
        for lang in self.langs:
            grams, times = np.unique(np.concatenate(own.pop(lang)), return_counts=True)
            counted.append((grams, times / max(1, times.sum())))
        known = np.unique(np.concatenate([grams for grams, _ in counted]))
        most = np.zeros(len(known))
        for grams, share in counted:
            at = np.searchsorted(known, grams)
            most[at] = np.maximum(most[at], share)
        filled = []
        for i, (grams, share) in enumerate(counted):
            mask, bit = self.masks[i // MASK_BITS], np.uint64(1 << i % MASK_BITS)
            for at in slots(grams[share >= 0.5 * most[np.searchsorted(known, grams)]]):
                mask[at] |= bit
            filled.append(np.count_nonzero(mask & bit) / SLOTS)
        self.false = np.square(filled)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its share among all languages' hits, and the share of trigrams that it knows."""
        grams = trigrams(text)
        if not len(grams) or not self.langs:
            return "und", 0.0, 0.0
        first, second = slots(grams)
        hits = []
        for mask in self.masks:
            found = mask[first] & mask[second]
            bits = range(min(MASK_BITS, len(self.langs) - len(hits)))
            hits += [np.count_nonzero(found & np.uint64(1 << i)) for i in bits]
        real = np.clip((np.array(hits) / len(grams) - self.false) / (1 - self.false), 0, 1)
        best = int(real.argmax())
        return self.langs[best], float(real[best] / max(real.sum(), 1e-12)), float(real[best])


def language_sample(labelled: DataFrame, rows: int) -> list[Row]:
    """About ``rows`` different labelled texts, dealt evenly over the languages; rare ones give all.

    Texts are chosen by hash. At most ``rows`` languages, those with the most texts, are learned.
    """
    known = labelled.where("text is not null and lang is not null")
    known = known.select("text", "lang", F.xxhash64("text", "lang").alias("hash"))
    texts = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    texts = texts.orderBy(F.desc("texts"), "lang").limit(rows).collect()
    if not texts:
        return []
    each = rows / len(texts)
    last = [(r["lang"], min(2**63 - 1, int(2**64 * each / r["texts"]) - 2**63)) for r in texts]
    last = F.broadcast(labelled.sparkSession.createDataFrame(last, "lang string, last long"))
    chosen = known.join(last, "lang").where("hash <= last")
    return chosen.groupBy("hash").agg(F.first("text").alias("text"), F.first("lang").alias("lang")).collect()


def language_predictor(labelled: DataFrame, sample_rows: int = 1000) -> Callable[[str], Column]:
    """A function of a text column that gives a struct of lang, score and known.

    ``lang`` is ``und`` for null texts, texts without letters, and where ``labelled`` (text, lang)
    names no language. ``known`` is the share of the text's trigrams that are common in ``lang``.
    """
    rows = language_sample(labelled, sample_rows)
    filters = LanguageFilters([r["text"] for r in rows], [r["lang"] for r in rows])
    filters = labelled.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double, known double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([filters.value.predict(t) for t in texts], columns=["lang", "score", "known"])

    return predict


def identify_language(docs: DataFrame, labelled: DataFrame, sample_rows: int = 1000) -> DataFrame:
    """``docs`` with lang_pred and score (columns of these names are replaced).

    They are ``und`` and 0 for null texts and texts without letters. The filters are fitted on about
    ``sample_rows`` rows of ``labelled`` (text, lang).
    """
    found = docs.withColumn("_found", language_predictor(labelled, sample_rows)("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify_language(docs.select("doc_id", "held_out", "text"), docs.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
