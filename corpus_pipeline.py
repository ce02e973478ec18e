"""From raw documents to packed training windows, one written stage after the other."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.language import language_predictor
from relata.llm.lines import dedup_lines
from relata.llm.mixing import mix_sources
from relata.llm.packing import pack
from relata.llm.simhash import simhash_groups
from relata.sources.scratch import materialize


LEAST_KNOWN = 0.2  # share of a text's trigrams that its language must know; foreign texts stay near 0


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names anywhere.

    Null texts, texts without letters and texts in none of these languages go. Where no row names
    its language, none can be learned, and every text with letters stays.
    """
    found = docs.select(F.struct(*docs.columns).alias("row"), language_predictor(docs)("text").alias("found"))
    unlearned = F.lit(docs.where("text is not null and lang is not null").isEmpty()) & F.col("row.text").rlike(r"\p{L}")
    return found.where((F.col("found.known") >= LEAST_KNOWN) | unlearned).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without repeated lines, n_chars counted again; all other columns stay as they are."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    left = dedup_lines(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    left = left.select("doc_id", "text", *(F.col("others")[c].alias(c) for c in others))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the least doc_id, null last; ties go by text, then by row."""
    columns, row = docs.columns, F.monotonically_increasing_id()
    docs = materialize(docs.withColumn("_row", row), "rows")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"), F.col("_row").alias("row"))
    groups = simhash_groups(docs.select(rank.alias("doc_id"), "text"), words=3, distance=3)
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("_row"))
    return docs.join(kept, "_row", "left_semi").select(columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    rows = docs.select("doc_id", "text", F.array("source").alias("sources"), F.struct(*docs.columns).alias("row"))
    mixed = mix_sources(rows.withColumn("row", F.col("row").dropFields("text"))).where("taken > 0")
    times = F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int"))
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return mixed.withColumn("_copy", F.explode(times)).select(columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", keep_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
