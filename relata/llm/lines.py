"""Removal of repeated and nearly repeated lines by a segment-partition edit join."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.components import components
from relata.sources.scratch import materialize

MOST_COMPARED = 64


def _halves(size: Column, low: Column, high: Column) -> list[Column]:
    """Both halves of the part ``low`` to ``high`` that may hold the edit, keyed by all text around.

    ``size`` is the length of the shorter line; in the longer one, the text after sits one further.
    """
    middle = F.floor((low + high) / 2).cast("int")
    return [
        F.struct(
            size.alias("size"), a.alias("low"), b.alias("high"),
            F.xxhash64(size, a, b, F.substring("line", F.lit(1), a), F.right("line", size - b)).alias("key"),
        )
        for a, b in ((low, middle), (middle, high))
    ]


def _near_lines(firsts: DataFrame, lines: DataFrame) -> DataFrame:
    """(a, b): ids of different lines one edit apart.

    An edit leaves one half of a line as it is, so only lines that share a half are compared. Where
    more than ``MOST_COMPARED`` lines share one, their other half is cut again, down to one character.
    """
    cuts, text, found = firsts.select("id", F.inline("halves")), None, []
    while True:
        groups = materialize(cuts.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1"), "shared")
        held = materialize(cuts.join(groups, "key"), "halves")
        if text is None:
            wanted = firsts.join(held.select("id").distinct(), "id").select("id", "first.own", "first.no")
            text = materialize(lines.select("own", "no", "line").join(wanted, ["own", "no"]).dropDuplicates(["id"]).select("id", "line"), "text")
        few = (F.col("rows") <= MOST_COMPARED) | (F.col("high") - F.col("low") <= 1)
        small = held.where(few).select("key", "id")
        found.append(small.join(small.withColumnRenamed("id", "other"), "key").where("id < other").select("id", "other"))
        large = held.where(~few)
        if large.isEmpty():
            break
        cuts = large.join(text, "id").select("id", F.inline(F.array(*_halves(*map(F.col, ("size", "low", "high"))))))
    pairs = reduce(DataFrame.union, found).distinct().join(text, "id").join(text.toDF("other", "other_line"), "other")
    return pairs.where(F.levenshtein("line", "other_line", 1) >= 0).select(F.col("id").alias("a"), F.col("other").alias("b"))


def dedup_lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """``docs`` with each line kept only where it, or a line linked to it by single edits, comes first.

    First means by doc_id, then line number. Lines under ``least_chars`` characters are linked to
    equal lines only; blank lines and null texts stay. Fully equal rows count as one document and
    stay equal. Adds n_removed.
    """
    docs = docs.withColumn("_own", F.xxhash64("doc_id", "text"))
    lines = docs.select("doc_id", F.col("_own").alias("own"), F.posexplode(F.split("text", "\n")).alias("no", "line"))
    lines = lines.withColumn("chars", F.length("line")).where(F.col("line").rlike(r"\S"))
    lines = lines.withColumns({"id": F.xxhash64("line"), "at": F.struct("doc_id", "own", "no")})
    halves = F.array(*(h for n in (F.col("chars"), F.col("chars") - 1) for h in _halves(n, F.lit(0), n)))
    halves = F.when(F.col("chars") >= least_chars, halves)
    firsts = lines.select("id", "at", halves.alias("halves")).groupBy("id")
    firsts = firsts.agg(F.min("at").alias("first"), F.count("*").alias("copies"), F.first("halves").alias("halves"))
    firsts = materialize(firsts, "lines")
    groups = components(_near_lines(firsts, lines)).withColumnRenamed("node", "id")
    classes = materialize(groups.join(firsts.select("id", "first"), "id"), "classes")
    least = classes.groupBy("component").agg(F.min("first").alias("least"))
    classes = classes.join(least, "component").select("id", "least")
    repeated = firsts.select("id", "first", "copies").join(classes, "id", "left").where("copies > 1 or least < first")
    repeated = materialize(repeated.select("id", F.coalesce("least", "first").alias("first")), "repeated")
    gone = lines.select("id", "at").join(repeated, "id").where("at <> first")
    gone = gone.groupBy(F.col("at.own").alias("_own")).agg(F.collect_set("at.no").alias("_gone"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    removed = F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone"))
    return docs.join(gone, "_own", "left").withColumns({"text": text, "n_removed": removed}).drop("_own", "_gone")


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines went."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return dedup_lines(docs.select("doc_id", "text"))
