"""Near duplicates among embeddings through a forest of random-projection trees."""

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.components import components
from relata.llm.tiles import tiles
from relata.sources.scratch import materialize

TREES, LEVELS, LEAF_ROWS, SPILL = 5, 24, 512, 0.24
CUTS = [i / 4 for i in range(-6, 7)]  # where a node may be split, in projections of unit vectors
LEAST_GAIN = 0.8  # a split must leave at most this share of the node's pairs to compare


@cache
def directions(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, TREES * LEVELS))


def tree_leaves(vectors: DataFrame) -> DataFrame:
    """(id, node): the leaves of every tree that hold each of ``vectors`` (id, label, embedding).

    A node is split where the rows within ``SPILL`` of the cut, which go both ways, cost least.
    Groups of near copies project to one spot, so cuts fall beside them; a node that no cut makes
    smaller stays whole. Near copies are thus not multiplied from level to level.
    """

    @F.pandas_udf("array<array<double>>")
    def project(data: pd.Series) -> pd.Series:
        def one(v):
            v = v.astype(float)
            return list((v / np.linalg.norm(v) @ directions(len(v))).reshape(TREES, LEVELS))
        return data.map(one)

    trees = vectors.select("id", "label", F.size("embedding").alias("dims"), F.posexplode(project("embedding")).alias("tree", "at"))
    trees = materialize(trees.select("id", "at", F.xxhash64("label", "dims", "tree").alias("node")), "roots")
    idle = 0
    for level in range(LEVELS):
        value = F.col("at")[level]
        sides = [(F.count_if(value <= cut + SPILL), F.count_if(value >= cut - SPILL)) for cut in CUTS]
        costs = F.array(*(F.struct((a * a + b * b).alias("pairs"), F.lit(cut).alias("cut")) for (a, b), cut in zip(sides, CUTS)))
        nodes = trees.groupBy("node").agg(F.count("*").alias("n"), F.array_min(costs).alias("best")).where(F.col("n") > LEAF_ROWS)
        splits = materialize(nodes.select("node", F.when(F.col("best.pairs") <= LEAST_GAIN * F.col("n") * F.col("n"), F.col("best.cut")).alias("cut")), "splits")
        if splits.isEmpty() or idle == 2:
            break
        splits = splits.where("cut is not null")
        if splits.isEmpty():
            idle += 1
            continue
        idle = 0
        left = F.when(value <= F.col("cut") + SPILL, F.xxhash64("node", F.lit(0)))
        right = F.when(value >= F.col("cut") - SPILL, F.xxhash64("node", F.lit(1)))
        parts = F.when(F.col("cut").isNull(), F.array("node")).otherwise(F.array_compact(F.array(left, right)))
        trees = materialize(trees.join(splits, "node", "left").select("id", "at", F.explode(parts).alias("node")), "nodes")
    return trees.select("id", "node")


def embedding_groups(vectors: DataFrame, cosine: float) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label).

    Null, zero and non-finite vectors and null labels link with nothing. A leaf that stays large is
    compared in tiles, and a pair counts only in the least leaf that holds both.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    same = [F.col("label"), F.col("embedding")]
    rows = vectors.select("vec_id", *same).withColumn("fine", F.coalesce(fine & F.col("label").isNotNull(), F.lit(False)))
    unique = materialize(rows.where("fine").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")

    trees = tree_leaves(unique)
    leaves = trees.groupBy("id").agg(F.collect_set("node").alias("leaves"))
    dealt = unique.join(leaves, "id").withColumn("leaf", F.explode("leaves"))
    dealt = tiles(dealt.drop("label"), ["leaf"], "id")

    def link(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        x = np.stack(part["embedding"]).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= cosine
        np.fill_diagonal(near, False)
        leaf, own = part["leaf"].iloc[0], part["own"].to_numpy()
        if part["low"].iloc[0] != part["high"].iloc[0]:
            near &= own[:, None] != own[None, :]
        place: dict[int, int] = {}
        cells = [(i, place.setdefault(k, len(place))) for i, ks in enumerate(part["leaves"]) for k in ks if k < leaf]
        if cells:
            held = np.zeros((len(part), len(place)), np.float32)
            held[tuple(np.array(cells).T)] = 1
            near &= held @ held.T == 0
        ids, copies = part["id"].to_numpy(), part["copies"].to_numpy()
        label = np.arange(len(ids))
        while True:
            new = np.minimum(label, np.where(near, label[None, :], len(ids)).min(1))
            if (new == label).all():
                break
            label = new
        return pd.DataFrame({"a": ids, "b": ids[label], "links": near @ copies})

    found = materialize(dealt.groupBy("leaf", "low", "high").applyInPandas(link, "a long, b long, links long"), "links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "id")
    known = unique.join(links, "id").join(groups, "id", "left").withColumn("fine", F.lit(True))
    out = rows.join(known, ["label", "embedding", "fine"], "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.93 or more, grouped."""
    return embedding_groups(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.93)
