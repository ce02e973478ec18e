"""Connected components by randomised contraction, in linear space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.sources.scratch import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (a, b); component is its smallest node.

    Each round points every node at the neighbour with the least random rank and merges them,
    so the number of nodes shrinks by a constant factor and hot nodes combine before a shuffle.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).where("a <> b")
    both = materialize(both.distinct(), "links")
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("at")).distinct()
    seed = 0
    while not both.isEmpty():
        seed += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(seed), c).alias("r"), F.col(c).alias("v"))
        step = both.groupBy("a").agg(F.min(rank("b")).alias("m")).select(
            "a", F.least("m", rank("a"))["v"].alias("to")
        )
        step = materialize(step, "steps")
        labels = labels.join(step, labels["at"] == step["a"], "left").select(
            "node", F.coalesce("to", "at").alias("at")
        )
        labels = materialize(labels, "labels")
        ends = step.select(F.col("a").alias("b"), F.col("to").alias("tb"))
        both = both.join(step, "a").join(ends, "b").where("to <> tb")
        both = materialize(both.select(F.col("to").alias("a"), F.col("tb").alias("b")).distinct(), "links")
    least = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(least, "at").select("node", "component")
