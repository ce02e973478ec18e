"""Mixing of overlapping sources to target weights by min-cost flow."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relata.llm.components import components
from relata.operators.ordinals import number_rows
from relata.sources.scratch import materialize

BUCKETS = 1024


def with_targets(held: DataFrame, weights: tuple[int, ...], passes: int, total: int) -> DataFrame:
    """``held`` (source, held) with target: shares of ``total`` by weight, none above ``passes`` times held.

    ``weights`` go to the sources by name, null last, repeating. What full sources leave raises the
    share of a weight for the others, until no more of them fill up.
    """
    order = [F.col("source").isNull(), F.col("source")]
    place = (F.col("no") % len(weights) + 1).cast("int")
    held = number_rows(held, order, "no", start=0).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
    held = materialize(held, "weighed")
    unit, before = 0.0, -1
    while True:
        full = F.lit(float(unit)) * F.col("weight") > passes * F.col("held")
        count, taken, open_ = held.agg(
            F.count_if(full), F.sum(F.when(full, passes * F.col("held"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if count == before or not open_:
            target = F.when(full, passes * F.col("held")).otherwise(F.lit(float(unit)) * F.col("weight"))
            return held.select("source", "held", target.cast("double").alias("target"))
        unit, before = (total - (taken or 0)) / open_, count


def route(patterns: list[tuple[list[int], int]], wanted: list[float], passes: int) -> list[int]:
    """Tokens to take from each pattern (its sources, its size): cheapest flow to the quotas.

    Pass k over a pattern costs 2k + 1 a token, so first passes are used before repeats.
    """
    n, sink = len(patterns), len(patterns) + len(wanted) + 1
    arcs: list[list[int]] = []

    def arc(a: int, b: int, room: int, cost: int) -> None:
        arcs.extend(([a, b, room, cost], [b, a, 0, -cost]))

    for p, (sources, size) in enumerate(patterns):
        for k in range(passes):
            arc(0, p + 1, size, 2 * k + 1)
        for s in sources:
            arc(p + 1, n + 1 + s, passes * size, 0)
    for s, quota in enumerate(wanted):
        arc(n + 1 + s, sink, round(quota), 0)
    while True:
        cost, via, changed = {0: 0}, {}, True
        while changed:
            changed = False
            for i, (a, b, room, c) in enumerate(arcs):
                if room and a in cost and cost[a] + c < cost.get(b, 1 << 60):
                    cost[b], via[b], changed = cost[a] + c, i, True
        if sink not in cost:
            return [sum(arcs[i + 1][2] for i in range(0, len(arcs), 2) if arcs[i][:2] == [0, p + 1]) for p in range(n)]
        path, at = [], sink
        while at:
            path.append(via[at])
            at = arcs[via[at]][0]
        flow = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= flow
            arcs[i ^ 1][2] += flow


def routed(patterns: DataFrame, targets: DataFrame, passes: int) -> DataFrame:
    """(own, flow): tokens to take from each pattern (own, size) of sources.

    A source whose documents have no other source gives its target. The others are split into groups
    that no document links, and each group's flow is solved in a task of its own. What a task holds
    grows with its group's patterns, not with documents.
    """
    node = lambda source: F.xxhash64(source.isNull(), source)
    goal = F.least(F.rint("target").cast("long"), F.lit(passes) * F.col("size"))
    first = patterns.withColumn("lead", F.col("own")[0])
    shared = patterns.where("size(own) > 1")
    if shared.isEmpty():
        return first.join(targets, F.col("lead").eqNullSafe(F.col("source"))).select("own", goal.alias("flow"))
    links = shared.select(node(F.col("own")[0]).alias("a"), F.explode(F.transform("own", node)).alias("b"))
    groups = materialize(components(links), "groups")
    first = first.withColumn("node", node(F.col("lead"))).join(groups, "node", "left")
    alone = first.where("component is null").join(targets, F.col("lead").eqNullSafe(F.col("source")))
    ends = targets.withColumn("node", node(F.col("source"))).join(groups, "node").select(F.col("component").alias("group"), "node", "target")
    held = first.where("component is not null").select("component", "own", F.transform("own", node).alias("nodes"), "size")

    def solve(key: tuple, own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        place = {n: i for i, n in enumerate(wanted["node"])}
        sources = [([place[n] for n in nodes], int(size)) for nodes, size in zip(own["nodes"], own["size"])]
        return pd.DataFrame({"own": own["own"], "flow": route(sources, wanted["target"].tolist(), passes)})

    linked = held.groupBy("component").cogroup(ends.groupBy("group")).applyInPandas(solve, "own array<string>, flow long")
    return alone.select("own", goal.alias("flow")).unionByName(linked)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), passes: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` (doc_id, text, sources array) with size, source_size, target and taken words.

    Columns of these four names are replaced. source_size and target are those of a document's first
    source; a null or empty array counts as the null source. Null and blank texts have size 0 and
    give nothing. Repeated rows are documents of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    spot = F.xxhash64(F.lit(seed), "doc_id")
    own = F.when(F.size("sources") > 0, F.array_distinct("sources")).otherwise(F.array(F.lit(None).cast("string")))
    sized = docs.drop("size", "source_size", "target", "taken")
    sized = sized.withColumns({"size": size, "_own": own, "_spot": spot, "_bucket": F.pmod(spot, F.lit(BUCKETS))})
    sized = materialize(sized, "sized")
    sums = materialize(sized.groupBy(F.col("_own").alias("own"), F.col("_bucket").alias("_cut")).agg(F.sum("size").alias("_sum")), "sums")
    patterns = materialize(sums.groupBy("own").agg(F.sum("_sum").alias("size")), "patterns")
    held = patterns.select(F.explode("own").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("held"))
    total = patterns.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = materialize(with_targets(held, weights, passes, total), "targets")
    plan = routed(patterns, targets, passes).join(patterns, "own")
    plan = plan.join(targets, F.col("own")[0].eqNullSafe(F.col("source"))).selectExpr(
        "own", "held source_size", "target", "if(size = 0, 0, flow div size) _whole", "if(size = 0, 0, flow % size) _rest"
    )
    plan = materialize(plan, "plan")
    before = Window.partitionBy("own").orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    cuts = sums.join(plan, "own").where("_before <= _rest and _rest < _before + _sum").select("own", "_cut", "_before")
    plan = materialize(plan.join(cuts, "own", "left"), "cuts")
    # Written, so that Spark knows its size and broadcasts it only where it is small.
    found = sized.join(plan.withColumnRenamed("own", "_own"), "_own")
    inside = Window.partitionBy("_own", "_bucket").orderBy("_spot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge = found.where("_bucket = _cut").withColumn("_sofar", F.col("_before") + F.sum("size").over(inside))
    rest = found.where("_cut is null or _bucket <> _cut").withColumn("_sofar", F.lit(None).cast("long"))
    more = F.when(F.col("_sofar").isNull(), F.col("_bucket") < F.col("_cut")).otherwise(F.col("_sofar") - F.col("size") / 2 <= F.col("_rest"))
    found = edge.unionByName(rest).withColumn("taken", F.col("size") * (F.col("_whole") + F.coalesce(more, F.lit(False)).cast("long")))
    return found.drop("_own", "_spot", "_bucket", "_whole", "_rest", "_cut", "_before", "_sofar")


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document so that each source comes near its target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
