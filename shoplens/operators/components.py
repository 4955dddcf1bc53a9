"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import saved

MAX_ROUNDS = 60


def components(edges: DataFrame) -> DataFrame:
    """node, component for every node of ``edges`` (a, b): the smallest node that can be reached.

    Alternates two steps until nothing changes.  The first ties a node's larger
    neighbours to its smallest one, the second the smaller ones.  Every step keeps
    the components and shortens the paths, so it takes a number of rounds that
    grows with the logarithm of the nodes.  Nodes with very many neighbours are
    aggregated before they are shuffled, and their joins may be split.  Edges from
    a node to itself are left out, and so is a node that has no others.
    """
    now = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    for _ in range(MAX_ROUNDS):
        both = now.unionAll(now.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low")).withColumn("low", F.least("of", "low"))
        large = (now.select(F.col("b").alias("from"), F.col("a").alias("to")).join(lowest, F.col("from") == F.col("of"))
                 .select(F.col("to").alias("a"), F.col("low").alias("b")).distinct())
        # Here every edge leads from a larger to a smaller node.
        low = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        small = large.join(low, F.col("a") == F.col("of"))
        now = saved(small.select("a", F.col("low").alias("b"))
                    .unionAll(small.filter("b <> low").select("b", F.col("low").alias("b"))).distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError(f"components not settled after {MAX_ROUNDS} rounds")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(now.select("b", "b").distinct())
