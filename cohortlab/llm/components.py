"""Connected components of a large undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.common import stored


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the smallest node that it can reach.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest neighbour, then its smaller neighbours and itself to the smallest. Both keep what is
    connected connected, and the edges end as stars around each component's smallest node. The
    smallest neighbour is a partial aggregate joined back, so a node with very many neighbours is
    never gathered in one task. Each step's edges are written to ``folder``.

    Returns node, component_id; self-loops are ignored, an empty table gives an empty result.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), folder, "edges-0")
    step, before = 0, None
    while True:
        step += 1
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = large.where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        current = stored(small.select("e.a", "e.b").where("a <> b").distinct(), folder, f"edges-{step}")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node")).distinct()
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
            .union(roots.select("node", F.col("node").alias("component_id"))))
