"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.common import checkpointed


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hook(links: DataFrame) -> DataFrame:
    """Per vertex ``a``: every ``b`` next to it and the smallest vertex among them and itself.

    The minimum is written first, so both sides of the join arrive by a plain exchange
    and adaptive execution can split the links of a vertex that has very many.
    """
    least = checkpointed(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
    return links.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex of every vertex that has an edge.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; direction, repeats
    and loops don't matter, and rows with a null end are ignored. Returns
    ``(vertex, root)``; a vertex that only has loops is its own root.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond"): neighbours are re-linked to the smallest vertex in sight until
    every component is a star around its minimum. Edges never outnumber the input's, and
    every round ends in the shared checkpoint folder.
    """
    edges = edges.toDF("a", "b").where("a is not null and b is not null")
    now = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    loops = now.where("a = b")
    now, before = now.where("a <> b"), None
    while (signature := _signature(now)) != before:
        before = signature
        large = _hook(_both_ways(now)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = checkpointed(large.where("a <> b").distinct())
        small = _hook(large)  # every edge of `large` points down
        small = small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                             F.col("m").alias("b"))
        now = checkpointed(small.where("a <> b").distinct())
    found = now.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    roots = now.select(F.col("b").alias("vertex"), F.col("b").alias("root"))
    alone = loops.select(F.col("a").alias("vertex"), F.col("a").alias("root"))
    return found.union(roots).union(alone).groupBy("vertex").agg(F.min("root").alias("root"))
