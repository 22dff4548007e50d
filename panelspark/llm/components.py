"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelspark.llm.stages import staged


def _joined_twice(edges: DataFrame) -> DataFrame:
    """Nodes that hang below another one and have a further edge; none are left once every component is a star."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("below")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("below")))).alias("end")).select("end.*")
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.count(F.lit(1)).alias("n")).filter("below > 0 AND n > 1")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links(a, b)``; a component is named by its smallest node.

    Alternates two rewirings until every component is a star around its smallest
    node: every node first hands its larger neighbours, then itself and its
    smaller ones, to the smallest node it knows.  Each round is a table of at
    most as many links; minima are aggregated before the shuffle, so nodes with
    many links stay cheap.  The number of rounds grows with the logarithm of the
    size, and links that are stars already need none."""
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    while not _joined_twice(edges).isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .filter("a <> b").distinct())
        edges = staged(small, "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
