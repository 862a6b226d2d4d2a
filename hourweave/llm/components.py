"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourweave.llm.stored import stored


def _stars_from_larger(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the least node of that neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        .where("a <> b").distinct()
    )


def _stars_from_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the least of them; edges point from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, root), root being the least node reachable.

    ``edges`` has two long columns, a and b.  Alternating star operations halve
    long paths, so the number of passes grows with the logarithm of the longest
    path.  Each pass is written to the shared folder.  Self-links are ignored;
    an empty edge table gives an empty result.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or seen[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = seen
        edges = stored(_stars_from_smaller(_stars_from_larger(edges)), "links")
