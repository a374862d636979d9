"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.corpus import saved


def settled(links: DataFrame) -> bool:
    """Whether every node is linked to one other that has no such link itself."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    return ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least")).filter("up > 1 OR up > least").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """Components of links (a, b) between comparable names: `node` and `root`, the component's least name.

    Each pass links every node's neighbours to the least of them, which keeps the components
    and shortens their paths by half at least, until all nodes are linked to their root. Links may
    repeat, run either way, or join a node to itself; nulls are ignored. Roots are listed as well.
    """
    links = links.filter("a IS NOT NULL AND b IS NOT NULL AND a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(links, "components")
    while not settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))
        # Larger neighbours go to the least name around a node, then smaller ones as well.
        large = both.join(least.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lowest.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = saved(small.filter("a != b").distinct(), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
