"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import drop_table, write_table


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links neighbours to the least node near them: all larger ones, or else all smaller ones.

    A node with very many neighbours costs one joined row, not one group in memory.
    """
    both = links if not large else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: node, root (the least node it can be reached from).

    ``links`` has two columns of one ordered type. Each round joins every node to the least node
    of its neighbourhood, in two star steps, which halves the depth of the graph or better. A
    round's links are written before the next, so a lost executor costs one round at most.
    """
    a, b = links.columns
    current = write_table(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "links"
    )
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select("b", "b").distinct())
        state = seen
        new = write_table(_star(_star(current, True), False), "links")
        drop_table(current)
        current = new
