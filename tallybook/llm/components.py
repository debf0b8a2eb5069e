"""Connected components of a graph given as pairs of ids, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.tables import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node reaches: ``(id, component)``.

    ``edges`` has two integer columns ``a`` and ``b``; order, repeats and loops do not
    matter, rows with a null are dropped.  Nodes without an edge to another node are
    not returned.  Each round hangs every node's larger neighbours below its smallest
    neighbour, then does the same with the smaller ones; the minimum is combined before
    the shuffle, so a node with very many edges costs one row per task.  No part of the
    graph is gathered on the driver.
    """
    tree = cut(edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("up"))
                .filter("a is not null and b is not null and a <> b").distinct())
    before = None
    while True:
        both = tree.union(tree.select("up", "id"))
        lowest = both.groupBy("id").agg(F.least("id", F.min("up")).alias("low"))
        tree = (both.filter("up > id").join(lowest, "id")
                .select(F.col("up").alias("id"), F.col("low").alias("up")).distinct())
        lowest = tree.groupBy("id").agg(F.min("up").alias("low"))
        tree = cut(tree.join(lowest, "id")
                    .select(F.explode(F.array("id", "up")).alias("id"), F.col("low").alias("up"))
                    .filter("id <> up").distinct())
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("id", "up").cast("decimal(20,0)"))).first()
        if now == before:
            return tree.select("id", F.col("up").alias("component"))
        before = now
