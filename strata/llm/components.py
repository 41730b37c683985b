"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with.

    `edges` has the bigint columns `a` and `b`; loops are ignored. Returns
    `node` and `root` for every node that is not its own root. Each pass ties
    the neighbours of a node to the smallest of them, first upwards and then
    downwards, which shortens paths by half or more. The smallest neighbour is
    aggregated before it is joined back, so a node with very many neighbours is
    no single task's work.
    """

    def tied(pairs: DataFrame, smallest_with_self: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        if smallest_with_self:
            least = least.withColumn("m", F.least("a", "m"))
        return pairs.join(least, "a")

    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        up = tied(both, True).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        down = tied(up, False)
        edges = down.select("a", F.col("m").alias("b")).union(down.select("b", "m")).where("a != b").distinct().checkpoint()
