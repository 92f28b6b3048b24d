"""Connected groups of a large graph, by alternating star contractions.

Each round first lets every node hand its smallest neighbour to its larger neighbours, then to its smaller ones. Both steps
keep the groups as they are and shorten the paths, so the rounds grow with the logarithm of the longest path. At the end
every node points at the smallest of its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, root) for each node of an edge, where `root` is the smallest node of its group.

    Edges with a null end say nothing and are left out; a node whose only edge leads to itself is its own root. Rounds are
    checkpointed, so the session needs a checkpoint folder. A node with very many edges costs no more than one partial
    row per task in the aggregates, and adaptive execution splits it in the joins. These never broadcast a side: with some ten
    joins per call, the tables built for that would crowd the driver.
    """
    given = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    alone = given.where("a = b").select(F.col("a").alias("node"))
    # From here on, an edge leads from the larger node to the smaller one.
    links = given.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == mark or not now[0]:
            break
        mark = now
        links = _small_star(_large_star(links)).checkpoint()
    linked = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = linked.select("root").distinct().select(F.col("root").alias("node"), "root")
    out = linked.unionByName(roots)
    return out.unionByName(alone.distinct().join(out, "node", "left_anti").select("node", F.col("node").alias("root")))


def _large_star(links: DataFrame) -> DataFrame:
    """Larger neighbours of a node come to point at the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("b"), F.least("a", "least").alias("least"))
    return links.join(least.hint("merge"), "b").select("a", F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours come to point at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least.hint("merge"), "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()
