"""Connected components of a link table that no single machine could hold.

Alternates two steps until nothing changes: every node ties its larger
neighbours to its smallest neighbour, then every node ties its smaller
neighbours to the smallest of them.  Both are a grouped minimum and a join, so
a node with very many links is pre-aggregated and its join partition can be
split; the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import checkpoint_root


def _tie(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Links (a, b) retied to the smallest node next to, or equal to, each ``a``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).withColumnRenamed("a", "node")
    tied = links.join(least, links["a"] == least["node"])
    if keep_larger:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias(
            "x")).select("x.a", "x.b")
    return tied.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Links are undirected; repeated links and links of a node to itself are
    harmless and rows with a null are ignored.  Nodes without links do not
    appear.  Each round is checkpointed, so a lost executor repeats one round
    at most.
    """
    checkpoint_root(links.sparkSession)
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = links.filter("a <> b").select(*pair).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _tie(_tie(both, keep_larger=True).select(*pair), keep_larger=False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
