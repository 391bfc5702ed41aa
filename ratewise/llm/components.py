"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least(edges: DataFrame, centers: DataFrame) -> DataFrame:
    """Tie every ``node`` of ``edges`` to the least neighbor of its ``center``."""
    return edges.join(centers, "center").select("node", F.col("least").alias("center"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, root).

    ``links`` has two columns of nodes; order, repeats, self-links and nulls
    do not matter.  Each round ties the larger neighbors of every node to its
    smallest one, then the smaller ones, until the links form stars.  Rounds
    grow with the logarithm of the longest path, and a round's links never
    outnumber the first.  Nodes without links are absent.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("center")).where(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    state = None
    while True:
        # node > center in every row; the sum of row hashes tells whether a round changed anything
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "center").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select("node", F.col("center").alias("root"))
        state = now
        both = edges.union(edges.select("center", "node").toDF("node", "center"))
        nearest = both.groupBy("center").agg(F.least(F.min("node"), F.col("center")).alias("least"))
        large = _to_least(edges, nearest).distinct().checkpoint()
        least = large.groupBy("node").agg(F.min("center").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("center")), F.struct(F.col("center").alias("node"), F.col("least").alias("center")))).alias("edge"))
        edges = small.select("edge.*").where("node != center").distinct().checkpoint()
