"""Connected components of a graph too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself."""
    both = edges if larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = both.join(smallest, "a")
    if larger_only:
        out = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(smallest.select("a", F.col("least").alias("b")))
    else:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a <> b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``, in any direction): ``node`` and ``component``.

    ``component`` is the smallest node that can be reached, the node itself included. Rounds of
    large and small stars halve the distances, so their number grows with the logarithm of the
    longest chain; each round is checkpointed, and a lost executor costs one round at most.
    Loops, repeated links and links to null are ignored; no links give no rows.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        edges = _stars(_stars(edges, False), True).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
