"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then every node links its smaller neighbours
and itself to the smallest.  Each step is a grouped minimum and a join, so a
node with very many links is combined before the shuffle and its join can be
split.  The number of steps grows with the logarithm of a component's length,
and every other result is written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``links`` (columns a and b, of one
    type) that are not the smallest of their component; ``component`` is the
    smallest node reachable.  Links to the node itself and NULLs say nothing.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = materialize(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written, so that the links of a very common node can be split.
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = materialize(large.groupBy("a").agg(F.min("b").alias("m")), "lowest")
        moved = large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(moved.unionByName(lowest.withColumnRenamed("m", "b")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
