"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.session import checkpoint_root


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``low``, the lowest node among u and its neighbours.

    Aggregates before it joins, so the many edges of a hot node need not meet in one task.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(lowest, "u")


def component_stars(links: DataFrame) -> DataFrame:
    """Every linked node with the lowest node of its component.

    ``links`` has two columns of node numbers; direction, repeats and links of
    a node to itself do not matter.  Returns ``node`` and ``lowest`` for all
    nodes that have a link, except the lowest ones themselves.  The number of
    rounds grows with the logarithm of the longest chain; each round ends in a
    checkpoint on the shared folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _with_lowest(large)
        pairs = F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("low").alias("v")), F.struct("u", F.col("low").alias("v"))))
        edges = small.select(pairs.alias("e")).select("e.u", "e.v").where("u > v").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("lowest"))
        before = state
