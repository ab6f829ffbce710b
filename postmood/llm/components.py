"""Connected components of a graph given as edges, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    With ``larger_only`` the neighbours above the node move, else the node and
    those below it.  Both keep every component connected.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    if not larger_only:
        both = both.where("v < u")
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    if larger_only:
        both = both.where("v > u")
    moved = both.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    if not larger_only:
        moved = moved.unionByName(least.select("u", F.col("least").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes in edges ``u``, ``v``.

    Edges are turned towards the smallest node in alternating steps until every
    node hangs directly below it; the number of steps grows with the logarithm
    of the size.  No edges give no rows.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        edges = _towards_minimum(_towards_minimum(edges, True), False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
