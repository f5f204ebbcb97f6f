"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.session import shared_root


def _towards_smallest(pairs: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours (all larger ones, or all smaller ones) to the smallest node around it."""
    if only_smaller:
        around = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        around = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).union(pairs.select("b", "a"))
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = around.join(smallest, "u")
    if only_smaller:
        moved = linked.select("v", "m").union(smallest)
    else:
        moved = linked.where(F.col("v") > F.col("u")).select("v", "m")
    return moved.where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``pairs`` (two columns of ids).

    ``component`` is the smallest id reachable.  Pairs with a null or with two equal ids are
    ignored; no pairs give no rows.  Neighbours are moved to the smallest node around them in
    alternating steps until every component is a star, which takes a number of rounds that grows
    with the logarithm of the number of nodes.  Minima are combined before each shuffle, and each
    round is checkpointed to the shared folder.
    """
    shared_root(pairs.sparkSession)
    left, right = pairs.columns
    edges = pairs.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = _towards_smallest(_towards_smallest(edges, only_smaller=False), only_smaller=True).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
