"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import stored


def _to_smallest(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Each pair (node, neighbour) of ``near`` becomes an edge from the neighbour to the node's smallest neighbour."""
    smallest = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return edges.join(smallest, "node").filter("other <> root").select(F.col("other").alias("a"), F.col("root").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    return _to_smallest(both.filter("other > node"), both)


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    roots = down.groupBy("node").agg(F.min("other").alias("root"))
    linked = _to_smallest(down, down)
    return linked.union(roots.select("node", "root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node`` and ``component``, its smallest node.

    ``edges`` has two columns ``a`` and ``b`` of one ordered type. Large-star
    links each node's larger neighbours to its smallest neighbour, small-star
    does so for the smaller ones; alternating them turns every component into
    a star around its smallest node. Each round writes its edges, so a lost
    executor repeats at most one round.
    """
    edges = stored(edges.filter("a <> b").distinct(), "components")
    mark = None
    while True:
        edges = stored(_small_star(_large_star(edges)).distinct(), "components")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())
