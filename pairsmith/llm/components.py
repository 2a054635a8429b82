"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.plans.storage import save_and_reload


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, near) with ``low``, the smallest id at ``node``."""
    low = pairs.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low"))
    return pairs.join(low, "node")


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node hangs on one other, which itself hangs on none."""
    ends = edges.select("node", F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(edges.select("near", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs + holds > 1 and hangs > 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Each linked node (``node``) and the smallest node that it can reach
    (``component``), for edges ``a``, ``b``. Nodes without edges don't appear.

    Alternates two steps that hang every node's neighbours on the smallest
    among them, until all components are stars. The edge list never grows, and
    a node with very many neighbours costs an aggregate and a splittable join.
    Every pass is saved, so a lost executor repeats one pass at most.
    """
    edges = save_and_reload(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "components")
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = _towards_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        hung = _towards_smallest(larger.distinct())
        edges = hung.where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near")).union(hung.select("node", F.col("low").alias("near"))).distinct()
        edges = save_and_reload(edges, "components")
    return edges.select("node", F.col("near").alias("component")).union(edges.select("near", "near").distinct())
