"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import Stages


def components(edges: DataFrame, stages: Stages) -> DataFrame:
    """Labels (`node`, `root`) for every node of the edges (`a`, `b`); `root` is the component's smallest node.

    Each step gives a node the smallest root among its neighbours' and then that root's own root, so
    the number of steps follows the logarithm of a component's diameter.
    """
    both = stages.keep(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stages.keep(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots-0")
    step = 0
    while True:
        step += 1
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near")))
        moved = labels.join(near, labels.node == near.a).select("node", "root", F.least("root", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("root").alias("further"))
        new = stages.keep(moved.join(jump, "next", "left").select(
            "node", F.coalesce("further", "next").alias("root"), (F.coalesce("further", "next") != F.col("root")).alias("changed")), f"roots-{step}")
        labels = new.select("node", "root")
        if new.where("changed").isEmpty():
            return labels
