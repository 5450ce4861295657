"""Connected components of a graph given as a frame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of the links ``a``, ``b``.

    Each round a node takes the smallest root among its neighbours and then its
    root's root, so long chains shrink quickly.  Nothing but the number of changes
    reaches the driver.
    """
    edges = links.select("a", "b")
    edges = materialize(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        near = (edges.join(labels, edges["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        hooked = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = materialize(hooked.join(above, "root").select(
            "node", F.least("root", "next").alias("root"), (F.least("root", "next") < F.col("old")).alias("moved")))
        labels = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return labels
