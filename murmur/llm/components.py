"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.plans.store import persist


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``), the smallest node it can reach, as ``node`` and ``component``.

    Every node takes the smallest label among its neighbours and then that
    label's own label, until nothing changes. Each pass is a written table, so
    joins on a node with very many links can be split and a lost executor costs
    one pass at most.
    """
    spark = links.sparkSession
    both = persist(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = persist(spark, both.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        # A label is a node too, and its own label is at least as small.
        of = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        new = (labels.join(near, labels["node"] == near["a"]).withColumn("label", F.least("component", "near"))
               .join(of, "label").select("node", F.least("label", "further").alias("component"),
                                         (F.least("label", "further") < F.col("component")).alias("changed")))
        new = persist(spark, new, "labels")
        labels = new.drop("changed")
        if new.where("changed").isEmpty():
            return labels
