"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perispark.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round a node takes the smallest label among its neighbours and then the
    label of its label, so that chains shorten by half.  Every round is written to
    the shared checkpoint folder; the rounds end when no label changes.  No links
    give no rows.
    """
    links = cut_lineage(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    # Each node keeps the link to its smallest neighbour and hands its other links on to that one,
    # so that many links within one group shrink to about one per node.
    nearest = links.groupBy("b").agg(F.min("a").alias("nearest"))
    passed_on = links.join(nearest, "b").where("a <> nearest").select(F.col("nearest").alias("a"), F.col("a").alias("b"))
    links = passed_on.distinct().unionByName(nearest.select(F.col("nearest").alias("a"), "b"))
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = cut_lineage(labels.select("node", F.least("node", "label").alias("label")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        labels = cut_lineage(lower.join(up, "label").select("node", "old", F.least("label", "up").alias("label")))
        if labels.where("label <> old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("old")
