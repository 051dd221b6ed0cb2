"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the smallest node that it reaches.

    Each pass takes the smallest label among a node and its neighbours, then
    the label of that label, so labels travel along chains in doubling steps. Nothing
    is gathered for a node but a minimum, which adds up before the shuffle.
    Returns (node, component); links with a null end are ignored.
    """
    both = links.where("a IS NOT NULL AND b IS NOT NULL")
    both = staged(both.select("a", "b").union(both.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("component"))
                    .withColumnRenamed("a", "node"), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("component").alias("near")))
        least = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = staged(least.join(jump, F.col("component") == F.col("via"))
                       .select("node", "old", F.least("component", "far").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
