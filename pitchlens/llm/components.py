"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.session import stable


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes in ``links`` (a, b).

    Each round every node takes the smallest label among its neighbours, then the
    label of its label, so chains shorten by half or more. A round reads the
    stored labels of the round before; nothing but a count comes to the driver.
    """
    both = stable(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stable(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                    .withColumnRenamed("a", "node"))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        taken = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("next"))
        target = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = stable(taken.join(target, "next").select("node", "before", F.least("next", "further").alias("component")))
        labels = moved.select("node", "component")
        if moved.filter("before <> component").isEmpty():
            return labels
