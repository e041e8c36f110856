"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``a``, ``b`` (long) to ``node``, ``component``: the smallest node it is linked to, by any path.

    Every node takes the least label among its neighbours, then the label of that label, until
    nothing changes. The second step halves the distance to the smallest node each time, and only
    minima are gathered per node, so a node with very many links needs no more memory than others.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    both = stored(both, "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("least"))
        hop = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "least").alias("up"))
        above = labels.select(F.col("node").alias("up"), F.col("component").alias("top"))
        labels = stored(hop.join(above, "up").select("node", F.least("up", "top").alias("component"), "old"), "labels")
        if labels.where("component <> old").isEmpty():
            return labels.drop("old")
        labels = labels.drop("old")
