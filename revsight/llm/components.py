"""Connected components of very large graphs of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.session import materialize


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node."""
    smallest = (links.groupBy("node").agg(F.min("other").alias("least"))
                .withColumn("least", F.least("node", "least")))
    joined = links.join(smallest, "node")
    if keep_larger:
        return joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"),
                                                                   F.col("least").alias("other"))
    return (joined.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where(F.col("node") != F.col("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` holds pairs of longs (node, other). Returns (node, component) for
    every node that is not the smallest of its component. Alternates two steps:
    every node links its larger neighbours, then its smaller ones, to the
    smallest node it knows. Each step only shuffles links, and the number of
    steps grows with the logarithm of the longest chain. Every step is written
    to the checkpoint folder, which keeps the plan short.
    """
    current = materialize(links.where(F.col("node") != F.col("other"))
                          .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                          .distinct())
    before = None
    while True:
        state = current.agg(F.count("*").alias("links"),
                            F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")).alias("mark")).first()
        if state == before or state["links"] == 0:
            return current.select("node", F.col("other").alias("component"))
        before = state
        both = current.union(current.select("other", "node"))
        larger = _to_smallest(both, keep_larger=True).distinct()
        current = materialize(_to_smallest(larger, keep_larger=False).distinct())
