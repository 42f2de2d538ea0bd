"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has the long columns ``a`` and ``b``; the result has ``node`` and
    ``component``, one row for each node of a link between two different nodes. An empty
    link table gives an empty result; null ends are ignored.

    Alternating star contraction: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows, until each component is a star. Minima are grouped
    aggregates, so the many links of a hub are combined before the shuffle, and the join
    that follows can be split. Each pass is checkpointed, so that a lost executor costs one
    pass and plans stay short.
    """
    checkpoint_dir(links.sparkSession)
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct().checkpoint()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        )
        seen = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")), F.countDistinct("u")).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = seen
