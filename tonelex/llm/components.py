"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelex.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``root``.

    ``links`` has columns ``node`` and ``other``.  Every round first ties a node's
    larger neighbours to its smallest one, then a node's smaller neighbours to the
    smallest of them, until each component is a star around its smallest node; the
    number of rounds grows with the logarithm of a component's size.  A node with
    very many neighbours is only ever reduced by a minimum and joined, never
    gathered.  Roots themselves are listed as well.
    """
    work_dir(links.sparkSession)
    pairs = (links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
             .distinct().checkpoint())
    seen = None
    while (state := tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())) != seen:
        seen = state
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        nearest = both.groupBy("node").agg(F.min("other").alias("low"))
        down = (both.join(nearest, "node").where("other > node")
                .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())
        lowest = down.groupBy("node").agg(F.min("other").alias("low"))
        tied = down.join(lowest, "node")
        pairs = (tied.select("node", F.col("low").alias("other"))
                 .unionByName(tied.where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other")))
                 .distinct().checkpoint())
    return pairs.select("node", F.col("other").alias("root")).unionByName(
        pairs.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
