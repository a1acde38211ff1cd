"""Connected components of a graph of links, by alternating stars.

Each round ties every node to the smallest node it knows of, first for its larger neighbours and then
for its smaller ones. Chains halve, so few rounds are needed. No node's neighbours are gathered: a round
takes minima by key and joins them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.frames import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``links`` (two columns of nodes).

    The smallest node of a component stands for itself and doesn't appear, nor do nodes that are linked
    with themselves only; nulls are left out.
    """
    a, b = links.columns
    edges = freeze(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    known = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        edges = freeze(
            small.where("low != least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", "least"))
            .distinct(),
            "links",
        )
        state = edges.agg(F.count("high"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == known:
            return edges.toDF("node", "component")
        known = state
