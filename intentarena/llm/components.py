"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentarena.llm.tables import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns u and v, undirected).

    A component is named by its smallest node. Each pass hangs every node's
    larger neighbours below its smallest one, then every node below its
    smallest neighbour, until all components are stars; the number of passes
    grows with the logarithm of the longest chain. Links with a null end and
    links from a node to itself are ignored.
    """
    edges = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _lowest(both).withColumn("low", F.least("u", "low"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        larger = stored(larger, "links")
        low = _lowest(larger)
        smaller = larger.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(smaller.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "links")
        # Stars map to themselves, so an unchanged table is the result.
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
