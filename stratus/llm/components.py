"""Connected components of a link table, by alternating star contractions.

Every step is a group minimum and a join on the vertex, so a vertex with very
many links is combined before the shuffle and its join partition can be split.
Labels stay distributed; only one count per step reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _contract(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point each vertex's neighbours at its smallest one: larger neighbours, or (one way) the smaller ones."""
    around = edges
    if both_ways:
        around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = around.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    pulled = around.join(least, "high")
    if both_ways:
        pulled = pulled.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        itself = least.select("high", F.col("least").alias("low"))
        pulled = pulled.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(itself)
    return pulled.where("low < high").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(vertex, component) for every linked vertex; the component is its smallest vertex.

    Links may repeat, run either way or join a vertex with itself. Vertices
    without a link to another one, and links with a null end, are not in the
    result; no links give an empty result.
    """
    edges = (
        links.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .where("low < high")
        .distinct()
    )
    edges = stored(edges, "components")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high") % (1 << 40))).first()
        if seen == state or seen[0] == 0:
            return edges.select(F.col("high").alias("vertex"), F.col("low").alias("component")).unionByName(
                edges.select("low", "low").distinct().toDF("vertex", "component")
            )
        state = seen
        edges = stored(_contract(_contract(edges, both_ways=True), both_ways=False), "components")
