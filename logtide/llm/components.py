"""Connected components of a link table, by alternating star contractions.

Every round points each node at the smallest node among its neighbours, once
looking at larger and once at smaller neighbours.  Chains shorten to stars in
a number of rounds that grows with the logarithm of the largest component, and
no round holds a component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.tables import shuffled_side
from logtide.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    return (both.join(shuffled_side(least), "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(shuffled_side(least), "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` for every node that has a link to another one.

    ``root`` is the component's smallest node.  Links to itself, repeated
    links and links with a null end are ignored; a table without links gives
    an empty result.
    """
    edges = checkpointed(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        before = state
        edges = checkpointed(_small_star(_large_star(edges)))
