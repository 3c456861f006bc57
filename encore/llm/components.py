"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import saved


def _contract(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest one, then its smaller ones likewise."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    large = both.join(least, "high").where(F.col("low") > F.col("high")).select(
        F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high").where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return small.unionByName(least.withColumnRenamed("least", "low")).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every linked node with the smallest node that it can reach: (node, component).

    Each round is written to shared storage. The loop ends when a round changes nothing, which takes
    a number of rounds that grows with the logarithm of the longest chain. No links, no rows.
    """
    current = saved(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "links",
    )
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    before = mark(current)
    while before[0]:
        current = saved(_contract(current), "links")
        after = mark(current)
        if after == before:
            break
        before = after
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
