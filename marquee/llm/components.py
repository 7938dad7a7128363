"""Connected components of a graph given as links, by alternating star contraction.

Each round points every node at its smallest neighbour and drops what that
makes redundant, so long chains shrink quickly and the number of links never
grows.  Links of a busy node are joined, never gathered: each node's smallest
neighbour is written first, so that Spark can split the join with its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import written


def _large_star(links: DataFrame, folder: str) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = written(around.groupBy("node").agg(F.min("other").alias("least")), folder)
    return (around.join(least, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .where(F.col("high") != F.col("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def _signature(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Each linked node with the smallest node of its component.

    ``links`` has columns ``high`` and ``low`` with ``high > low``.  Returns
    ``node`` and ``root`` for every node but the roots themselves; no links
    give no rows.  Every round is written below ``folder``.
    """
    links = written(links.select("high", "low").distinct(), f"{folder}/round=0")
    before, turn = None, 0
    while (now := _signature(links)) != before:
        before, turn = now, turn + 1
        links = written(_small_star(_large_star(links, f"{folder}/least={turn}")), f"{folder}/round={turn}")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
