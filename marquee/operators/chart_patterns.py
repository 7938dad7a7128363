"""Patterns in chart snapshots: titles that chart together, and lasting moves of a title's rank."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tasks run these helpers without the package on their path: ship the code itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Charts that one mask covers: the bits of a long.
MASK_BITS = 64
# Numbers held at once while the costs of a series' stretches are worked out.
COSTS_AT_ONCE = 1 << 21


def charting_together(snapshots: DataFrame, support: float) -> DataFrame:
    """Pairs of products found together in at least ``support`` of all charts, with their lift.

    A product must reach the support itself to be part of such a pair, so at
    most (mean chart length / support) products are left after one count.
    Their presence on 64 successive charts of a store is one mask.  Charts
    change little from week to week, so a pair is looked at about once for
    each 64 charts that hold it, and counted by the bits that both masks share.
    ``snapshots`` is read three times and should be stored.
    """
    charts = snapshots.groupBy("store_id", "run_date").agg(F.lit(1).alias("one"))
    total = charts.count()
    products = snapshots.groupBy("product_id").agg(F.min("title").alias("title"), F.count(F.lit(1)).alias("charts"))
    share = F.col("charts") / F.lit(total)  # null for no charts at all
    frequent = products.withColumn("share", share).where(F.col("share") >= support)

    number = F.row_number().over(Window.partitionBy("store_id").orderBy("run_date")) - 1
    placed = charts.select("store_id", "run_date", F.floor(number / MASK_BITS).alias("block"), (number % MASK_BITS).alias("bit"))
    rows = snapshots.select("store_id", "run_date", "product_id").join(frequent.select("product_id"), "product_id", "left_semi")
    masks = rows.join(placed, ["store_id", "run_date"]).groupBy("store_id", "block", "product_id").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
    blocks = masks.groupBy("store_id", "block").agg(F.sort_array(F.collect_list(F.struct("product_id", "mask"))).alias("items"))
    firsts = blocks.select("items", F.posexplode("items").alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b"))
    both = F.bit_count(F.col("a.mask").bitwiseAND(F.col("b.mask")))
    counts = (pairs.select(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"), both.alias("both"))
              .where("both > 0").groupBy("product_a", "product_b").agg(F.sum("both").alias("charts")))

    found = counts.withColumn("support", share).where(F.col("support") >= support)
    for side in ("a", "b"):
        found = found.join(frequent.select(F.col("product_id").alias(f"product_{side}"), F.col("title").alias(f"title_{side}"),
                                           F.col("share").alias(f"share_{side}")), f"product_{side}")
    return found.select("product_a", "product_b", "title_a", "title_b", "charts", "support",
                        (F.col("support") / (F.col("share_a") * F.col("share_b"))).alias("lift"))


def stretch_starts(ranks: Sequence[int], penalty: int) -> list[int]:
    """Where the best cut of ``ranks`` into level stretches begins each stretch after the first.

    The best cut has the smallest sum of distances to each stretch's median
    plus ``penalty`` for each stretch after the first; on ties the fewest
    stretches, then the earliest starts.  Worked out from the end: the best
    cut of what follows a start does not depend on what comes before it.
    """
    ranks = np.asarray(ranks, dtype=np.int64)
    n = len(ranks)
    values = np.unique(ranks)
    if len(values) < 2:
        return []
    # Between two neighbouring values lie `gaps` steps. Each is crossed by the ranks on its smaller side.
    gaps, low = np.diff(values).astype(float), ranks[None, :] <= values[:-1, None]
    upto = np.pad(np.cumsum(low, axis=1, dtype=float), ((0, 0), (1, 0)))
    scale = n + 1  # sums are scaled so that the number of stretches decides between equal ones
    best, following = np.zeros(n + 1, np.int64), np.full(n + 1, n)
    after = np.zeros(n + 1, np.int64)  # the best of what follows an end, with its penalty
    rows = max(1, COSTS_AT_ONCE // (len(gaps) * (n + 1)))
    for top in range(n, 0, -rows):
        starts = np.arange(max(0, top - rows), top)
        below = upto[:, None, :] - upto[:, starts, None]
        length = np.arange(n + 1)[None, :] - starts[:, None]
        costs = np.tensordot(gaps, np.minimum(below, length - below), axes=1).astype(np.int64) * scale + 1
        for start, cost in zip(starts[::-1], costs[::-1]):
            sums = cost[start + 1:] + after[start + 1:]
            end = int(np.argmin(sums))  # the first of equal ones
            best[start], following[start] = sums[end], start + 1 + end
            after[start] = best[start] + penalty * scale
    found, start = [], int(following[0])
    while start < n:
        found.append(start)
        start = int(following[start])
    return found


def rank_shifts(snapshots: DataFrame, penalty: int) -> DataFrame:
    """The dates on which a product's rank on a store's chart moved to a lasting new level.

    A series holds one rank a snapshot date.  Most stay so close to their
    median that no cut can pay for its penalty; they are left out before the
    search, which runs in Arrow batches.
    """
    @F.pandas_udf("array<int>")
    def starts(ranks: pd.Series) -> pd.Series:
        return ranks.map(lambda r: stretch_starts(r, penalty))

    def level(ranks):
        return F.get(F.array_sort(ranks), F.floor((F.size(ranks) - 1) / 2).cast("int"))

    # A stated number of partitions, as the search takes far longer than the size of its rows suggests.
    parts = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = snapshots.repartition(parts, "store_id", "product_id").groupBy("store_id", "product_id").agg(
        F.sort_array(F.collect_list(F.struct("run_date", "ordering"))).alias("line"))
    series = series.withColumn("ranks", F.col("line.ordering")).withColumn("level", level(F.col("ranks")))
    apart = F.aggregate("ranks", F.lit(0).cast("long"), lambda total, rank: total + F.abs(rank - F.col("level")))
    moved = series.where(apart > penalty).withColumn("starts", starts("ranks"))
    bounds = F.concat(F.array(F.lit(0)), "starts", F.array(F.size("ranks")))
    shifts = moved.withColumn("bounds", bounds).select("*", F.posexplode("starts").alias("place", "start"))

    def stretch(k):
        begin = F.get("bounds", k)
        return F.slice("ranks", begin + 1, F.get("bounds", k + 1) - begin)

    before, now = stretch(F.col("place")), stretch(F.col("place") + 1)
    return shifts.select("store_id", "product_id", F.get("line.run_date", F.col("start")).alias("run_date"),
                         level(before).alias("previous_level"), level(now).alias("level"), F.size(now).alias("snapshots"))
