"""Reports over chart snapshots: movement, runs, reach, capture delays, staleness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.snapshots import snapshot_dates


def rank_movement(snapshots: DataFrame) -> DataFrame:
    """Each product's move between a store's consecutive snapshots.

    new / dropped / up / down / same, with ``change`` = previous minus current
    rank.  A store's first date gives no rows.
    """
    dates = snapshot_dates(snapshots).where(F.col("previous_date").isNotNull())
    now = (snapshots.join(dates.select("store_id", "run_date", "previous_date"),
                          ["store_id", "run_date"])
           .select("store_id", "run_date", "previous_date", "product_id", "ordering"))
    before = (snapshots.withColumnRenamed("run_date", "previous_date")
              .join(dates.select("store_id", "run_date", "previous_date"),
                    ["store_id", "previous_date"])
              .select("store_id", "run_date", "previous_date", "product_id",
                      F.col("ordering").alias("previous_ordering")))
    both = now.join(before, ["store_id", "run_date", "previous_date", "product_id"], "full_outer")
    movement = (F.when(F.col("previous_ordering").isNull(), F.lit("new"))
                .when(F.col("ordering").isNull(), F.lit("dropped"))
                .when(F.col("ordering") < F.col("previous_ordering"), F.lit("up"))
                .when(F.col("ordering") > F.col("previous_ordering"), F.lit("down"))
                .otherwise(F.lit("same")))
    return both.select("store_id", "run_date", "product_id", "previous_ordering", "ordering",
                       movement.alias("movement"),
                       (F.col("previous_ordering") - F.col("ordering")).alias("change"))


def title_rank_trend(snapshots: DataFrame) -> DataFrame:
    """Each product's rank series on each store's chart, from its first to its last appearance.

    ``run_dates`` are the store's snapshot dates in that time, ``orderings``
    the rank on each (null while absent) and ``changes`` how far it rose since
    the snapshot before.  The lists hold one item a week at most.
    """
    stores = snapshots.groupBy("store_id").agg(F.sort_array(F.collect_set("run_date")).alias("dates"))
    series = snapshots.groupBy("store_id", "product_id").agg(
        F.max_by("title", "run_date").alias("title"), F.min("run_date").alias("first"),
        F.max("run_date").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("run_date", "ordering"))).alias("ranks"))
    dated = series.join(stores, "store_id").select(
        "store_id", "product_id", "title", "ranks",
        F.filter("dates", lambda d: d.between(F.col("first"), F.col("last"))).alias("run_dates"))
    ranked = dated.withColumn("orderings", F.transform("run_dates", lambda d: F.col("ranks")[d]))
    changes = F.transform("orderings", lambda rank, k: F.when(k > 0, F.get("orderings", k - 1) - rank))
    return ranked.select("store_id", "product_id", "title", "run_dates", "orderings", changes.alias("changes"))


# Movement labels, in report order.
MOVEMENTS = ("new", "dropped", "up", "down", "same")


def chart_churn(movement: DataFrame) -> DataFrame:
    """Per store and run date: how many products entered, left, rose, fell or held.

    ``lines`` is the size of that date's snapshot (every product but the
    dropped ones); a store's first date has no previous snapshot and no row.
    One partially aggregated group-by over the movement rows.
    """
    counts = [F.count_if(F.col("movement") == F.lit(m)).alias(m) for m in MOVEMENTS]
    return movement.groupBy("store_id", "run_date").agg(
        *counts, F.count_if(F.col("movement") != F.lit("dropped")).alias("lines"))


def weeks_on_chart(snapshots: DataFrame) -> DataFrame:
    """Per store and product: snapshots present, best rank, first/last date and runs.

    A run is a maximal stretch of the store's consecutive snapshot dates that
    include the product; a week without any snapshot of the store does not
    break it.
    """
    dates = snapshot_dates(snapshots).select("store_id", "run_date", "previous_date")
    rows = snapshots.select("store_id", "product_id", "run_date", "ordering").join(
        dates, ["store_id", "run_date"])
    w = Window.partitionBy("store_id", "product_id").orderBy("run_date")
    seen = F.lag("run_date").over(w)
    starts = rows.withColumn(
        "run_start", (seen.isNull() | (seen != F.col("previous_date"))).cast("int"))
    return starts.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("ordering").alias("best_ordering"),
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
        F.sum("run_start").cast("int").alias("runs"))


def title_reach(snapshots: DataFrame) -> DataFrame:
    """Per run date and product: stores charting it, best rank, distinct titles shown."""
    return snapshots.groupBy("run_date", "product_id").agg(
        F.count_distinct("store_id").alias("stores"),
        F.min("ordering").alias("best_ordering"),
        F.sort_array(F.collect_set("title")).alias("titles"))


def late_captures(charts: DataFrame) -> DataFrame:
    """Per store and run date: captures, first/last capture time and the delay."""
    g = charts.groupBy("store_id", "run_date").agg(
        F.count_distinct("captured_at").alias("captures"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"))
    midnight = F.col("run_date").cast(charts.schema["captured_at"].dataType)
    seconds = F.timestamp_diff("SECOND", midnight, F.col("last_captured_at"))
    delay = F.floor(seconds / F.lit(3600)).cast("bigint")
    return g.select("store_id", "run_date", "captures", "first_captured_at",
                    "last_captured_at", delay.alias("delay_hours"),
                    (delay >= 24).alias("late"))


def stale_stores(newest, snapshots: DataFrame, current: DataFrame) -> DataFrame:
    """Stores whose latest snapshot is older than ``newest``, the latest run date anywhere."""
    last = snapshots.groupBy("store_id").agg(F.max("run_date").alias("last_date"))
    counts = current.groupBy("store_id").agg(F.count(F.lit(1)).alias("current_titles"))
    behind = last.where(F.col("last_date") < F.lit(newest))
    return (behind.join(counts, "store_id", "left")
            .select("store_id", "last_date",
                    F.floor(F.datediff(F.lit(newest), "last_date") / 7).cast("int")
                    .alias("weeks_behind"),
                    F.coalesce("current_titles", F.lit(0)).cast("bigint").alias("current_titles")))


# Size of a distinct-count sketch as a power of two; 2**14 gives a relative standard error of about 0.8 %.
SKETCH_SIZE = 14


def product_sketches(charts: DataFrame) -> DataFrame:
    """A mergeable sketch of the products that each store charted on each run date, all captures included."""
    rows = charts.where("product_id is not null")
    return rows.groupBy("store_id", "run_date").agg(F.hll_sketch_agg("product_id", SKETCH_SIZE).alias("sketch"))


def reach_over_weeks(sketches: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Distinct products over all stores in the given numbers of weeks up to each run date, estimated.

    Stores are merged first, so what is merged for the spans grows with the dates only.
    """
    days = sketches.groupBy("run_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    spans = F.array(*map(F.lit, weeks))
    # A date counts for every run date from itself to the end of its span.
    reached = days.select("sketch", "run_date", F.explode(spans).alias("weeks")).select(
        "sketch", "weeks", F.explode(F.sequence("run_date", F.date_add("run_date", F.col("weeks") * 7 - 1))).alias("run_date"))
    return (reached.join(days.select("run_date"), "run_date").groupBy("run_date", "weeks")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("titles")))
