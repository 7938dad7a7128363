"""Landed listing and product pages to ranked snapshots per store and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def landed_snapshots(links: DataFrame, details: DataFrame) -> DataFrame:
    """One row per (store_id, run_date, product_id) of the landed listing pages.

    Rank runs across a store's links in (page, pos) order, URL on ties; a link
    without a product id gives no row but uses up its rank, and a repeated
    product keeps its first one.  Ranks are computed per page (bounded by a
    page's size) plus an offset from the small per-page count table, so a long
    paged chart is never sorted in one task.  Title and year come from the
    product page with that id (smallest URL on ties).
    """
    in_page = Window.partitionBy("store_id", "run_date", "page").orderBy("pos", "url")
    ranked = links.withColumn("rn", F.row_number().over(in_page))
    per_page = ranked.groupBy("store_id", "run_date", "page").agg(
        F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("store_id", "run_date").orderBy("page").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_page.select("store_id", "run_date", "page",
                              F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("off"))
    ordered = ranked.where(F.col("product_id").isNotNull()).join(
        offsets, ["store_id", "run_date", "page"]).select(
        "store_id", "run_date", "product_id", (F.col("off") + F.col("rn")).alias("ordering"))
    first = ordered.groupBy("store_id", "run_date", "product_id").agg(
        F.min("ordering").cast("int").alias("ordering"))
    pages = (details.where(F.col("product_id").isNotNull()).groupBy("product_id")
             .agg(F.min(F.struct("url", "title", "year")).alias("d")))
    return first.join(pages, "product_id", "left").select(
        "store_id", "run_date", "product_id", "ordering",
        F.col("d.title").alias("title"), F.col("d.year").alias("year"))
