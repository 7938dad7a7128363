"""From raw chart captures to one ranked snapshot per store and run date.

A capture is every row sharing (store_id, run_date, captured_at); only the
latest capture of a store's run date counts.  Capture times are reduced where
they lie; whole rows are dealt by product before they are reduced, so a store
whose chart is a large share of all rows (a national web store) never lands in
a single task, and no task holds all rows of the part of the table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import clean_synopsis, strip_ws, year4

CHART_KEY = ["store_id", "run_date"]
SNAPSHOT_COLUMNS = ["store_id", "run_date", "product_id", "ordering", "title", "year",
                    "captured_at"]
RAW_COLUMNS = ["store_id", "run_date", "line_no", "product_id", "title", "year", "synopsis",
               "captured_at"]


def clean_chart_lines(charts: DataFrame) -> DataFrame:
    """Typed chart lines: rank from line order, trimmed title, 4-digit year, clean synopsis."""
    return charts.select(
        "store_id", "run_date", F.col("line_no").alias("ordering"), "product_id",
        strip_ws("title").alias("title"), year4("year").alias("year"),
        clean_synopsis("synopsis").alias("synopsis"), "captured_at")


def latest_captures(charts: DataFrame) -> DataFrame:
    """Rows of the latest capture of each (store_id, run_date)."""
    latest = charts.groupBy(*CHART_KEY).agg(F.max("captured_at").alias("captured_at"))
    return charts.join(latest, CHART_KEY + ["captured_at"], "left_semi")


def distinct_rows(charts: DataFrame) -> DataFrame:
    """Distinct raw chart rows, dealt by product and line before they are compared."""
    return charts.select(*RAW_COLUMNS).repartition(*CHART_KEY, "product_id", "line_no").distinct()


def _kept_rows(latest: DataFrame, *more: str) -> DataFrame:
    """Per product of a capture, the raw row kept: smallest line_no, then title (nulls first)."""
    pick = F.min(F.struct("line_no", "title", "year", *more))
    key = ["store_id", "run_date", "product_id", "captured_at"]
    return latest.where(F.col("product_id").isNotNull()).repartition(*key).groupBy(*key).agg(pick.alias("r"))


def chart_snapshots(charts: DataFrame) -> DataFrame:
    """One row per (store_id, run_date, product_id) of the latest capture.

    ``ordering`` is the kept line number (ranks are not renumbered); rows with
    a null product id are left to ``chart_rejects``.
    """
    kept = _kept_rows(latest_captures(charts))
    return kept.select(
        "store_id", "run_date", "product_id", F.col("r.line_no").alias("ordering"),
        strip_ws("r.title").alias("title"), year4("r.year").alias("year"), "captured_at")


def chart_rejects(charts: DataFrame) -> DataFrame:
    """Distinct rows of latest captures that the snapshot leaves out, with the reason."""
    latest = distinct_rows(latest_captures(charts))
    kept = _kept_rows(latest, "synopsis").select(
        "store_id", "run_date", "product_id", "captured_at",
        F.col("r.line_no").alias("line_no"), F.col("r.title").alias("title"),
        F.col("r.year").alias("year"), F.col("r.synopsis").alias("synopsis"))
    on = [latest[c].eqNullSafe(kept[c]) for c in RAW_COLUMNS]
    left = latest.join(kept, on, "left_anti")
    return left.select(
        "store_id", "run_date", "line_no", "product_id", "title",
        F.when(F.col("product_id").isNull(), F.lit("null_key"))
        .otherwise(F.lit("repeated_key")).alias("reason"))


def snapshot_dates(snapshots: DataFrame, scope: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Each chart's snapshot dates with the previous and next one of the same chart."""
    dates = snapshots.select(*scope, "run_date").distinct()
    w = Window.partitionBy(*scope).orderBy("run_date")
    return dates.select(*scope, "run_date",
                        F.lag("run_date").over(w).alias("previous_date"),
                        F.lead("run_date").over(w).alias("next_date"))


def previous_snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """For each store and run date, the store's latest earlier snapshot date and the gap."""
    d = snapshot_dates(snapshots)
    gap = F.floor(F.datediff("run_date", "previous_date") / 7).cast("int")
    return d.select("store_id", "run_date", "previous_date", gap.alias("gap_weeks"))
