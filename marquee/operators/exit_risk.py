"""How likely a title is gone from a store's next chart, learned from earlier charts.

Titles leave from the lower end of a chart, and more often soon after they
came.  So the estimate is the share that left among earlier entries of the
same tenth of a chart and a similar number of charts behind them, drawn
towards the share among all entries where there were few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.snapshots import snapshot_dates

PLACES = 10
# Charts that one step of a title's time on the chart covers, and the last step, which has no end.
CHARTS_A_STEP, LAST_STEP = 4, 5
# Entries' worth of weight that the share among all entries has in each group.
PRIOR_ENTRIES = 10


def chart_entries(snapshots: DataFrame) -> DataFrame:
    """Each snapshot row with its place on the chart, its time there, and whether the next chart lacks it."""
    lengths = snapshots.groupBy("store_id", "run_date").agg(F.max("ordering").alias("length"))
    dates = snapshot_dates(snapshots).select("store_id", "run_date", "next_date").join(lengths, ["store_id", "run_date"])
    seen = Window.partitionBy("store_id", "product_id").orderBy("run_date")
    rows = snapshots.select("store_id", "run_date", "product_id", "ordering", F.row_number().over(seen).alias("charts"),
                            F.lead("run_date").over(seen).alias("next_seen")).join(dates, ["store_id", "run_date"])
    stays = F.coalesce(F.col("next_seen") == F.col("next_date"), F.lit(False))
    return rows.select(
        "store_id", "run_date", "product_id", "ordering", "next_date",
        F.floor(F.col("ordering") * PLACES / (F.col("length") + 1)).alias("place"),
        F.least(F.floor(F.col("charts") / CHARTS_A_STEP), F.lit(LAST_STEP)).alias("step"),
        F.when(F.col("next_date").isNotNull(), ~stays).alias("left_chart"))


def exit_risk(snapshots: DataFrame, since: dt.date) -> DataFrame:
    """The chance of each chart entry from ``since`` on to be gone from the store's next chart.

    Learns only from charts before ``since`` whose next chart is before it
    too; with none, every chance is one half.  At most 60 groups are learned.
    """
    entries = chart_entries(snapshots)
    groups = entries.where(F.col("next_date") < F.lit(since)).groupBy("place", "step").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if("left_chart").alias("gone"))
    overall = groups.agg(F.sum("gone") / F.sum("entries")).first()[0]
    overall = F.lit(0.5 if overall is None else overall)
    chance = (F.col("gone") + PRIOR_ENTRIES * overall) / (F.col("entries") + PRIOR_ENTRIES)
    return entries.where(F.col("run_date") >= F.lit(since)).join(groups, ["place", "step"], "left").select(
        "store_id", "run_date", "product_id", "ordering", "left_chart", F.coalesce(chance, overall).alias("exit_probability"))
