"""Latest snapshot per store and run date, kept current from streamed chart rows.

Rows may arrive in any order and batch size.  Each batch appends the rows of
its latest captures; the snapshots are read from all of them, so a later
capture of a date replaces that date's rows, an older one arriving late
changes nothing, and repeated rows collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import snapshots as snaps
from marquee.session import run_dir
from marquee.streaming.common import run_until_drained, table_stream


def append_captures(batch: DataFrame, out: str) -> None:
    """Add the latest captures among the batch's rows to ``out``/captures."""
    rows = snaps.distinct_rows(snaps.latest_captures(batch))
    rows.write.mode("append").parquet(f"{out}/captures")


def land_chart_batches(stream: DataFrame, out: str, name: str = "chart_rows") -> None:
    """Keep ``out``/captures current from a stream of chart rows."""
    run_until_drained(stream, lambda batch, _: append_captures(batch, out), f"{out}/checkpoint", name)


def captured_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """The snapshots of all captures that have arrived."""
    return snaps.chart_snapshots(spark.read.parquet(f"{out}/captures"))


def snapshot_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the chart table and return the maintained snapshot table.

    With ``state``, a folder kept between runs, only rows that arrived since
    the last run are read.
    """
    out = state or run_dir(spark, "snapshot_stream")
    land_chart_batches(table_stream(spark, root, "rental_charts"), out)
    return captured_snapshots(spark, out)
