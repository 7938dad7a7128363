"""Chart history kept current from streamed chart rows.

Each batch appends its captures and then applies the run dates from its
earliest one on to the stored history.  A late capture or a same-day rerun
thus rebuilds the history from its own date, and keys of versions that began
earlier never change.  The result equals a backfill over everything that has
arrived, row for row.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import history_log
from marquee.session import run_dir
from marquee.streaming.common import run_until_drained, table_stream
from marquee.streaming.snapshot_stream import append_captures, captured_snapshots


def merge_chart_stream(spark: SparkSession, stream: DataFrame, out: str,
                       name: str = "chart_history") -> DataFrame:
    """Run the chart stream into a stored history below ``out`` and return it."""
    history = f"{out}/history"
    steps: list[history_log.Step] = []

    def handle(batch: DataFrame, _: int) -> None:
        first = batch.agg(F.min("run_date")).first()[0]
        append_captures(batch, out)
        if first is None:
            return
        arrived = captured_snapshots(spark, out)
        before = [s for s in steps if s.day < first]
        if before:  # else this run has applied nothing yet: stored steps are found by their input
            arrived = arrived.where(F.col("run_date") > F.lit(before[-1].day))
        # One write for all dates of the batch, as a restart repeats the whole batch anyway.
        steps[:] = history_log.advance_history(spark, history, arrived, after=before, dates_at_once=sys.maxsize)

    run_until_drained(stream, handle, f"{out}/checkpoint", name)
    if not steps:  # nothing new has arrived
        steps[:] = history_log.advance_history(spark, history, captured_snapshots(spark, out))
    return history_log.read_history(spark, steps)


def chart_stream_merge(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the chart table and return the history kept current from it.

    With ``state``, a folder kept between runs, only rows that arrived since
    the last run are read.
    """
    out = state or run_dir(spark, "chart_stream")
    return merge_chart_stream(spark, table_stream(spark, root, "rental_charts"), out)
