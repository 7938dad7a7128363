"""Chart-row rules on small made-up captures: latest capture, repeats, rejects, delays."""

from __future__ import annotations

import datetime as dt

from marquee.operators import chart_stats, scd2
from marquee.operators import snapshots as snaps

SCHEMA = ("store_id bigint, run_date date, line_no int, product_id bigint, title string, "
          "year string, synopsis string, captured_at timestamp")
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
EARLY, LATE, RERUN = (dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 3, 10),
                      dt.datetime(2024, 1, 8, 23, 59))


def charts(spark):
    # Made-up captures: store 1 has a rerun of D1 that must win, a repeated
    # row, a row without product id and a product listed twice on one line;
    # store 2 charts only on D1.
    rows = [
        (1, D1, 1, 10, "OLD", "2001", None, EARLY),
        (1, D1, 1, 11, " FIRST ", "2001", None, LATE),
        (1, D1, 1, 11, " FIRST ", "2001", None, LATE),
        (1, D1, 2, None, "NO LINK", "", None, LATE),
        (1, D1, 3, 12, "B TITLE", "19x9", None, LATE),
        (1, D1, 3, 12, None, "1999", None, LATE),
        (1, D1, 4, 12, "LATER LINE", "1999", None, LATE),
        (1, D2, 1, 12, "B TITLE", "1999", None, RERUN),
        (2, D1, 1, 11, "FIRST", " 2001 ", "Plot. ... READ MORE", EARLY),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_snapshot_keeps_latest_capture_and_first_line(spark):
    got = sorted((r.store_id, r.run_date, r.product_id, r.ordering, r.title, r.year)
                 for r in snaps.chart_snapshots(charts(spark)).collect())
    assert got == [(1, D1, 11, 1, "FIRST", 2001), (1, D1, 12, 3, None, 1999),
                   (1, D2, 12, 1, "B TITLE", 1999), (2, D1, 11, 1, "FIRST", 2001)]


def test_rejects_name_their_reason(spark):
    got = sorted((r.run_date, r.line_no, r.product_id, r.title, r.reason)
                 for r in snaps.chart_rejects(charts(spark)).collect())
    assert got == [(D1, 2, None, "NO LINK", "null_key"),
                   (D1, 3, 12, "B TITLE", "repeated_key"),
                   (D1, 4, 12, "LATER LINE", "repeated_key")]


def test_clean_lines_keep_every_row(spark):
    lines = snaps.clean_chart_lines(charts(spark)).collect()
    assert len(lines) == 9
    store2 = [r for r in lines if r.store_id == 2][0]
    assert (store2.title, store2.year, store2.synopsis) == ("FIRST", 2001, "Plot.")


def test_capture_delays_round_down(spark):
    got = {(r.store_id, r.run_date): (r.captures, r.delay_hours, r.late)
           for r in chart_stats.late_captures(charts(spark)).collect()}
    assert got == {(1, D1): (2, 58, True), (1, D2): (1, 23, False), (2, D1): (1, 9, False)}


def test_stale_store_counts_weeks_and_current_rows(spark):
    rows = snaps.chart_snapshots(charts(spark))
    current = scd2.current_rows(scd2.history_from_snapshots(rows))
    got = [tuple(r) for r in chart_stats.stale_stores(D2, rows, current).collect()]
    assert got == [(2, D1, 1, 1)]


def test_trimming_equals_pythons_strip(spark):
    from pyspark.sql import functions as F

    from marquee.functions.text import strip_ws
    texts = [f"{chr(k)}a{chr(k)}b{chr(k)}" for k in range(1, 0x3100)] + ["", " ", "\n 　"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.s for r in df.select(strip_ws(F.col("t")).alias("s")).collect()] == [t.strip() for t in texts]
    assert "regexp" not in str(strip_ws("t"))


def test_whole_rows_are_reduced_only_after_they_are_dealt(spark):
    """A task that reads a large part of the table must not keep all its rows to compare them."""
    rows = spark.createDataFrame([(1, D1, 1, 7, "A", "1999", None, EARLY)], SCHEMA)
    for reduced in (snaps.distinct_rows(rows), snaps._kept_rows(rows)):
        plan = reduced._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in plan and plan.rindex("Aggregate") < plan.rindex("Exchange")
