"""Rank series of charted products; the snapshots are made up."""

from __future__ import annotations

import datetime as dt

from marquee.operators import chart_stats


def test_series_cover_absences_and_missed_weeks(spark):
    day = [dt.date(2024, 1, 1) + dt.timedelta(weeks=k) for k in range(5)]
    rows = [(1, day[0], 7, 3, "OLD"), (1, day[1], 8, 1, "X"), (1, day[3], 7, 1, None), (1, day[4], 7, 4, "NEW"),
            (1, day[4], 8, 1, None), (2, day[2], 7, 9, "OTHER")]
    table = spark.createDataFrame(rows, "store_id long, run_date date, product_id long, ordering int, title string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in chart_stats.title_rank_trend(table).collect()}
    assert found == {
        (1, 7): ("NEW", [day[0], day[1], day[3], day[4]], [3, None, 1, 4], [None, None, None, -3]),
        (1, 8): (None, [day[1], day[3], day[4]], [1, None, 1], [None, None, None]),
        (2, 7): ("OTHER", [day[2]], [9], [None])}
