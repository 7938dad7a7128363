"""The chance to leave a chart: quality on later charts, and nothing learned from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import exit_risk
from marquee.plans import charts

SINCE = dt.date(2024, 7, 1)


def test_chances_tell_more_than_the_overall_share(spark, data_dir):
    root = str(data_dir / "sf0.01")
    rows = charts.chart_exit_risk(spark, root, SINCE).collect()
    on_chart: dict = {}
    for r in charts.snapshots_of(spark, root).collect():
        on_chart.setdefault(r.store_id, {}).setdefault(r.run_date, set()).add(r.product_id)
    assert len(rows) == sum(len(p) for days in on_chart.values() for day, p in days.items() if day >= SINCE)
    for r in rows:
        following = min((d for d in on_chart[r.store_id] if d > r.run_date), default=None)
        assert r.left_chart == (None if following is None else r.product_id not in on_chart[r.store_id][following])
        assert 0 <= r.exit_probability <= 1
    known = [r for r in rows if r.left_chart is not None]
    share = sum(r.left_chart for r in known) / len(known)
    assert len(known) >= 1000
    assert sum((r.exit_probability - r.left_chart) ** 2 for r in known) / len(known) <= 0.8 * share * (1 - share)


def test_later_charts_change_no_chance(spark, data_dir):
    rows = charts.snapshots_of(spark, str(data_dir / "sf0.001"))
    last = dt.date(2024, 8, 26)

    def chances(snapshots):
        found = exit_risk.exit_risk(snapshots, SINCE).where(F.col("run_date") <= F.lit(last)).collect()
        return {(r.store_id, r.run_date, r.product_id): r.exit_probability for r in found}

    assert chances(rows) == chances(rows.where(F.col("run_date") <= F.lit(last))) != {}


def test_nothing_to_learn_from(spark, data_dir):
    rows = charts.snapshots_of(spark, str(data_dir / "sf0.001")).where(F.col("run_date") >= F.lit(SINCE))
    assert {r.exit_probability for r in exit_risk.exit_risk(rows, SINCE).collect()} == {0.5}
    assert exit_risk.exit_risk(rows.limit(0), SINCE).count() == 0
