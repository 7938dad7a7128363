"""Scores as of the chart date, reach over weeks and similar names against plain versions."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from marquee.operators import chart_stats, extract, reviews
from marquee.plans import charts, resolution
from marquee.plans.pages import all_pages
from marquee.sources.tables import read_table

T = dt.datetime


def test_scores_look_back_to_the_fetch_before_the_date(spark):
    # Made-up fetches: one on the chart date's midnight, one without scores, one page never fetched.
    fetches = spark.createDataFrame([
        ("u", T(2025, 1, 1, 9), (50.0, None)), ("u", T(2025, 1, 6), (60.0, 70.0)), ("u", T(2025, 1, 7), (None, None))],
        "url string, fetched_at timestamp_ntz, scores struct<tomato_meter:double,audience_score:double>")
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 6), dt.date(2025, 1, 7), dt.date(2025, 1, 13)]
    lines = spark.createDataFrame([(s, d, 9, 1, "A", "u") for s in (1, 2) for d in days] + [
        (3, days[0], 9, 1, "B", None), (3, days[0], 8, 2, None, "other")],
        "store_id long, run_date date, product_id long, ordering int, title string, movie_url string")
    found = {(r[0], r[1], r[2]): tuple(r)[6:] for r in reviews.scores_as_of(lines, fetches).collect()}
    want = [(None, None, None), (T(2025, 1, 1, 9), 50.0, None), (T(2025, 1, 6), 60.0, 70.0), (T(2025, 1, 7), None, None)]
    assert found == {(s, d, 9): w for s in (1, 2) for d, w in zip(days, want)} | {
        (3, days[0], 9): want[0], (3, days[0], 8): want[0]}


def test_scores_when_charted_equal_a_nested_loop(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = resolution.scores_when_charted(spark, root).collect()
    fetches = extract.fetched_scores(all_pages(spark, root)).collect()
    assert {r.run_date.isoformat() for r in rows} == {"2024-12-30", "2025-01-06", "2025-01-13", "2025-01-20"}
    for r in rows:
        midnight = T.combine(r.run_date, dt.time())
        earlier = [f for f in fetches if f.url == r.movie_url and f.fetched_at < midnight]
        last = max(earlier, key=lambda f: f.fetched_at, default=None)
        assert (r.scored_at, r.tomato_meter, r.audience_score) == (
            (last.fetched_at, *last.scores) if last else (None, None, None))


def test_reach_is_within_the_stated_error(spark, data_dir):
    root = str(data_dir / "sf0.01")
    rows = charts.reach_over_weeks(spark, root).collect()
    listed = read_table(spark, root, "rental_charts").where("product_id is not null").select(
        "run_date", "product_id").distinct().collect()
    by_day: dict = {}
    for day, product in listed:
        by_day.setdefault(day, set()).add(product)
    assert {(r.run_date, r.weeks) for r in rows} == {(d, w) for d in by_day for w in charts.SPANS}
    for r in rows:
        exact = len(set().union(*(p for d, p in by_day.items() if 0 <= (r.run_date - d).days < 7 * r.weeks)))
        assert abs(r.titles - exact) <= 0.05 * exact


def test_merging_sketches_ignores_repeats(spark):
    rows = [(s, dt.date(2025, 1, 6), p) for s in (1, 2) for p in range(40)] * 2 + [(1, dt.date(2025, 1, 6), None)]
    sketches = chart_stats.product_sketches(spark.createDataFrame(rows, "store_id long, run_date date, product_id long"))
    assert [round(r.titles) for r in chart_stats.reach_over_weeks(sketches, (4,)).collect()] == [40]
