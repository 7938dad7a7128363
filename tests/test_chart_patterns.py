"""Titles charting together and lasting rank moves against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from marquee.operators import chart_patterns
from marquee.plans import charts

SNAPSHOTS = "store_id long, run_date date, product_id long, ordering int, title string"
FIRST = dt.date(2025, 1, 6)


def charts_of(spark, baskets):
    """Made-up charts: for each store, the products of each week."""
    return spark.createDataFrame([
        (store, FIRST + dt.timedelta(weeks=week), product, line, f"T{product}" if week else None)
        for store, weeks in baskets.items() for week, products in enumerate(weeks) for line, product in enumerate(products, 1)],
        SNAPSHOTS)


def plain_pairs(baskets, support):
    items = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    n = len(baskets)
    return {pair: (k, k / n, (k / n) / ((items[pair[0]] / n) * (items[pair[1]] / n))) for pair, k in pairs.items() if k / n >= support}


@pytest.mark.parametrize("support", [0.01, 0.1, 0.5])
def test_pairs_equal_a_plain_count(spark, support):
    rng = random.Random(5)
    # Over 64 weeks, so that a store's charts need more than one mask; one chart holds everything.
    baskets = {s: [rng.sample(range(30), rng.randint(1, 9)) for _ in range(weeks)] for s, weeks in ((1, 150), (2, 64), (3, 1))}
    baskets[3][0] = list(range(200))
    found = chart_patterns.charting_together(charts_of(spark, baskets), support).collect()
    want = plain_pairs([set(b) for weeks in baskets.values() for b in weeks], support)
    assert {(r.product_a, r.product_b): (r.charts, r.support, r.lift) for r in found} == want and len(found) == len(want)


def test_pairs_of_stored_charts(spark, data_dir):
    root = str(data_dir / "sf0.001")
    by_chart: dict = {}
    titles: dict = {}
    for r in charts.snapshots_of(spark, root).collect():
        by_chart.setdefault((r.store_id, r.run_date), set()).add(r.product_id)
        if r.title is not None:
            titles[r.product_id] = min(r.title, titles.get(r.product_id, r.title))
    found = charts.titles_charting_together(spark, root).collect()
    assert {(r.product_a, r.product_b): (r.charts, r.support, r.lift) for r in found} == plain_pairs(list(by_chart.values()), 0.01)
    assert all((r.title_a, r.title_b) == (titles.get(r.product_a), titles.get(r.product_b)) for r in found)


def test_no_charts_have_no_pairs_and_no_shifts(spark):
    none = spark.createDataFrame([], SNAPSHOTS)
    assert chart_patterns.charting_together(none, 0.01).count() == 0
    assert chart_patterns.rank_shifts(none, 40).count() == 0


def searched_starts(ranks, penalty):
    """The best cut among all there are."""
    def cost(part):
        level = sorted(part)[(len(part) - 1) // 2]
        return sum(abs(r - level) for r in part)

    cuts = (c for k in range(len(ranks)) for c in itertools.combinations(range(1, len(ranks)), k))
    return list(min(cuts, key=lambda c: (
        sum(cost(ranks[a:b]) for a, b in itertools.pairwise((0, *c, len(ranks)))) + penalty * len(c), len(c), c)))


@pytest.mark.parametrize("at_once", [1, 200, 1 << 21])
def test_cuts_equal_an_exhaustive_search(monkeypatch, at_once):
    monkeypatch.setattr(chart_patterns, "COSTS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    for _ in range(150):
        ranks = [rng.choice((1, 2, 3, 9, 12)) for _ in range(rng.randint(1, 9))]
        penalty = rng.choice((0, 1, 2, 5, 9))  # small whole numbers, so ties are common
        found = chart_patterns.stretch_starts(ranks, penalty)
        assert found == searched_starts(ranks, penalty), (ranks, penalty)
        assert found == chart_patterns.stretch_starts([r + 70 for r in ranks], penalty)


def test_planted_shift_is_found_and_steady_series_are_left_alone(spark):
    # Made-up ranks: one product falls from about 5 to about 30 in week 12, one only wavers, one charts once.
    rng = random.Random(2)
    moved = [5 + rng.randint(-1, 1) for _ in range(12)] + [30 + rng.randint(-1, 1) for _ in range(9)]
    steady = [10 + rng.randint(-2, 2) for _ in range(20)]
    rows = [(1, FIRST + dt.timedelta(weeks=w), p, r, None) for p, line in ((7, moved), (8, steady), (9, [90])) for w, r in enumerate(line)]
    rng.shuffle(rows)
    (shift,) = chart_patterns.rank_shifts(spark.createDataFrame(rows, SNAPSHOTS), 40).collect()
    assert tuple(shift) == (1, 7, FIRST + dt.timedelta(weeks=12), sorted(moved[:12])[5], sorted(moved[12:])[4], 9)
