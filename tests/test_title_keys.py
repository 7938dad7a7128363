"""Keys in title order where nearly all titles begin alike; the titles are made up."""

from __future__ import annotations

from marquee.operators.keys import surrogate_keys
from marquee.plans.jobs import title_buckets


def test_common_openings_keep_dense_keys(spark):
    titles = [f"THE {k % 97:02d} FILM" for k in range(450)] + [f"{k} OTHER" for k in range(48)] + ["THE", None]
    rows = [(t, k) for k, t in enumerate(titles)]
    table = spark.createDataFrame(rows, "title string, n int").repartition(7)
    found = surrogate_keys(table, "key", order_by=["title", "n"], bucket_by=title_buckets()).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert {r["key"]: (r["title"], r["n"]) for r in found} == dict(enumerate(ordered, 1))
