"""Response parsing and catalog lookups on small made-up rows: ties, gaps, odd bodies."""

from __future__ import annotations

import datetime as dt
import json

from marquee.operators import resolve, responses
from marquee.sources import landed

RESPONSES = "kind string, query string, body string, fetched_at timestamp"
T1, T2 = dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 2, 8)


def test_latest_response_breaks_ties_by_smallest_body(spark):
    # Made-up fetches: two at the same latest time, one older.
    df = spark.createDataFrame([("details", "7", "b-body", T2), ("details", "7", "a-body", T2),
                                ("details", "7", "old", T1), ("details", "7 ", "spaced", T1)],
                               RESPONSES)
    got = sorted(tuple(r) for r in landed.latest_responses(df).collect())
    assert got == [("details", "7", "a-body", T2, 3), ("details", "7 ", "spaced", T1, 1)]


def test_site_search_hits_and_slugs(spark):
    # Made-up site-search bodies: movies and people, a hit without the /m/ path.
    body = json.dumps({"movies": [{"name": "Déjà Vu", "url": "/m/déjà_vu_2", "year": 2001},
                                  {"name": "Other", "url": "/tv/other"}],
                       "actors": [{"name": "Ann", "url": "/celebrity/ann"},
                                  {"name": "Ann B", "url": "/celebrity/ann_b"}]})
    empty = json.dumps({"movies": [], "actors": []})
    df = spark.createDataFrame([("site_search", "déjà vu", body, T1),
                                ("site_search", "nothing", empty, T1)], RESPONSES)
    hits = sorted(tuple(r) for r in responses.site_search_hits(df).collect())
    site = "https://reviews.example.org"
    assert hits == [("déjà vu", "movie", 1, "Déjà Vu", f"{site}/m/déjà_vu_2", 2001),
                    ("déjà vu", "movie", 2, "Other", f"{site}/tv/other", None),
                    ("déjà vu", "person", 1, "Ann", f"{site}/celebrity/ann", None),
                    ("déjà vu", "person", 2, "Ann B", f"{site}/celebrity/ann_b", None)]
    people = [tuple(r) for r in resolve.resolve_person_url(df).collect()]
    assert people == [("déjà vu", "Ann", f"{site}/celebrity/ann")]
    slugs = sorted(tuple(r) for r in resolve.slug_to_title(df).collect())
    assert slugs == [(f"{site}/m/déjà_vu_2", "déjà_vu_2", "Déjà Vu 2"),
                     (f"{site}/tv/other", None, None)]
