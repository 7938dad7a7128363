"""Title resolution: the fuzzy match against brute force, and the URL fallbacks."""

from __future__ import annotations

import datetime as dt
import difflib
import json

import pytest

from compare import duck_rows
from marquee.operators import resolve
from marquee.plans import reference_sql, resolution

CUTOFF = 0.6


def brute_force_matches(root):
    """Expected fuzzy rows computed in plain Python from the landed tables."""
    _, titles = duck_rows(root, reference_sql.CHART_SNAPSHOTS.replace(
        "SELECT * FROM snap", "SELECT DISTINCT title FROM snap WHERE title IS NOT NULL"))
    _, latest = duck_rows(root, """
        SELECT query, body FROM (
          SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, body) rn
          FROM api_responses WHERE kind = 'site_search') WHERE rn = 1""")
    bodies = dict(latest)
    out = {}
    for (title,) in titles:
        q = title.lower()
        if q not in bodies:
            out[title] = (title, q, None, None, None, "no_response")
            continue
        try:
            movies = json.loads(bodies[q]).get("movies") or []
        except ValueError:
            movies = []
        if not movies:
            out[title] = (title, q, None, None, None, "no_hits")
            continue
        best = None
        for pos, m in enumerate(movies, 1):
            name = m.get("name")
            if name is None:
                continue
            score = difflib.SequenceMatcher(None, name.lower(), q, autojunk=False).ratio()
            if score >= CUTOFF:
                key = (score, name.lower(), pos)
                if best is None or key > best[0]:
                    best = (key, name, "https://reviews.example.org" + m["url"])
        if best is None:
            out[title] = (title, q, None, None, None, "below_cutoff")
        else:
            out[title] = (title, q, best[1], best[2], round(best[0][0], 9), "matched")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fuzzy_match_equals_brute_force(spark, data_dir, folder):
    root = data_dir / folder
    expected = brute_force_matches(root)
    got = {r.title: (r.title, r.query, r.name, r.movie_url,
                     None if r.score is None else round(r.score, 9), r.status)
           for r in resolution.fuzzy_title_match(spark, str(root)).collect()}
    assert got == expected


def test_fuzzy_cutoff_and_ties(spark):
    # Made-up titles and search hits.
    titles = spark.createDataFrame([("ABCDE",), ("ZZZ",), ("TIE",), ("NONE",)], "title string")
    t = dt.datetime(2025, 1, 1)
    bodies = {
        "abcde": {"movies": [{"name": "abcxx", "url": "/m/exact_cutoff"},
                             {"name": "xxxxx", "url": "/m/miss"}], "actors": []},
        "zzz": {"movies": [{"name": "yyy", "url": "/m/y"}], "actors": []},
        "tie": {"movies": [{"name": "tia", "url": "/m/a"}, {"name": "tib", "url": "/m/b"},
                           {"name": "TIB", "url": "/m/b2"}], "actors": []},
        "none": {"movies": [], "actors": [{"name": "p", "url": "/celebrity/p"}]},
    }
    responses = spark.createDataFrame(
        [("site_search", q, json.dumps(b), t) for q, b in bodies.items()],
        "kind string, query string, body string, fetched_at timestamp")
    got = {r.title: (r.movie_url, r.status)
           for r in resolve.fuzzy_title_match(titles, responses).collect()}
    assert got == {
        "ABCDE": ("https://reviews.example.org/m/exact_cutoff", "matched"),
        "ZZZ": (None, "below_cutoff"),
        "TIE": ("https://reviews.example.org/m/b2", "matched"),
        "NONE": (None, "no_hits"),
    }


def test_movie_url_falls_back_to_search_page(spark):
    # Made-up titles, match results and search-page hits.
    titles = spark.createDataFrame([("A",), ("B",), ("C",)], "title string")
    fuzzy = spark.createDataFrame(
        [("A", "a", "a", "https://r/m/a", 0.9, "matched"),
         ("B", "b", None, None, None, "below_cutoff"),
         ("C", "c", None, None, None, "no_response")],
        "title string, query string, name string, movie_url string, score double, status string")
    hits = spark.createDataFrame(
        [("u1", "b", "/m/b2"), ("u2", "B", "/m/b1"), ("u3", "a", "/m/a_other"), ("u4", "c", None)],
        "url string, query string, movie_url string")
    got = {r.title: (r.movie_url, r.match_source, r.score)
           for r in resolve.resolve_movie_url(titles, fuzzy, hits).collect()}
    assert got == {"A": ("https://r/m/a", "fuzzy", 0.9), "B": ("/m/b1", "search", None),
                   "C": (None, "none", None)}


def test_levenshtein_metric_is_native_and_bounded(spark):
    # Made-up title and hits.
    titles = spark.createDataFrame([("KITTEN",)], "title string")
    body = json.dumps({"movies": [{"name": "sitting", "url": "/m/s"},
                                  {"name": "kitten", "url": "/m/k"}], "actors": []})
    responses = spark.createDataFrame([("site_search", "kitten", body, dt.datetime(2025, 1, 1))],
                                      "kind string, query string, body string, fetched_at timestamp")
    got = resolve.fuzzy_title_match(titles, responses, metric="levenshtein")
    assert [(r.movie_url, r.score) for r in got.collect()] == [("https://reviews.example.org/m/k", 1.0)]
    assert "ArrowEvalPython" not in got._jdf.queryExecution().executedPlan().toString()


def test_resolution_statuses(spark):
    # Made-up chart titles and API responses covering every outcome.
    t = dt.datetime(2025, 1, 1)
    titles = spark.createDataFrame([("CAT",), ("FALL",), ("NONE",), ("EMPTY",), ("LOST",),
                                    ("BROKEN",)], "title string")
    def search(*ids):
        return json.dumps({"page": 1, "results": [{"id": i, "title": "x"} for i in ids]})

    rows = [
        ("id_search", " CAT ", search(1, 9), t),
        ("id_search", "FALL", search(2), t),
        ("id_search", "EMPTY", search(), t),
        ("id_search", "LOST", search(3), t),
        ("id_search", "BROKEN", "{not json", t),
        ("details", "1", json.dumps({"id": 1, "imdb_id": "tt0000001", "overview": "o"}), t),
        ("details", "2", json.dumps({"id": 2, "imdb_id": None, "overview": "p"}), t),
        ("details", "9", json.dumps({"id": 9, "imdb_id": "tt0000009", "overview": "q"}), t),
    ]
    responses = spark.createDataFrame(rows, "kind string, query string, body string, "
                                            "fetched_at timestamp")
    got = {r.title: (r.search_id, r.title_id, r.id_kind, r.status)
           for r in resolve.resolve_title_ids(titles, responses).collect()}
    assert got == {
        "CAT": (1, "tt0000001", "catalog", "resolved"),
        "FALL": (2, "2", "fallback", "resolved"),
        "NONE": (None, None, None, "no_response"),
        "EMPTY": (None, None, None, "no_hits"),
        "LOST": (3, None, None, "no_details"),
        "BROKEN": (None, None, None, "no_hits"),
    }
