"""Guides, score changes and doubtful matches on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from marquee.operators import audit, extract, resolve

FETCHED = dt.datetime(2025, 1, 1)


def test_score_changes(spark):
    def page(url, day, critics, audience, more=""):
        board = f'<score-board tomatometerscore="{critics}" audiencescore="{audience}"></score-board>'
        return url, "movie", board + more, FETCHED + dt.timedelta(days=day)

    rows = [page("a", 0, 50, ""), page("a", 2, 50, 70), page("a", 1, 50, ""), page("a", 5, 48, 70),
            page("a", 6, 48, 70), page("b", 0, 10, 10), page("b", 1, 10, 10), page("once", 0, 1, 1),
            # Two pages of one fetch: the smaller counts, whichever score it has.
            page("c", 0, 20, 20), page("c", 1, 20, 20, "<p>"), page("c", 1, 90, 20)]
    pages = spark.createDataFrame(rows, "url string, kind string, html string, fetched_at timestamp")
    got = {r.url: r for r in extract.score_changes(pages).collect()}
    assert set(got) == {"a", "b", "c"}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a.fetches, a.first_tomato_meter, a.last_tomato_meter, a.tomato_meter_moves) == (5, 50, 48, 1)
    assert (a.first_audience_score, a.last_audience_score, a.audience_score_moves) == (None, 70, 1)
    assert a.last_moved_at == FETCHED + dt.timedelta(days=5)
    assert (b.tomato_meter_moves, b.last_moved_at) == (0, None)
    assert (c.fetches, c.tomato_meter_moves) == (2, 0)


def test_wrong_title_ids(spark):
    def search(title, *hits):
        body = {"results": [{"id": i, "title": name, "release_date": f"{year}-01-01"} for i, name, year in hits]}
        return "id_search", title, json.dumps(body), FETCHED

    def details(number, imdb):
        return "details", str(number), json.dumps({"id": number, "imdb_id": imdb}), FETCHED

    responses = spark.createDataFrame([
        search("OLD HARBOR", (1, "Old Harbor", 1999), (2, "Old Harbor II", 2020), (3, " old harbor", 2020)),
        search("RIGHT FIRST", (4, "Right First", 2020), (5, "Right First", 2020)),
        search("NO YEAR", (6, "No Year", 1999), (7, "No Year", 2020)),
        search("NO DETAILS", (8, "Other", 2020), (9, "No Details", 2020)),
        details(1, "tt0000001"), details(3, "tt0000003"), details(4, "tt0000004")],
        "kind string, query string, body string, fetched_at timestamp")
    years = spark.createDataFrame([("OLD HARBOR", 2020), ("OLD HARBOR", 2021), ("RIGHT FIRST", 2020),
                                   ("NO YEAR", None), ("NO DETAILS", 2020)], "title string, year int")
    resolved = resolve.resolve_title_ids(years.select("title").distinct(), responses)
    got = {tuple(r) for r in resolve.wrong_title_ids(resolved, years, responses).collect()}
    assert got == {("OLD HARBOR", 1, "tt0000001", 3, 2020, "tt0000003"),
                   ("NO DETAILS", 8, None, 9, 2020, None)}


def test_column_audit_counts_planted_violations(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (1, "b"), (None, None), (None, "c"), (2, "d")],
                                 "id int, name string")
    got = {tuple(r) for r in audit.audit_columns({"t": rows}, {"t": ["id"]}, {"t": ["id", "name"]}).collect()}
    assert got == {("t", "id", "unique", 1), ("t", "id", "not_null", 2), ("t", "name", "not_null", 2)}
