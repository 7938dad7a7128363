"""Page extraction checked against a second method on the landed pages.

The second method reads the flat parts of the pages with regular expressions
after removing scripts and comments; it is independent of the element tree.
"""

from __future__ import annotations

import html
import re

import duckdb
import pytest

from marquee.operators import extract
from marquee.sources.tables import read_table

SCRIPTS = re.compile(r"<script\b.*?</script>|<!--.*?-->", re.S | re.I)
TAG = re.compile(r"<([a-zA-Z][\w-]*)((?:\s+[^\s=>]+(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+))?)*)\s*/?>")
ATTR = re.compile(r"([^\s=>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")


def attrs(text):
    out = {}
    for name, value in ATTR.findall(text):
        if value[:1] in "\"'":
            value = value[1:-1]
        out.setdefault(name.lower(), html.unescape(value))
    return out


def latest_pages(root, kind):
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT url, html FROM (
          SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC) rn
          FROM read_parquet('{root}/web_pages.parquet') WHERE kind = '{kind}') WHERE rn = 1
    """).fetchall()
    con.close()
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_dir, request):
    return data_dir / request.param


def test_listing_links_match_flat_reading(spark, root):
    expected = set()
    for url, page in latest_pages(root, "listing"):
        pos = 0
        for tag, rest in TAG.findall(SCRIPTS.sub("", page)):
            a = attrs(rest)
            if tag.lower() == "a" and "movie-pdp-link" in a.get("class", "").split():
                pos += 1
                expected.add((url, pos, a.get("href")))
    got = {(r.url, r.pos, r.href) for r in extract.listing_links(
        read_table(spark, str(root), "web_pages")).collect()}
    assert got == expected and expected


def test_scores_match_flat_reading(spark, root):
    def score(v):
        v = (v or "").strip()
        return float(v) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v) else None
    expected = {}
    for url, page in latest_pages(root, "movie"):
        boards = [attrs(rest) for tag, rest in TAG.findall(SCRIPTS.sub("", page))
                  if tag.lower() == "score-board"]
        b = boards[0] if boards else {}
        expected[url] = (score(b.get("tomatometerscore")), score(b.get("audiencescore")))
    got = {r.url: (r.tomato_meter, r.audience_score) for r in extract.review_scores(
        read_table(spark, str(root), "web_pages")).collect()}
    assert got == expected and expected


def test_review_blocks_match_flat_reading(spark, root):
    block = re.compile(r"<div class='row review_table_row'>(.*?)(?=<div class='row review_table_row'>|</body>|$)", re.S)
    expected = set()
    for url, page in latest_pages(root, "reviews"):
        for pos, body in enumerate(block.findall(SCRIPTS.sub("", page)), 1):
            critic = re.search(r"<div class='critic_name'>(.*?)</div>", body, re.S)
            link = re.search(r"<a\b[^>]*>(.*?)</a>", critic.group(1), re.S) if critic else None
            text = re.search(r"<div class='the_review'>(.*?)</div>", body, re.S)
            expected.add((url, pos,
                          html.unescape(re.sub(r"<[^>]+>", "", link.group(1))).strip() if link else None,
                          html.unescape(re.sub(r"<[^>]+>", "", text.group(1))).strip() if text else None))
    got = {(r.url, r.pos, r.reviewer, r.review) for r in extract.reviews(
        read_table(spark, str(root), "web_pages")).collect()}
    assert got == expected and expected
