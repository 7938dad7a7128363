"""Archives: merge order, exact payloads and revisits. All pages are made up."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import random

import pytest

from marquee.llm import warc


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 5, 64])
def test_merge_equals_sorting(runs):
    rng = random.Random(runs)
    lists = [sorted((rng.randrange(50), k) for _ in range(rng.choice([0, 1, 30]))) for k in range(runs)]
    assert list(warc.merged(lists, lambda item: item[0])) == sorted(
        (i for run in lists for i in run), key=lambda item: item[0])


def test_url_keys_keep_sites_together():
    assert warc.url_key("https://www.Example.com/a?b=1#c") == warc.url_key("http://example.com/a?b=1") == "com,example)/a?b=1"
    assert warc.url_key(None) == ")/" and warc.url_key("http://[odd") == "http://[odd"


@pytest.mark.parametrize("fan_in", [64, 2])
def test_archives_read_back(spark, folder, monkeypatch, fan_in):
    monkeypatch.setattr(warc, "FAN_IN", fan_in)
    monkeypatch.setattr(warc, "GROUP_ROWS", 3)
    monkeypatch.setattr(warc, "RANGE_ROWS", 10)
    payloads = ["<p>é</p>", "", None, "WARC/1.1\r\n\r\nWARC-Type: response\r\n", "\r\n\r\n", "long" * 50_000, "<p>é</p>"]
    rows = [(k, random.Random(k).choice(["http://a.example.com/x", "https://www.b.example.org/ y", None]),
             dt.datetime(2024, 1, 1 + k % 3), payloads[k % len(payloads)], "t", "d") for k in range(60)]
    table = spark.createDataFrame(rows, "page_id long, url string, captured_at timestamp, html string, time string, digest string")
    found = {r["page_id"]: r for r in warc.archive_pages(table.repartition(7), folder).collect()}
    assert found.keys() == {r[0] for r in rows}
    for page, *_, html, _, _ in rows:
        content = (html or "").encode()
        first = min(r[0] for r in rows if (r[3] or "") == (html or ""))
        assert tuple(found[page])[1:5] == (
            len(content), base64.b32encode(hashlib.sha1(content).digest()).decode(),
            "response" if first == page else "revisit", None if first == page else first)
    places = sorted((warc.url_key(url), time, str(page)) for page, url, time, *_ in rows)
    ordered = sorted(found, key=lambda page: found[page]["position"])
    assert [p[2] for p in places] == [str(page) for page in ordered]


def test_empty_table(spark, folder):
    table = spark.createDataFrame([], "page_id long, url string, captured_at timestamp, html string")
    assert warc.archive_pages(table, folder).collect() == []


def test_no_payload_is_dealt_by_digest(spark, folder):
    """One payload on most pages is written once; a page id that repeats with other payloads keeps each."""
    rows = [(k, "http://a.example", dt.datetime(2024, 1, 1), "Not found" if k % 10 else f"page {k}") for k in range(200)]
    rows += [(7, "http://b.example", dt.datetime(2024, 1, 1), "other"), (None, None, None, "Not found"), (None, None, None, "new")]
    table = spark.createDataFrame(rows, "page_id long, url string, captured_at timestamp, html string")
    found = warc.archive_pages(table.repartition(4), folder).collect()
    assert len(found) == len(rows)
    copies = [r for r in found if r["payload_bytes"] == len("Not found")]
    assert len(copies) == 181 and {r["refers_to"] for r in copies if r["record_type"] == "revisit"} == {1}
    assert sorted((r["payload_bytes"], r["record_type"]) for r in found if r["page_id"] == 7) == [(5, "response"), (9, "revisit")]
