"""Streams over tables stored as folders, parsing before reducing, and long character lists."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.functions.text import json_string_array
from marquee.operators import extract, scd2
from marquee.operators.landing import landed_snapshots
from marquee.operators.snapshots import chart_snapshots
from marquee.sources.tables import read_table
from marquee.streaming import chart_stream, page_stream, snapshot_stream

STREAMS = [
    (snapshot_stream.snapshot_stream, chart_snapshots),
    (chart_stream.chart_stream_merge, lambda t: scd2.history_from_snapshots(chart_snapshots(t))),
    (page_stream.product_page_stream, extract.product_details),
]


@pytest.mark.parametrize("stream, batch", STREAMS)
def test_streams_read_folders_of_part_files(spark, data_dir, tmp_path, stream, batch):
    name = "web_pages" if "page" in stream.__name__ else "rental_charts"
    table = read_table(spark, str(data_dir / "sf0.001"), name)
    table.repartition(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = batch(table)
    got = stream(spark, str(tmp_path)).select(*want.columns)
    assert want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_character_lists_of_any_length(spark):
    texts = [json.dumps(["x" * 100_000]), json.dumps(["é\n\"a"] * 100_000), '["a", 1]', '["a"'] + ["[]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select(
        "k", json_string_array("t").alias("a")).select("k", F.size("a").alias("n"), F.length(F.col("a")[0]).alias("c"))
    assert {r["k"]: (r["n"], r["c"]) for r in rows.where("n > 0").collect()} == {0: (1, 100_000), 1: (100_000, 4)}


@pytest.mark.parametrize("job", [extract.listing_links, extract.product_details, extract.review_scores,
                                 extract.movie_info, extract.reviews, extract.search_hits, extract.highest_rated])
def test_pages_are_never_shuffled(spark, data_dir, job):
    plan = job(read_table(spark, str(data_dir / "sf0.001"), "web_pages"))._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Aggregate")
    assert below and "html" not in above + below.splitlines()[0]


def test_a_page_landed_twice_and_links_without_product(spark):
    """Made-up links: page 1 under two URLs, and one link that leads to no product."""
    day = dt.date(2025, 1, 13)
    rows = [(url, 1, day, 1, pos, product) for url in ("a", "a?page=1") for pos, product in ((1, 10), (2, None), (3, 30))]
    links = spark.createDataFrame(rows + [("a?page=2", 1, day, 2, 1, 40)],
                                  "url string, store_id long, run_date date, page int, pos int, product_id long")
    details = spark.createDataFrame([], "url string, product_id long, title string, year int")
    found = {r["product_id"]: r["ordering"] for r in landed_snapshots(links, details).collect()}
    assert found == {10: 1, 30: 5, 40: 7}


def test_search_queries_are_read_to_their_end(spark):
    """A made-up results page whose query holds characters with a meaning in URLs."""
    url = "https://reviews.example.org/search?search=TOM%20&%20JERRY#2"
    page = spark.createDataFrame([(url, "search", "", dt.datetime(2025, 1, 1))],
                                 "url string, kind string, html string, fetched_at timestamp")
    assert extract.search_hits(page).first()["query"] == "TOM & JERRY#2"
