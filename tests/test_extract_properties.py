"""Page extraction recovers generated values from randomly damaged pages.

Every page here is made up for the test: tiles and product blocks built from
drawn values, with decoy links inside scripts and comments, unclosed tags and
entities mixed in.
"""

from __future__ import annotations

import datetime as dt
import html

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators import extract

T0 = dt.datetime(2025, 1, 6, 8, 0)
STORE = "https://store.example.com/en/store/{store}/chart?date=2025-01-06"

words = st.text(alphabet="abcXYZ &<>\"'éÅ", min_size=1, max_size=12)
noise = st.sampled_from([
    "<script>var t = \"<a class='movie-pdp-link' href='/en/movie/fake/9'>\";</script>",
    "<!-- <a class='movie-pdp-link' href='/en/movie/old/8'>old</a> -->",
    "<div class='promo'><a class='promo-link' href='/en/offers'>Deals<p>unclosed</div>",
    "<p>note<br>",
    "",
])


@st.composite
def listing(draw):
    store = draw(st.integers(1, 9999))
    ids = draw(st.lists(st.integers(1, 10**12), min_size=0, max_size=8))
    parts, hrefs = ["<html><body><div class='grid'>"], []
    for i in ids:
        slug = draw(words)
        href = f"/en/movie/{slug}/{i}"
        hrefs.append((href, i))
        parts.append(draw(noise))
        parts.append(f"<div class='tile'><a class=\"x movie-pdp-link\" "
                     f"href=\"{html.escape(href)}\"><img alt='{html.escape(slug)}'></a></div>")
    parts.append(draw(noise) + "</div></body></html>")
    return STORE.format(store=store), "".join(parts), hrefs


@st.composite
def product(draw):
    pid = draw(st.integers(1, 10**12))
    title = draw(words).strip() or "x"
    year = draw(st.one_of(st.none(), st.integers(1900, 2030)))
    synopsis = draw(st.one_of(st.none(), words.map(lambda w: w.strip() or "y")))
    more = draw(st.booleans())
    second_layout = draw(st.booleans())
    block = f"<h1><span> {html.escape(title)} </span></h1>"
    if year is not None:
        block += f"<span class='year'>{year}</span>"
    if synopsis is not None:
        tail = " ... READ MORE" if more else ""
        block += f"<span class='synopsis'>{html.escape(synopsis)}{tail}</span>"
    banner = "<div class='block banner'><p>Sale<br></div>" if second_layout else ""
    page = (f"<html><body>{draw(noise)}<div id='main-content'>{banner}"
            f"<div class='block'>{block}</div></div><!-- <h1><span>OLD</span></h1> --></body></html>")
    url = f"https://store.example.com/en/movie/p/{pid}"
    return url, page, (pid, title, year, synopsis)


@settings(max_examples=20, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(listing(), min_size=1, max_size=4, unique_by=lambda x: x[0]))
def test_listing_links_survive_damage(spark, pages):
    df = spark.createDataFrame([(u, "listing", h, T0) for u, h, _ in pages],
                               "url string, kind string, html string, fetched_at timestamp")
    got = sorted((r.url, r.pos, r.href, r.product_id)
                 for r in extract.listing_links(df).collect())
    want = sorted((u, pos, href, pid) for u, _, hrefs in pages
                  for pos, (href, pid) in enumerate(hrefs, 1))
    assert got == want


@settings(max_examples=20, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(product(), min_size=1, max_size=5, unique_by=lambda x: x[0]))
def test_product_details_survive_damage(spark, pages):
    df = spark.createDataFrame([(u, "product", h, T0) for u, h, _ in pages],
                               "url string, kind string, html string, fetched_at timestamp")
    got = sorted((r.product_id, r.title, r.year, r.synopsis)
                 for r in extract.product_details(df).collect())
    want = sorted(v for _, _, v in pages)
    assert got == want
