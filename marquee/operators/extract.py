"""Extraction jobs over landed pages: one narrow map per page kind.

Each job parses every page where it lies, in an Arrow-batched UDF that returns
raw element text and attributes, and then keeps the latest fetch per URL (a
grouped aggregation over what was found).  Trimming, typing and URL handling happen afterwards in native
expressions, so the Python part stays a small reader of the element tree.
A broken page yields nulls or no rows; it never fails the job.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from marquee.functions import html as H
from marquee.functions.text import (clean_synopsis, content_rating, box_office_amount,
                                    digits_int, genre_list, last_path_id, nonempty, strip_ws,
                                    url_param)
from marquee.sources.landed import latest_parsed

# Tasks run these helpers without the package on their path: ship the code itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Heading line of a person page's poster section, not itself a title.
HIGHEST_RATED_HEADING = "Highest rated movies"

# A plain decimal number (what a score attribute must look like).
_NUMBER = "\\A[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)\\z"


# ------------------------------------------------------------------ page readers

def _listing_hrefs(page: str | None) -> list[str]:
    root = H.parse(page)
    return [e.attrs.get("href") for e in root.find_all(H.tag_is("a", "movie-pdp-link"))]


def _product_fields(page: str | None) -> dict:
    root = H.parse(page)
    main = root.find(lambda e: e.attrs.get("id") == "main-content")
    block = None
    if main is not None:
        divs = [c for c in main.child_elements() if c.tag == "div"]
        for d in divs[:2]:
            if d.find(H.tag_is("h1")) is not None:
                block = d
                break
    if block is None:
        return {"found": False, "title": None, "year": None, "synopsis": None}
    h1 = block.find(H.tag_is("h1"))
    span = next((c for c in h1.child_elements() if c.tag == "span"), None)
    year = block.find(H.tag_is("span", "year"))
    synopsis = block.find(H.tag_is("span", "synopsis"))
    return {"found": True,
            "title": span.text() if span is not None else None,
            "year": year.text() if year is not None else None,
            "synopsis": synopsis.text() if synopsis is not None else None}


def _scores(page: str | None) -> dict:
    board = H.parse(page).find(H.tag_is("score-board"))
    if board is None:
        return {"tomatometer": None, "audience": None}
    return {"tomatometer": board.attrs.get("tomatometerscore"),
            "audience": board.attrs.get("audiencescore")}


def _info_rows(page: str | None) -> list[dict]:
    body = H.parse(page).find(H.tag_is("div", "media-body"))
    if body is None:
        return []
    values: dict[str, str] = {}
    for row in body.find_all(H.tag_is("li", "meta-row")):
        label = row.find(H.tag_is("div", "meta-label"))
        value = row.find(H.tag_is("div", "meta-value"))
        if label is None:
            continue
        key = label.text().replace(":", "").strip()
        values.pop(key, None)
        values[key] = value.text().strip() if value is not None else None
    return [{"label": k, "value": v} for k, v in values.items()]


def _reviews(page: str | None) -> list[dict]:
    out = []
    for block in H.parse(page).find_all(H.tag_is("div", "review_table_row")):
        critic = block.find(H.tag_is("div", "critic_name"))
        link = critic.find(H.tag_is("a")) if critic is not None else None
        text = block.find(H.tag_is("div", "the_review"))
        out.append({"reviewer": H.strip(link.text()) if link is not None else None,
                    "review": H.strip(text.text()) if text is not None else None})
    return out


def _search_hit(page: str | None) -> str | None:
    main = H.parse(page).find(lambda e: e.attrs.get("id") == "main-page-content")
    if main is None:
        return None
    results = main.find_all(H.tag_is("search-page-result"))
    if len(results) < 2:
        return None
    row = results[1].find(H.tag_is("search-page-media-row"))
    if row is None:
        return None
    links = row.find_all(H.tag_is("a"))
    return links[1].attrs.get("href") if len(links) >= 2 else None


def _highest_rated(page: str | None) -> list[str]:
    section = H.parse(page).find(H.tag_is("section", "dynamic-poster-list"))
    if section is None:
        return []
    lines = [line.strip() for line in section.text().splitlines()]
    return [t for t in lines if t and t != HIGHEST_RATED_HEADING]


def _filmography_table(root: H.Element) -> H.Element | None:
    return root.find(H.tag_is("tbody", "celebrity-filmography__tbody"))


def _filmography(page: str | None) -> list[str]:
    body = _filmography_table(H.parse(page))
    if body is None:
        return []
    texts = [a.text().strip() for a in body.find_all(H.tag_is("a"))]
    return [t for t in texts if t]


def _director_rows(page: str | None) -> list[dict]:
    body = _filmography_table(H.parse(page))
    if body is None:
        return []
    out = []
    for tr in body.find_all(H.tag_is("tr")):
        title_cell = tr.find(H.tag_is("td", "celebrity-filmography__title"))
        credits = tr.find(H.tag_is("td", "celebrity-filmography__credits"))
        if title_cell is None or credits is None:
            continue
        if title_cell.find(H.tag_is("a")) is None or "Director" not in credits.text():
            continue
        out.append({"title": tr.attrs.get("data-title"), "year": tr.attrs.get("data-year"),
                    "tomatometer": tr.attrs.get("data-tomatometer"),
                    "boxoffice": tr.attrs.get("data-boxoffice")})
    return out


# ------------------------------------------------------------------ Arrow UDFs

# Pages read before what they hold is packed: results of a whole batch never pile up as Python objects.
PAGES_AT_ONCE = 64


def _read_pages(read: Callable, pages: pa.Array, kind: T.DataType) -> pa.Array:
    """What ``read`` finds in each page, as an Arrow array of this type."""
    arrow = to_arrow_type(kind)
    parts = [pa.array([read(page.as_py()) for page in pages.slice(k, PAGES_AT_ONCE)], arrow)
             for k in range(0, len(pages), PAGES_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], arrow)


_STRINGS = T.ArrayType(T.StringType())


@F.arrow_udf(_STRINGS)
def listing_hrefs(pages: pa.Array) -> pa.Array:
    """Links of class movie-pdp-link in document order, per page."""
    return _read_pages(_listing_hrefs, pages, _STRINGS)


_PRODUCT = T.StructType([T.StructField("found", T.BooleanType()),
                         T.StructField("title", T.StringType()),
                         T.StructField("year", T.StringType()),
                         T.StructField("synopsis", T.StringType())])


@F.arrow_udf(_PRODUCT)
def product_fields(pages: pa.Array) -> pa.Array:
    """Raw title, year and synopsis text of the product block, per page."""
    return _read_pages(_product_fields, pages, _PRODUCT)


_SCORES = T.StructType([T.StructField("tomatometer", T.StringType()),
                        T.StructField("audience", T.StringType())])


@F.arrow_udf(_SCORES)
def score_attributes(pages: pa.Array) -> pa.Array:
    """Raw score attributes of the first score board, per page."""
    return _read_pages(_scores, pages, _SCORES)


_LABELLED = T.ArrayType(T.StructType([T.StructField("label", T.StringType()),
                                      T.StructField("value", T.StringType())]))


@F.arrow_udf(_LABELLED)
def info_rows(pages: pa.Array) -> pa.Array:
    """Label/value rows of the first info block (last value per label), per page."""
    return _read_pages(_info_rows, pages, _LABELLED)


_REVIEWS = T.ArrayType(T.StructType([T.StructField("reviewer", T.StringType()),
                                     T.StructField("review", T.StringType())]))


@F.arrow_udf(_REVIEWS)
def review_blocks(pages: pa.Array) -> pa.Array:
    """Reviewer and text of each review block, per page."""
    return _read_pages(_reviews, pages, _REVIEWS)


@F.arrow_udf(T.StringType())
def search_hit_href(pages: pa.Array) -> pa.Array:
    """Link of the first movie search result, per page."""
    return _read_pages(_search_hit, pages, T.StringType())


@F.arrow_udf(_STRINGS)
def highest_rated_lines(pages: pa.Array) -> pa.Array:
    """Title lines of the highest-rated section, per page."""
    return _read_pages(_highest_rated, pages, _STRINGS)


@F.arrow_udf(_STRINGS)
def filmography_links(pages: pa.Array) -> pa.Array:
    """Link texts of the filmography table, per page."""
    return _read_pages(_filmography, pages, _STRINGS)


_CREDITS = T.ArrayType(T.StructType([T.StructField("title", T.StringType()),
                                     T.StructField("year", T.StringType()),
                                     T.StructField("tomatometer", T.StringType()),
                                     T.StructField("boxoffice", T.StringType())]))


@F.arrow_udf(_CREDITS)
def director_rows(pages: pa.Array) -> pa.Array:
    """Attributes of linked filmography rows credited as director, per page."""
    return _read_pages(_director_rows, pages, _CREDITS)


# ------------------------------------------------------------------ jobs

def listing_links(pages: DataFrame) -> DataFrame:
    """Ranked product links of each listing page, with store, chart date and page."""
    latest = latest_parsed(pages, "listing", listing_hrefs)
    links = latest.select("url", F.posexplode("found").alias("p", "href"))
    page_no = F.coalesce(digits_int(url_param("url", "page")), F.lit(1))
    return links.select(
        "url",
        digits_int(F.regexp_extract("url", "/store/([0-9]+)", 1), "bigint").alias("store_id"),
        F.to_date(url_param("url", "date")).alias("run_date"),
        page_no.cast("int").alias("page"),
        (F.col("p") + 1).cast("int").alias("pos"),
        "href", last_path_id("href").alias("product_id"))


def product_details(pages: DataFrame) -> DataFrame:
    """Title, year and synopsis of each product page (second layout as fallback)."""
    return product_columns(latest_parsed(pages, "product", product_fields))


def product_columns(latest: DataFrame) -> DataFrame:
    """Typed columns of what the latest fetch of each product page holds."""
    f = latest.select("url", F.col("found").alias("f"))
    return f.select("url", last_path_id("url").alias("product_id"),
                    strip_ws("f.title").alias("title"),
                    digits_int(strip_ws("f.year")).alias("year"),
                    clean_synopsis(strip_ws("f.synopsis")).alias("synopsis"))


def _score(c: str):
    t = strip_ws(c)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def review_scores(pages: DataFrame) -> DataFrame:
    """Critic and audience score of each movie page's first score board."""
    latest = latest_parsed(pages, "movie", score_attributes)
    s = latest.select("url", F.col("found").alias("s"))
    return s.select("url", _score("s.tomatometer").alias("tomato_meter"),
                    _score("s.audience").alias("audience_score"))


def fetched_scores(pages: DataFrame) -> DataFrame:
    """Both scores of every fetch of a movie page: url, fetched_at, scores.

    Where pages of one fetch differ in their scores, the smallest page counts;
    only those pages are shuffled.
    """
    found = F.col("found")
    movies = pages.where("kind = 'movie'").select("url", "fetched_at", "html")

    def scored(rows: DataFrame, *more: str) -> DataFrame:
        read = rows.select("url", "fetched_at", *more, score_attributes("html").alias("found"))
        return read.select("url", "fetched_at", *more, F.struct(
            _score("found.tomatometer").alias("tomato_meter"),
            _score("found.audience").alias("audience_score")).alias("found"))

    fetches = scored(movies).groupBy("url", "fetched_at").agg(
        F.min(found).alias("scores"), (F.min(found) == F.max(found)).alias("agree"))
    disputed = movies.join(fetches.where("not agree"), ["url", "fetched_at"], "left_semi")
    smallest = scored(disputed, "html").groupBy("url", "fetched_at").agg(
        F.min(F.struct("html", "found")).alias("r"))
    return fetches.where("agree").drop("agree").unionByName(
        smallest.select("url", "fetched_at", F.col("r.found").alias("scores")))


def score_changes(pages: DataFrame) -> DataFrame:
    """How the scores of each movie page moved between its fetches (two at least)."""
    order = Window.partitionBy("url").orderBy("fetched_at")
    scores = fetched_scores(pages).select("url", "fetched_at", "scores.*")
    names = ["tomato_meter", "audience_score"]
    first = F.row_number().over(order) == 1
    moved = scores.select("*", *[
        (~first & ~F.lag(n).over(order).eqNullSafe(F.col(n))).alias(f"{n}_moved") for n in names])
    either = F.col("tomato_meter_moved") | F.col("audience_score_moved")
    columns = [F.count("*").alias("fetches"), F.min("fetched_at").alias("first_fetched_at"),
               F.max("fetched_at").alias("last_fetched_at")]
    for n in names:
        columns += [F.min_by(n, "fetched_at").alias(f"first_{n}"), F.max_by(n, "fetched_at").alias(f"last_{n}"),
                    F.count_if(f"{n}_moved").alias(f"{n}_moves")]
    return (moved.groupBy("url").agg(*columns, F.max(F.when(either, F.col("fetched_at"))).alias("last_moved_at"))
            .where("fetches > 1"))


def movie_info(pages: DataFrame) -> DataFrame:
    """Content rating, genres, box office and studio from each movie page's info rows."""
    latest = latest_parsed(pages, "movie", info_rows)
    m = latest.select("url", F.map_from_entries("found").alias("m"))
    return m.select("url",
                    content_rating(F.col("m")["Rating"]).alias("content_rating"),
                    genre_list(F.col("m")["Genre"]).alias("genres"),
                    box_office_amount(F.col("m")["Box Office"]).alias("box_office"),
                    F.col("m")["Studio"].alias("studio"))


def reviews(pages: DataFrame) -> DataFrame:
    """One row per review block of each review page, marking top-critic pages."""
    latest = latest_parsed(pages, "reviews", review_blocks)
    rows = latest.select("url", F.posexplode("found").alias("p", "r"))
    return rows.select(
        "url", F.regexp_extract("url", "^(.*)/reviews", 1).alias("movie_url"),
        F.col("url").endswith("?type=top_critics").alias("top_critics"),
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("r.reviewer").alias("reviewer"),
        F.col("r.review").alias("review"))


def search_hits(pages: DataFrame) -> DataFrame:
    """First movie result link of each HTML search page, with its query."""
    latest = latest_parsed(pages, "search", search_hit_href)
    # The site escapes spaces only, and the query is all there is after "search=".
    text = F.when(F.col("url").contains("search="), F.regexp_extract("url", "(?s)[?&]search=(.*)", 1))
    q = F.replace(text, F.lit("%20"), F.lit(" "))
    return latest.select("url", q.alias("query"), F.col("found").alias("movie_url"))


def highest_rated(pages: DataFrame) -> DataFrame:
    """Distinct titles of each person page's highest-rated section."""
    latest = latest_parsed(pages, "person", highest_rated_lines)
    return (latest.select("url", F.explode("found").alias("title"))
            .distinct())


def filmography(pages: DataFrame) -> DataFrame:
    """Distinct linked titles of each person page's filmography table."""
    latest = latest_parsed(pages, "person", filmography_links)
    return latest.select("url", F.explode("found").alias("title")).distinct()


def director_credits(pages: DataFrame) -> DataFrame:
    """Credited films of each director page; a repeated title keeps its last row."""
    latest = latest_parsed(pages, "person", director_rows)
    rows = latest.select("url", F.posexplode("found").alias("p", "r"))
    last = rows.groupBy("url", F.col("r.title").alias("title")).agg(
        F.max_by("r", "p").alias("r"))
    return last.select("url", "title",
                       digits_int(strip_ws("r.year")).alias("year"),
                       digits_int(strip_ws("r.tomatometer")).alias("tomato_meter"),
                       nonempty("r.boxoffice").alias("box_office"))
