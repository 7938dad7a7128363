"""Parsers for landed API responses: id search, title details and site search.

Bodies are JSON text parsed with ``from_json`` against fixed schemas and
flattened with ``posexplode``; a malformed body yields nulls, never a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import digits_int, nonempty
from marquee.sources.landed import latest_of_kind

# Base URL of the review site; its search results carry site-relative links.
REVIEW_SITE = "https://reviews.example.org"

ID_SEARCH_SCHEMA = ("struct<results: array<struct<id: bigint, title: string, "
                    "release_date: string>>>")
DETAILS_SCHEMA = "struct<id: bigint, imdb_id: string, title: string, overview: string>"
SITE_SEARCH_SCHEMA = ("struct<movies: array<struct<name: string, url: string, year: bigint>>, "
                      "actors: array<struct<name: string, url: string>>>")


def id_search_hits(responses: DataFrame) -> DataFrame:
    """Ranked hits per id-search query; an empty or broken body gives one all-null row."""
    latest = latest_of_kind(responses, "id_search")
    parsed = latest.select("query", F.from_json("body", ID_SEARCH_SCHEMA).alias("b"))
    flat = parsed.select("query", F.posexplode_outer("b.results").alias("p", "h"))
    return flat.select(
        "query", F.when(F.col("h").isNotNull(), F.col("p") + 1).cast("int").alias("pos"),
        F.col("h.id").alias("id"), F.col("h.title").alias("name"),
        digits_int(F.substring("h.release_date", 1, 4)).alias("release_year"))


def title_id_of(imdb_id, api_id):
    """Catalog id when present, else the API id as decimal text (a fallback id)."""
    return F.coalesce(nonempty(imdb_id), api_id.cast("string"))


def details_rows(responses: DataFrame) -> DataFrame:
    """Parse every details response (all fetches): query, fetched_at and the fields."""
    parsed = responses.where(F.col("kind") == "details").select(
        "query", "fetched_at", "body", F.from_json("body", DETAILS_SCHEMA).alias("b"))
    imdb = F.col("b.imdb_id")
    return parsed.select(
        "query", "fetched_at", "body", F.col("b.id").alias("id"), imdb.alias("imdb_id"),
        title_id_of(imdb, F.col("b.id")).alias("title_id"),
        F.when(nonempty(imdb).isNotNull(), F.lit("catalog")).otherwise(F.lit("fallback"))
        .alias("id_kind"),
        F.col("b.overview").alias("overview"))


def movie_details(responses: DataFrame) -> DataFrame:
    """One row per details query (latest fetch): id, imdb_id, title_id, id_kind, overview."""
    latest = latest_of_kind(responses, "details")
    parsed = details_rows(latest.withColumn("kind", F.lit("details")))
    return parsed.select("query", "id", "imdb_id", "title_id", "id_kind", "overview")


def site_search_hits(responses: DataFrame, site: str = REVIEW_SITE) -> DataFrame:
    """Ranked movie and person hits per site-search query, with absolute URLs."""
    latest = latest_of_kind(responses, "site_search")
    parsed = latest.select("query", F.from_json("body", SITE_SEARCH_SCHEMA).alias("b"))
    base = F.lit(site.rstrip("/"))
    movies = parsed.select("query", F.posexplode("b.movies").alias("p", "h")).select(
        "query", F.lit("movie").alias("hit_kind"), (F.col("p") + 1).cast("int").alias("pos"),
        F.col("h.name").alias("name"), F.concat(base, F.col("h.url")).alias("url"),
        F.col("h.year").try_cast("int").alias("year"))
    people = parsed.select("query", F.posexplode("b.actors").alias("p", "h")).select(
        "query", F.lit("person").alias("hit_kind"), (F.col("p") + 1).cast("int").alias("pos"),
        F.col("h.name").alias("name"), F.concat(base, F.col("h.url")).alias("url"),
        F.lit(None).cast("int").alias("year"))
    return movies.unionByName(people)
