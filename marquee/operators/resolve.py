"""Resolving chart titles to catalog ids and review-site pages.

Every step is a join between the distinct chart titles and landed responses,
reduced per title with grouped aggregations; no title is looked up one at a
time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.similarity import match_ratio
from marquee.functions.text import lower_query, movie_slug, search_url, slug_title, strip_ws
from marquee.operators.keys import surrogate_keys
from marquee.operators.responses import (REVIEW_SITE, details_rows, id_search_hits,
                                         movie_details, site_search_hits)
from marquee.sources.landed import epoch_micros, latest_of_kind

# Smallest similarity a review-site name needs to count as the chart title's match.
MATCH_CUTOFF = 0.6


def chart_titles(snapshots: DataFrame) -> DataFrame:
    """Distinct non-null (already trimmed) titles of the chart snapshots."""
    return snapshots.select("title").where(F.col("title").isNotNull()).distinct()


def search_keys(titles: DataFrame, site: str = REVIEW_SITE) -> DataFrame:
    """Lower-cased query and review-site search URL of each title."""
    return titles.select("title", lower_query("title").alias("query"),
                         search_url("title", site).alias("search_url"))


def resolve_title_ids(titles: DataFrame, responses: DataFrame) -> DataFrame:
    """Title -> first id-search hit -> details -> catalog id (or the API id as fallback).

    status: resolved, no_response (no id-search response), no_hits (empty
    results), no_details (no details response for the hit).
    """
    hits = id_search_hits(responses).withColumn("t", strip_ws("query"))
    per_title = hits.groupBy("t").agg(
        F.min(F.when(F.col("pos") == 1, F.struct("query", "id"))).alias("first"))
    details = movie_details(responses).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(F.struct("query", "title_id", "id_kind")).alias("d"))
    joined = (titles.join(per_title, titles["title"] == per_title["t"], "left")
              .join(details, F.col("first.id") == details["id"], "left"))
    status = (F.when(F.col("t").isNull(), F.lit("no_response"))
              .when(F.col("first").isNull(), F.lit("no_hits"))
              .when(F.col("d").isNull(), F.lit("no_details"))
              .otherwise(F.lit("resolved")))
    return joined.select("title", F.col("first.id").alias("search_id"),
                         F.col("d.title_id").alias("title_id"),
                         F.col("d.id_kind").alias("id_kind"), status.alias("status"))


def wrong_title_ids(resolved: DataFrame, title_years: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolved titles whose first search hit differs in name or year while a later one agrees.

    ``title_years`` holds the release years printed with each title (title,
    year).  The suggestion is the first agreeing hit of the same search.
    """
    hits = id_search_hits(responses).withColumn("title", strip_ws("query"))
    searches = hits.where("pos = 1").groupBy("title").agg(F.min("query").alias("query"))
    named = hits.where(F.lower(strip_ws("name")) == F.lower("title")).join(
        searches, ["title", "query"], "left_semi")
    years = title_years.where("year is not null").select("title", F.col("year").alias("release_year"))
    agreeing = named.join(years, ["title", "release_year"], "left_semi").groupBy("title").agg(
        F.min(F.struct("pos", "id", "release_year")).alias("hit"))
    details = movie_details(responses).where("id is not null").groupBy("id").agg(
        F.min(F.struct("query", "title_id")).alias("d"))
    suggested = agreeing.where("hit.pos > 1").select(
        "title", F.col("hit.id").alias("suggested_id"), F.col("hit.release_year").alias("suggested_year"))
    return (resolved.where("search_id is not null").join(suggested, "title")
            .join(details, F.col("suggested_id") == details["id"], "left")
            .select("title", "search_id", "title_id", "suggested_id", "suggested_year",
                    F.col("d.title_id").alias("suggested_title_id")))


def similarity(candidate, query, metric: str = "ratio"):
    """Score of a candidate name against a query, both lower-cased.

    ``ratio`` is the matching-blocks score (an Arrow-batched UDF);
    ``levenshtein`` is one minus the edit distance over the longer length, a
    native expression that stays in generated code but is a different score.
    """
    if metric == "ratio":
        return match_ratio(candidate, query)
    if metric == "levenshtein":
        longest = F.greatest(F.length(candidate), F.length(query))
        return F.when(longest == 0, F.lit(1.0)).otherwise(
            1.0 - F.levenshtein(candidate, query) / longest)
    raise ValueError(f"unknown similarity metric {metric!r}")


def fuzzy_title_match(titles: DataFrame, responses: DataFrame,
                      cutoff: float = MATCH_CUTOFF, site: str = REVIEW_SITE,
                      metric: str = "ratio") -> DataFrame:
    """Most similar movie name among each title's own site-search hits.

    Candidates come from an equi-join on the lower-cased query, so only a
    title's own hits are scored (never a cross product).  Best: highest
    score, then the greater lower-cased name, then the later position.
    """
    keyed = titles.select("title", lower_query("title").alias("query"))
    answered = latest_of_kind(responses, "site_search").select("query").distinct()
    movies = site_search_hits(responses, site).where(F.col("hit_kind") == "movie").select(
        "query", "pos", "name", F.col("url").alias("movie_url"))
    scored = (keyed.join(movies, "query")
              .withColumn("lname", F.lower("name"))
              .withColumn("score", similarity(F.col("lname"), F.col("query"), metric)))
    best = scored.groupBy("title").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.max(F.when(F.col("score") >= F.lit(cutoff),
                     F.struct("score", "lname", "pos", "name", "movie_url"))).alias("b"))
    out = (keyed.join(best, "title", "left")
           .join(answered.withColumn("__answered", F.lit(True)), "query", "left"))
    status = (F.when(F.col("b").isNotNull(), F.lit("matched"))
              .when(F.col("candidates") > 0, F.lit("below_cutoff"))
              .when(F.col("__answered"), F.lit("no_hits"))
              .otherwise(F.lit("no_response")))
    return out.select("title", "query", F.col("b.name").alias("name"),
                      F.col("b.movie_url").alias("movie_url"), F.col("b.score").alias("score"),
                      status.alias("status"))


def resolve_movie_url(titles: DataFrame, fuzzy: DataFrame, search_hits: DataFrame) -> DataFrame:
    """The fuzzy match, else the HTML search result for the title (ignoring case), else none."""
    # min() skips null links, so pages without a result leave the query without a URL.
    by_query = (search_hits.groupBy(F.lower("query").alias("lq"))
                .agg(F.min("movie_url").alias("search_url")))
    matched = fuzzy.where(F.col("status") == "matched").select(
        "title", F.col("movie_url").alias("fuzzy_url"), F.col("score").alias("fuzzy_score"))
    joined = (titles.join(matched, "title", "left")
              .join(by_query, F.lower(titles["title"]) == by_query["lq"], "left"))
    source = (F.when(F.col("fuzzy_url").isNotNull(), F.lit("fuzzy"))
              .when(F.col("search_url").isNotNull(), F.lit("search"))
              .otherwise(F.lit("none")))
    return joined.select("title", F.coalesce("fuzzy_url", "search_url").alias("movie_url"),
                         source.alias("match_source"), F.col("fuzzy_score").alias("score"))


def resolve_person_url(responses: DataFrame, site: str = REVIEW_SITE) -> DataFrame:
    """First person hit of each site search (namesakes are not told apart)."""
    return (site_search_hits(responses, site)
            .where((F.col("hit_kind") == "person") & (F.col("pos") == 1))
            .select("query", "name", "url"))


def slug_to_title(responses: DataFrame, site: str = REVIEW_SITE) -> DataFrame:
    """Slug and readable title of each distinct movie URL in the site-search hits."""
    urls = (site_search_hits(responses, site).where(F.col("hit_kind") == "movie")
            .select("url").where(F.col("url").isNotNull()).distinct())
    slug = movie_slug("url")
    return urls.select("url", slug.alias("slug"), slug_title(slug).alias("title"))


def lookup_catalog_rating(resolved: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog rating and votes per resolved title; fallback ids get nulls."""
    rows = resolved.where(F.col("title_id").isNotNull()).select("title", "title_id", "id_kind")
    wanted = rows.where(F.col("id_kind") == "catalog").select(
        F.col("title_id").alias("imdb_id")).distinct()
    cut = ratings.join(wanted, "imdb_id", "left_semi").select(
        F.col("imdb_id").alias("title_id"), F.lit("catalog").alias("id_kind"),
        F.col("average_rating").alias("imdb_rating"), "num_votes")
    return rows.join(cut, ["title_id", "id_kind"], "left").select(
        "title", "title_id", "imdb_rating", "num_votes")


def new_synopses(responses: DataFrame, since: dt.datetime) -> DataFrame:
    """Synopses of ids first seen in details fetched at or after ``since``."""
    # From text, so the cut-off is the same wall-clock time in any session time zone.
    t = F.lit(since.isoformat(sep=" ")).cast(responses.schema["fetched_at"].dataType)
    before = responses.where(F.col("fetched_at") < t)
    after = responses.where(F.col("fetched_at") >= t)
    stored = details_rows(before).select("title_id").where(F.col("title_id").isNotNull()).distinct()
    latest = latest_of_kind(after, "details").withColumn("kind", F.lit("details"))
    incoming = (details_rows(latest).where(F.col("title_id").isNotNull())
                .groupBy("title_id").agg(F.min(F.struct("query", "overview")).alias("d")))
    return incoming.join(stored, "title_id", "left_anti").select(
        "title_id", F.col("d.overview").alias("overview"))


def earliest_synopses(ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Per wanted title_id, the overview of its earliest details fetch and that date."""
    rows = details_rows(responses).where(F.col("title_id").isNotNull())
    first = rows.groupBy("title_id").agg(F.min(F.struct(
        epoch_micros(rows, "fetched_at").alias("t"), F.col("body"), F.col("overview"),
        F.col("fetched_at"))).alias("f"))
    return first.join(ids, "title_id", "left_semi").select(
        "title_id", F.col("f.overview").alias("synopsis"),
        F.to_date("f.fetched_at").alias("added"))


def append_synopses(stored: DataFrame | None, candidates: DataFrame, next_id: int) -> DataFrame:
    """Insert-only: ids not yet stored, keyed from ``next_id`` by (added, title_id)."""
    fresh = candidates if stored is None else candidates.join(
        stored.select("title_id"), "title_id", "left_anti")
    keyed = surrogate_keys(fresh, "synopsis_id", order_by=["added", "title_id"],
                           bucket_by=["added", F.substring("title_id", 1, 6)],
                           start=next_id)
    return keyed.select("synopsis_id", "title_id", "synopsis", "added")
