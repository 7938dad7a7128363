"""Queries that resolve chart titles to ids and pages, and reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog_ops, extract, name_search, resolve, reviews
from marquee.operators.landing import landed_snapshots
from marquee.plans import catalog as catalog_plans
from marquee.plans.charts import snapshots_of
from marquee.plans.pages import all_pages, api, pages
from marquee.session import run_dir

NEW_SYNOPSES_SINCE = dt.datetime(2025, 1, 3, 0, 0)


def titles_of(spark: SparkSession, root: str) -> DataFrame:
    """Distinct chart titles of the snapshots."""
    return resolve.chart_titles(snapshots_of(spark, root))


def resolved_ids(spark: SparkSession, root: str) -> DataFrame:
    """Catalog id (or fallback id) of each chart title, with the resolution status."""
    return resolve.resolve_title_ids(titles_of(spark, root), api(spark, root))


def fuzzy(spark: SparkSession, root: str) -> DataFrame:
    """Best-matching review-site movie of each chart title."""
    return resolve.fuzzy_title_match(titles_of(spark, root), api(spark, root))


def movie_urls(spark: SparkSession, root: str) -> DataFrame:
    """Review-site movie page of each chart title and how it was found."""
    return resolve.resolve_movie_url(titles_of(spark, root), fuzzy(spark, root),
                                     extract.search_hits(pages(spark, root)))


def resolve_title_ids(spark: SparkSession, root: str) -> DataFrame:
    """Chart title -> first id-search hit -> details -> catalog or fallback id.

    Writes the resolution and its rejects (every status but 'resolved') below
    the run folder and returns the stored resolution.
    """
    out = run_dir(spark, "resolved_ids")
    resolved_ids(spark, root).write.mode("overwrite").parquet(out + "/resolved")
    stored = spark.read.parquet(out + "/resolved")
    stored.where(F.col("status") != "resolved").write.mode("overwrite").parquet(out + "/rejects")
    return stored


def wrong_title_ids(spark: SparkSession, root: str) -> DataFrame:
    """Chart titles probably resolved to a namesake, with the search hit that fits better."""
    years = snapshots_of(spark, root).select("title", "year").distinct()
    return resolve.wrong_title_ids(resolved_ids(spark, root), years, api(spark, root))


def fuzzy_title_match(spark: SparkSession, root: str) -> DataFrame:
    """Most similar movie name among each chart title's own site-search hits."""
    return fuzzy(spark, root)


def resolve_movie_url(spark: SparkSession, root: str) -> DataFrame:
    """Movie page of each chart title: the fuzzy match, else the HTML search result."""
    return movie_urls(spark, root)


def resolve_person_url(spark: SparkSession, root: str) -> DataFrame:
    """First person hit of each site search."""
    return resolve.resolve_person_url(api(spark, root))


def search_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased query and search URL of each chart title."""
    return resolve.search_keys(titles_of(spark, root))


def slug_to_title(spark: SparkSession, root: str) -> DataFrame:
    """Readable titles from the slugs of review-site movie URLs."""
    return resolve.slug_to_title(api(spark, root))


def review_urls(spark: SparkSession, root: str) -> DataFrame:
    """Top-critics and all-reviews URLs of each resolved movie page."""
    urls = movie_urls(spark, root).select("movie_url").where(
        F.col("movie_url").isNotNull()).distinct()
    return reviews.review_urls(urls)


def lookup_catalog_rating(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rating and votes of each resolved title; fallback ids get nulls."""
    return resolve.lookup_catalog_rating(resolved_ids(spark, root),
                                         catalog_plans.conform_title_ratings(spark, root))


def new_synopses(spark: SparkSession, root: str,
                 since: dt.datetime = NEW_SYNOPSES_SINCE) -> DataFrame:
    """Synopses of ids first seen in details fetched at or after ``since``."""
    return resolve.new_synopses(api(spark, root), since)


def match_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Chart titles per resolution outcome, for the id and the movie page."""
    ids = resolved_ids(spark, root)
    outcome = F.when((F.col("status") == "resolved") & (F.col("id_kind") == "fallback"),
                     F.lit("fallback")).otherwise(F.col("status"))
    by_id = ids.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("titles")).select(
        F.lit("catalog_id").alias("stage"), "outcome", "titles")
    by_url = (movie_urls(spark, root).groupBy(F.col("match_source").alias("outcome"))
              .agg(F.count(F.lit(1)).alias("titles"))
              .select(F.lit("movie_url").alias("stage"), "outcome", "titles"))
    return by_id.unionByName(by_url)


def _catalog_titles(spark: SparkSession, root: str) -> DataFrame:
    return resolved_ids(spark, root).where(F.col("id_kind") == "catalog").select(
        "title_id").distinct()


def crew_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Directors and writers of every catalog-resolved chart title, by name."""
    rows = catalog_ops.credits_of(_catalog_titles(spark, root),
                                  catalog_plans.conform_crew(spark, root),
                                  catalog_plans.conform_people(spark, root))
    return rows.select(F.col("imdb_id").alias("title_id"), "role", "name_id", "primary_name")


# Principal categories that make up a title's cast.
CAST_CATEGORIES = ("actor", "actress", "self")


def cast_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Principal cast of every catalog-resolved chart title, with names and characters."""
    cast = catalog_plans.conform_principals(spark, root).where(
        F.col("category").isin(*CAST_CATEGORIES))
    rows = catalog_ops.credits_of(_catalog_titles(spark, root), cast,
                                  catalog_plans.conform_people(spark, root))
    return rows.select(F.col("imdb_id").alias("title_id"), "ordering", "name_id",
                       "primary_name", "category", "characters")


def _catalog_chart_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows whose title resolves to a catalog id, with that id."""
    ids = resolved_ids(spark, root).where(F.col("id_kind") == "catalog").select(
        "title", "title_id")
    return snapshots_of(spark, root).join(ids, "title")


def genre_share_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and catalog genre: chart lines, products and stores."""
    genres = catalog_plans.conform_titles(spark, root).select(
        F.col("imdb_id").alias("title_id"), "genres")
    rows = _catalog_chart_rows(spark, root).join(genres, "title_id").select(
        "run_date", "store_id", "product_id", F.explode("genres").alias("genre"))
    return rows.groupBy("run_date", "genre").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("titles"),
        F.count_distinct("store_id").alias("stores"))


def director_chart_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per director: charted titles, chart lines, stores and best rank."""
    directors = catalog_plans.conform_crew(spark, root).where(F.col("role") == "director").select(
        F.col("imdb_id").alias("title_id"), "name_id")
    rows = _catalog_chart_rows(spark, root).join(directors, "title_id")
    counts = rows.groupBy("name_id").agg(
        F.count_distinct("title_id").alias("titles"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("store_id").alias("stores"), F.min("ordering").alias("best_ordering"))
    people = catalog_plans.conform_people(spark, root).select("name_id", "primary_name")
    names = people.join(counts.select("name_id"), "name_id", "left_semi")
    return counts.join(names, "name_id", "left").select(
        "name_id", "primary_name", "titles", "lines", "stores", "best_ordering")


def director_guide(spark: SparkSession, root: str) -> DataFrame:
    """The films of each charted director on the review site, the best rated marked.

    Directors who share a name share a page, and each gets its films.
    """
    directors = director_chart_counts(spark, root).where("primary_name is not null").select(
        "name_id", "primary_name", F.lower("primary_name").alias("query"))
    found = resolve.resolve_person_url(api(spark, root)).select("query", "url")
    best = extract.highest_rated(pages(spark, root)).withColumn("listed", F.lit(True))
    films = extract.director_credits(pages(spark, root)).join(best, ["url", "title"], "left")
    return directors.join(found, "query").join(films, "url").select(
        "name_id", "primary_name", "url", "title", "year", "tomato_meter", "box_office",
        F.coalesce("listed", F.lit(False)).alias("highest_rated"))


def catalog_title_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movies whose name, original name or alternative name is similar to a chart title."""
    names = name_search.movie_names(catalog_plans.read_dump(spark, root, "title_basics"),
                                    catalog_plans.read_dump(spark, root, "title_akas"))
    path = f"{run_dir(spark, 'movie_names')}/names"  # read several times by the search
    names.write.parquet(path)
    return name_search.title_candidates(titles_of(spark, root), spark.read.parquet(path))


def scores_when_charted(spark: SparkSession, root: str) -> DataFrame:
    """Each landed chart line with the review scores last fetched before its chart date."""
    landed = all_pages(spark, root)
    path = f"{run_dir(spark, 'scores_when_charted')}/lines"
    landed_snapshots(extract.listing_links(landed), extract.product_details(landed)).drop("year").write.parquet(path)
    lines = spark.read.parquet(path)
    titles = resolve.chart_titles(lines)
    urls = resolve.resolve_movie_url(titles, resolve.fuzzy_title_match(titles, api(spark, root)), extract.search_hits(landed))
    return reviews.scores_as_of(lines.join(urls.select("title", "movie_url"), "title", "left"),
                                extract.fetched_scores(landed))
