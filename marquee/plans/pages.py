"""Queries over landed pages and API responses: extraction and parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import extract, responses, reviews
from marquee.operators.landing import landed_snapshots as build_landed_snapshots
from marquee.sources import landed
from marquee.sources.tables import read_table


def pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed web pages."""
    return read_table(spark, root, "web_pages")


def all_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed pages and those of the following weeks."""
    return pages(spark, root).unionByName(read_table(spark, root, "later_pages"))


def api(spark: SparkSession, root: str) -> DataFrame:
    """The landed API responses."""
    return read_table(spark, root, "api_responses")


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Latest response per kind and query, with the fetch count."""
    return landed.latest_responses(api(spark, root))


def parse_id_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Ranked hits of the id-search responses."""
    return responses.id_search_hits(api(spark, root))


def parse_movie_details(spark: SparkSession, root: str) -> DataFrame:
    """Id, catalog id (or fallback id) and overview of the details responses."""
    return responses.movie_details(api(spark, root)).select(
        "id", "imdb_id", "title_id", "id_kind", "overview")


def parse_site_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Ranked movie and person hits of the review-site search responses."""
    return responses.site_search_hits(api(spark, root))


def extract_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Ranked product links of the store listing pages."""
    return extract.listing_links(pages(spark, root))


def extract_product_details(spark: SparkSession, root: str) -> DataFrame:
    """Title, year and synopsis of the store product pages."""
    return extract.product_details(pages(spark, root))


def extract_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Critic and audience scores of the review-site movie pages."""
    return extract.review_scores(pages(spark, root))


def review_score_changes(spark: SparkSession, root: str) -> DataFrame:
    """How critic and audience scores moved on movie pages that were fetched again later."""
    return extract.score_changes(all_pages(spark, root))


def extract_movie_info(spark: SparkSession, root: str) -> DataFrame:
    """Content rating, genres, box office and studio of the movie pages."""
    return extract.movie_info(pages(spark, root))


def extract_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per review block of the review pages."""
    return extract.reviews(pages(spark, root))


def extract_search_hit(spark: SparkSession, root: str) -> DataFrame:
    """First movie result link of each HTML search page."""
    return extract.search_hits(pages(spark, root))


def extract_highest_rated(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles of each director page's highest-rated section."""
    return extract.highest_rated(pages(spark, root))


def extract_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Distinct linked titles of each director page's filmography."""
    return extract.filmography(pages(spark, root))


def extract_director_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credited films of each director page, one record per title."""
    return extract.director_credits(pages(spark, root))


def reviews_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's top-critic reviews, else its unfiltered reviews."""
    return reviews.reviews_with_fallback(extract.reviews(pages(spark, root)))


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per critic: reviews, movies and top-critic reviews found."""
    return reviews.reviewer_activity(extract.reviews(pages(spark, root)))


def landed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Ranked snapshots per store and date from landed listing and product pages."""
    p = pages(spark, root)
    return build_landed_snapshots(extract.listing_links(p), extract.product_details(p))
