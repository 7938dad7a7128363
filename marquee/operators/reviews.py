"""Critic reviews: choosing a movie's reviews and summarising critics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import all_reviews_url, top_critics_url


def review_urls(movie_urls: DataFrame) -> DataFrame:
    """Top-critics and all-reviews page URLs of each movie URL."""
    top = top_critics_url("movie_url")
    return movie_urls.select("movie_url", top.alias("top_url"),
                             all_reviews_url(top).alias("all_url"))


def reviews_with_fallback(reviews: DataFrame) -> DataFrame:
    """Top-critic reviews where a movie has any, else its unfiltered page's reviews."""
    top = F.col("top_critics")
    in_movie = Window.partitionBy("movie_url")
    has_top = F.col("movie_url").isNotNull() & F.max(top).over(in_movie)
    # One pass: reading the reviews once more for each side would parse their pages again.
    marked = reviews.where(top.isNotNull()).withColumn("has_top", has_top)
    source = F.when(top, F.lit("top_critics")).otherwise(F.lit("all"))
    return marked.where(top | ~F.col("has_top")).select("movie_url", source.alias("source"), "pos", "reviewer", "review")


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per critic: reviews, distinct movies and top-critic reviews."""
    return (reviews.where(F.col("reviewer").isNotNull()).groupBy("reviewer")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("movie_url").alias("movies"),
                 F.count_if(F.col("top_critics")).alias("top_critic_reviews")))


def scores_as_of(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Chart lines with the scores on their movie page's last fetch before the chart date.

    ``fetches`` holds url, fetched_at and scores, one row per fetch.  Chart
    dates and fetches of a page are put in one order, and each date looks back
    to the fetch before it.  A page's dates count once, however many lines it
    has, so a title that charts everywhere fills no task.
    """
    kind = fetches.schema["fetched_at"].dataType
    days = lines.where("movie_url is not null").select(F.col("movie_url").alias("url"), "run_date").distinct()
    marks = days.withColumn("at", F.col("run_date").cast(kind)).unionByName(
        fetches.select("url", F.col("fetched_at").alias("at"), F.struct("fetched_at", "scores").alias("fetch")),
        allowMissingColumns=True)
    # At the same moment the chart date comes first: only earlier fetches count.
    order = Window.partitionBy("url").orderBy("at", F.col("fetch").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = marks.withColumn("last", F.last("fetch", ignorenulls=True).over(order)).where("run_date is not null")
    found = known.select(F.col("url").alias("movie_url"), "run_date", F.col("last.fetched_at").alias("scored_at"),
                         "last.scores.tomato_meter", "last.scores.audience_score")
    return lines.join(found, ["movie_url", "run_date"], "left").select(
        "store_id", "run_date", "product_id", "ordering", "title", "movie_url", "scored_at", "tomato_meter", "audience_score")
