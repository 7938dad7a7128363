"""The warehouse jobs: chart refresh, synopses, ratings, critic reviews, fact and report.

Each job reads landed tables, runs as Spark joins and aggregations, writes its
output (a dated partition, an insert-only table or a replaced table) and
returns what it wrote.  Jobs of one run share a ``Workspace`` so the derived
tables they have in common (snapshots, history, resolved ids, movie pages,
review scores) are computed and written once.  Only scalars reach the
driver: run dates and the largest stored key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import audit, extract, history_log, resolve, scd2
from marquee.operators.catalog_ops import credits_of
from marquee.operators.keys import surrogate_keys
from marquee.operators.landing import landed_snapshots
from marquee.plans import catalog as catalog_plans
from marquee.plans import charts
from marquee.plans.resolution import CAST_CATEGORIES
from marquee.plans.workspace import StoredWorkspace, Workspace
from marquee.session import run_dir, source_state_dir, state_dir
from marquee.sources import warehouse
from marquee.sources.landed import PageStore
from marquee.sources.tables import read_table


def title_buckets() -> list:
    """Nested, order-preserving buckets of a title, from its first letters to the whole title.

    Rows are numbered within one title, so a common opening ("THE ...") never
    meets in one task.
    """
    return [F.substring("title", 1, 2), F.substring("title", 1, 6), F.col("title")]


RATINGS_COLUMNS = ["rating_id", "title", "title_id", "imdb_rating", "tomato_meter",
                   "audience_score"]
REVIEW_COLUMNS = ["review_id", "title", "title_id", "source", "pos", "reviewer", "review"]
FACT_COLUMNS = ["store_id", "product_id", "title_id", "rental_id", "rating_id", "title",
                "ordering", "imdb_rating", "tomato_meter", "audience_score"]
REPORT_COLUMNS = ["store_id", "product_id", "ordering", "title", "synopsis", "imdb_rating",
                  "tomato_meter", "audience_score"]


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = scd2._fs(spark, path)
    return fs.exists(p)


def _is_catalog_id(c: str = "title_id"):
    return F.col(c).startswith("tt")


# ------------------------------------------------------------------ chart job

def stored_workspace(spark: SparkSession, root: str) -> StoredWorkspace:
    """A workspace over the stored history of all chart rows, which reads each landed page once."""
    pages = PageStore(read_table(spark, root, "web_pages"), run_dir(spark, "pages"))
    return StoredWorkspace(spark, root, pages, charts.history_steps(spark, root), persist=None)


def run_chart_refresh(ws: StoredWorkspace) -> DataFrame:
    """History of the chart rows, extended with the weeks of the landed listing pages.

    Each landed date's snapshot, its links without a product id and what it
    changes in the history are stored under that date.  Dates that have not
    changed since an earlier run are not applied again.
    """
    spark, out = ws.spark, source_state_dir(ws.spark, "chart_refresh", ws.root)
    pages = ws.landed("web_pages")
    links = extract.listing_links(pages)

    def by_date(rows: DataFrame, path: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(path))

    by_date(links.where("product_id is null"), f"{out}/rejects")
    snapshots = f"{run_dir(spark, 'chart_refresh')}/snapshots"
    by_date(landed_snapshots(links, extract.product_details(pages)), snapshots)
    steps = history_log.advance_history(
        spark, state_dir(spark, "chart_history"), spark.read.schema(
            "store_id bigint, product_id bigint, ordering int, title string, year int, run_date date").parquet(snapshots),
        after=ws.steps)
    return history_log.read_history(spark, steps)


def chart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Chart job: chart-row history extended with the landed listing weeks."""
    return run_chart_refresh(stored_workspace(spark, root))


# ------------------------------------------------------------------ synopses

def refresh_synopses(spark: SparkSession, table_path: str, candidates: DataFrame) -> DataFrame:
    """Append synopses of ids not yet stored; keys continue from the stored maximum."""
    stored = spark.read.parquet(table_path) if _path_exists(spark, table_path) else None
    next_id = 1
    if stored is not None:
        top = stored.agg(F.max("synopsis_id")).first()[0]
        next_id = 1 if top is None else int(top) + 1
    fresh = resolve.append_synopses(stored, candidates, next_id)
    fresh.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def run_synopsis_refresh(ws: Workspace) -> DataFrame:
    """Append the run's new synopses to the stored insert-only table and return it."""
    return refresh_synopses(ws.spark, source_state_dir(ws.spark, "synopses", ws.root), ws.synopsis_candidates)


def synopsis_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per resolved title id, the overview of its earliest details fetch and that date."""
    return Workspace(spark, root).synopsis_candidates


def synopsis_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Synopsis job: append synopses of ids not yet stored and return the table."""
    return run_synopsis_refresh(Workspace(spark, root))


# ------------------------------------------------------------------ ratings

def build_ratings(ws: Workspace) -> DataFrame:
    """One row per resolved current title: catalog rating and the review site's two scores."""
    def build() -> DataFrame:
        titles = ws.current_resolved_titles
        kinds = titles.withColumn("id_kind", F.when(_is_catalog_id(), F.lit("catalog"))
                                  .otherwise(F.lit("fallback")))
        rating = resolve.lookup_catalog_rating(kinds, ws.catalog_ratings).select(
            "title", "imdb_rating")
        scores = ws.review_scores
        urls = ws.movie_urls.select("title", "movie_url")
        rows = (titles.join(rating, "title", "left").join(urls, "title", "left")
                .join(scores, F.col("movie_url") == scores["url"], "left"))
        rows = rows.select("title", "title_id", "imdb_rating",
                           F.when(_is_catalog_id(), F.col("tomato_meter")).alias("tomato_meter"),
                           F.when(_is_catalog_id(), F.col("audience_score"))
                           .alias("audience_score"))
        keyed = surrogate_keys(rows, "rating_id", order_by=["title"],
                               bucket_by=title_buckets())
        return keyed.select(*RATINGS_COLUMNS)
    return ws.table("ratings", build)


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """One row per resolved current title: catalog rating and the review site's two scores."""
    return build_ratings(Workspace(spark, root))


def run_ratings_refresh(ws: Workspace) -> DataFrame:
    """Write the ratings as the newest run date's partition; unresolved titles to rejects."""
    out = source_state_dir(ws.spark, "ratings", ws.root)
    day = ws.newest_run_date
    scd2.write_partition(build_ratings(ws), out + "/ratings", day, "snapshot_date")
    rejects = ws.resolved_ids.where(F.col("status") != "resolved")
    scd2.write_partition(rejects, out + "/rejects", day, "snapshot_date")
    return scd2.read_partition(ws.spark, out + "/ratings", day, "snapshot_date")


def ratings_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of the current chart titles, written as this run date's partition."""
    return run_ratings_refresh(Workspace(spark, root))


# ------------------------------------------------------------------ critic reviews

def build_critic_reviews(ws: Workspace) -> DataFrame:
    """Chosen critic reviews of each resolved current title; fallback ids get one empty row."""
    titles = ws.current_resolved_titles
    urls = ws.movie_urls.select("title", "movie_url")
    catalog_titles = titles.where(_is_catalog_id()).join(urls, "title")
    found = catalog_titles.join(ws.chosen_reviews, "movie_url").select(
        "title", "title_id", "source", "pos", "reviewer", "review")
    fallback = titles.where(~_is_catalog_id()).select(
        "title", "title_id", F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("reviewer"),
        F.lit(None).cast("string").alias("review"))
    keyed = surrogate_keys(found.unionByName(fallback), "review_id",
                           order_by=["title", F.col("pos").asc_nulls_first(), "source",
                                     "reviewer", "review"],
                           bucket_by=title_buckets())
    return keyed.select(*REVIEW_COLUMNS)


def critic_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Chosen critic reviews of each resolved current title; fallback ids get one empty row."""
    return build_critic_reviews(Workspace(spark, root))


def run_critic_reviews_refresh(ws: Workspace) -> DataFrame:
    """Write the chosen reviews as the newest run date's partition and return it."""
    out = source_state_dir(ws.spark, "critic_reviews", ws.root)
    day = ws.newest_run_date
    scd2.write_partition(build_critic_reviews(ws), out, day, "snapshot_date")
    return scd2.read_partition(ws.spark, out, day, "snapshot_date")


def critic_reviews_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Critics job: the chosen reviews written as this run date's partition."""
    return run_critic_reviews_refresh(Workspace(spark, root))


# ------------------------------------------------------------------ fact and report

def chart_fact(current: DataFrame, rating_rows: DataFrame) -> DataFrame:
    """Current chart rows that have a ratings row, with both surrogate keys."""
    return current.join(rating_rows, "title").select(*FACT_COLUMNS)


def run_chart_fact_build(ws: Workspace) -> DataFrame:
    """Write the fact table (replacing it) and return it."""
    fact = chart_fact(ws.current, build_ratings(ws))
    path = source_state_dir(ws.spark, "chart_fact", ws.root)
    fact.write.mode("overwrite").parquet(path)
    return ws.spark.read.parquet(path)


def chart_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Current chart entries with scores and both keys; replaces the stored fact."""
    return run_chart_fact_build(Workspace(spark, root))


def build_report(ws: Workspace) -> DataFrame:
    """Current rows with a ratings row and a synopsis, sorted by store, rank and product."""
    rating_rows = build_ratings(ws).drop("rating_id")
    synopses = ws.synopsis_candidates.select("title_id", "synopsis")
    return (ws.current.join(rating_rows, "title").join(synopses, "title_id")
            .select(*REPORT_COLUMNS).orderBy("store_id", "ordering", "product_id"))


def current_chart_report(spark: SparkSession, root: str) -> DataFrame:
    """Each store's current chart by rank with synopsis, catalog rating and review scores."""
    return build_report(Workspace(spark, root))


# ------------------------------------------------------------------ warehouse

def warehouse_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The ten warehouse tables, each from its job, over one shared workspace."""
    ws = stored_workspace(spark, root)
    return {
        "titles": catalog_plans.conform_titles(spark, root),
        "people": catalog_plans.conform_people(spark, root),
        "principals": catalog_plans.conform_principals(spark, root),
        "title_ratings": catalog_plans.conform_title_ratings(spark, root),
        "crew": catalog_plans.conform_crew(spark, root),
        "chart_history": run_chart_refresh(ws),
        "chart_ratings": run_ratings_refresh(ws),
        "critic_reviews": run_critic_reviews_refresh(ws),
        "synopses": run_synopsis_refresh(ws),
        "chart_fact": run_chart_fact_build(ws),
    }


WAREHOUSE_DB = "chart_warehouse"


def warehouse_load(spark: SparkSession, root: str, database: str = WAREHOUSE_DB) -> DataFrame:
    """Create the schema if absent, drop and reload its ten tables, report their rows."""
    location = run_dir(spark, "warehouse")
    return warehouse.load(spark, database, location, warehouse_tables(spark, root))


FOREIGN_KEYS = [
    audit.ForeignKey("principals", "imdb_id", "titles", "imdb_id"),
    audit.ForeignKey("principals", "name_id", "people", "name_id"),
    audit.ForeignKey("title_ratings", "imdb_id", "titles", "imdb_id"),
    audit.ForeignKey("crew", "imdb_id", "titles", "imdb_id"),
    audit.ForeignKey("crew", "name_id", "people", "name_id"),
    audit.ForeignKey("people", "known_for_titles", "titles", "imdb_id", is_array=True),
    audit.ForeignKey("synopses", "title_id", "titles", "imdb_id"),
]


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references between the catalog tables and from synopses, per foreign key."""
    tables = {
        "titles": catalog_plans.conform_titles(spark, root),
        "people": catalog_plans.conform_people(spark, root),
        "principals": catalog_plans.conform_principals(spark, root),
        "title_ratings": catalog_plans.conform_title_ratings(spark, root),
        "crew": catalog_plans.conform_crew(spark, root),
        "synopses": Workspace(spark, root).synopsis_candidates,
    }
    return audit.audit_foreign_keys(tables, FOREIGN_KEYS)


CHART_KEYS = {"chart_history": ["rental_id"], "chart_ratings": ["rating_id"],
              "critic_reviews": ["review_id"], "synopses": ["synopsis_id"]}
CHART_REQUIRED = {
    "chart_history": ["rental_id", "ordering"],
    "chart_ratings": ["rating_id", "title_id"],
    "critic_reviews": ["review_id", "title_id"],
    "synopses": ["synopsis_id", "title_id"],
    "chart_fact": ["title_id", "rental_id", "rating_id", "title", "ordering"],
}
CHART_REFERENCES = [
    audit.ForeignKey("chart_ratings", "title_id", "titles", "imdb_id"),
    audit.ForeignKey("critic_reviews", "title_id", "titles", "imdb_id"),
    audit.ForeignKey("chart_fact", "title_id", "titles", "imdb_id"),
    audit.ForeignKey("chart_fact", "rental_id", "chart_history", "rental_id"),
    audit.ForeignKey("chart_fact", "rating_id", "chart_ratings", "rating_id"),
]


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the warehouse's keys, required columns and references, per rule."""
    tables = warehouse_tables(spark, root)
    columns = audit.audit_columns(tables, CHART_KEYS, CHART_REQUIRED)
    references = audit.audit_foreign_keys(tables, CHART_REFERENCES).withColumn("rule", F.lit("references"))
    return columns.unionByName(references, allowMissingColumns=True).select(
        "table", "column", "rule", "target", "violations")


# ------------------------------------------------------------------ renter's guide

def _listed(rows: DataFrame, key: str, order: list[str], **lists: str) -> DataFrame:
    """Per ``key``, columns of ``rows`` as lists of equal length in the given order."""
    columns = list(dict.fromkeys([*order, *lists.values()]))
    grouped = rows.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("rows"))
    return grouped.select(key, *[F.col(f"rows.{c}").alias(name) for name, c in lists.items()])


def title_guide(spark: SparkSession, root: str) -> DataFrame:
    """Everything known about each title now on a chart, one row per title."""
    ws = Workspace(spark, root)
    rated = build_ratings(ws).drop("rating_id")
    charted = ws.current.groupBy("title").agg(
        F.count_distinct("store_id").alias("stores"), F.min("ordering").alias("best_ordering"))
    synopses = ws.synopsis_candidates.select("title_id", "synopsis")
    films = catalog_plans.conform_titles(spark, root).select(
        F.col("imdb_id").alias("title_id"), "start_year", "runtime_minutes", "genres")
    ids = rated.where(_is_catalog_id()).select("title_id").distinct()
    people = catalog_plans.conform_people(spark, root)
    crew = credits_of(ids, catalog_plans.conform_crew(spark, root).where("role = 'director'"), people)
    directors = crew.where("primary_name is not null").select("imdb_id", "primary_name").distinct()
    played = catalog_plans.conform_principals(spark, root).where(F.col("category").isin(*CAST_CATEGORIES))
    cast = credits_of(ids, played, people).where("primary_name is not null")
    reviews = build_critic_reviews(ws).where("review is not null")
    guide = (rated.join(charted, "title").join(synopses, "title_id", "left").join(films, "title_id", "left")
             .join(_listed(directors, "imdb_id", ["primary_name"], directors="primary_name")
                   .withColumnRenamed("imdb_id", "title_id"), "title_id", "left")
             .join(_listed(cast, "imdb_id", ["ordering"], cast_names="primary_name")
                   .withColumnRenamed("imdb_id", "title_id"), "title_id", "left")
             .join(_listed(reviews, "title", ["pos", "review_id"], critics="reviewer", reviews="review"),
                   "title", "left"))
    nothing = F.array().cast("array<string>")
    return guide.select(
        "title", "title_id", "stores", "best_ordering", "synopsis", "start_year", "runtime_minutes", "genres",
        "imdb_rating", "tomato_meter", "audience_score",
        *[F.coalesce(c, nothing).alias(c) for c in ("directors", "cast_names", "critics", "reviews")])
