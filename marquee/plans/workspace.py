"""Shared intermediate tables of one run, each written once to the shared folder.

The enrichment jobs all start from the same few derived tables: the chart
snapshots, the history, the resolved ids, the similarity matches and movie
pages, the review scores.  A workspace builds each of them on first use,
writes it below the run's folder and hands every later user the written
table: one computation per run, a short lineage for every job built on top,
and nothing to recompute when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import extract, history_log, resolve, reviews, scd2
from marquee.operators.snapshots import chart_snapshots
from marquee.session import run_dir
from marquee.sources import catalog
from marquee.sources.landed import PageStore
from marquee.sources.tables import read_table


# Tables every job of a run reads more than once; the rest are written only
# when a run asks for all of them (a warehouse load runs every job).
SHARED_TABLES = frozenset({"snapshots", "versions", "history", "resolved_ids"})


class Workspace:
    """Derived tables of one run over the landed tables below ``root``.

    ``persist`` names the tables to write once and read back; ``None`` writes
    every table.  Tables not written are still built once per workspace, so
    all their users share one plan and Spark reuses its exchanges.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str | None = None,
                 persist: frozenset[str] | None = SHARED_TABLES):
        self.spark = spark
        self.root = root
        self.folder = folder or run_dir(spark, "workspace")
        self.persist = persist
        self._tables: dict[str, DataFrame] = {}

    def landed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name``, built on first use (and written, when persisted)."""
        if name not in self._tables:
            df = build()
            if self.persist is None or name in self.persist:
                path = f"{self.folder}/{name}"
                df.write.mode("overwrite").parquet(path)
                df = self.spark.read.parquet(path)
            self._tables[name] = df
        return self._tables[name]

    # -------------------------------------------------------------- charts

    @property
    def snapshots(self) -> DataFrame:
        return self.table("snapshots", lambda: chart_snapshots(self.landed("rental_charts")))

    @property
    def history(self) -> DataFrame:
        def stage(versions: DataFrame) -> DataFrame:
            return self.table("versions", lambda: versions)

        def build() -> DataFrame:
            return scd2.history_from_snapshots(self.snapshots, stage=stage)
        return self.table("history", build)

    @property
    def current(self) -> DataFrame:
        return scd2.current_rows(self.history)

    @property
    def newest_run_date(self):
        return self.landed("rental_charts").agg(F.max("run_date")).first()[0]

    # -------------------------------------------------------------- resolution

    @property
    def titles(self) -> DataFrame:
        return resolve.chart_titles(self.snapshots)

    @property
    def resolved_ids(self) -> DataFrame:
        return self.table("resolved_ids", lambda: resolve.resolve_title_ids(
            self.titles, self.landed("api_responses")))

    @property
    def movie_urls(self) -> DataFrame:
        def build() -> DataFrame:
            fuzzy = resolve.fuzzy_title_match(self.titles, self.landed("api_responses"))
            hits = extract.search_hits(self.landed("web_pages"))
            return resolve.resolve_movie_url(self.titles, fuzzy, hits)
        return self.table("movie_urls", build)

    @property
    def current_resolved_titles(self) -> DataFrame:
        """Distinct current chart titles with their resolved id (status 'resolved')."""
        current = self.current.select("title").where(F.col("title").isNotNull()).distinct()
        ok = self.resolved_ids.where(F.col("status") == "resolved").select("title", "title_id")
        return current.join(ok, "title")

    # -------------------------------------------------------------- pages and catalog

    @property
    def review_scores(self) -> DataFrame:
        return self.table("review_scores",
                          lambda: extract.review_scores(self.landed("web_pages")))

    @property
    def chosen_reviews(self) -> DataFrame:
        return self.table("chosen_reviews", lambda: reviews.reviews_with_fallback(
            extract.reviews(self.landed("web_pages"))))

    @property
    def catalog_ratings(self) -> DataFrame:
        return catalog.conform_title_ratings(read_table(
            self.spark, self.root, "title_ratings", catalog.dump_schema("title_ratings")))

    @property
    def synopsis_candidates(self) -> DataFrame:
        """Per resolved title id, the overview of its earliest details fetch and that date."""
        def build() -> DataFrame:
            ids = self.resolved_ids.select("title_id").where(
                F.col("title_id").isNotNull()).distinct()
            return resolve.earliest_synopses(ids, self.landed("api_responses"))
        return self.table("synopsis_candidates", build)


class StoredWorkspace(Workspace):
    """Derived tables over the stored history ``steps``, with what pages hold read from a store."""

    def __init__(self, spark: SparkSession, root: str, pages: PageStore, steps: Sequence[history_log.Step],
                 folder: str | None = None, persist: frozenset[str] | None = SHARED_TABLES):
        super().__init__(spark, root, folder, persist)
        self.pages = pages
        self.steps = steps

    def landed(self, name: str) -> DataFrame | PageStore:
        return self.pages if name == "web_pages" else super().landed(name)

    @property
    def history(self) -> DataFrame:
        return history_log.read_history(self.spark, self.steps)

    @property
    def current(self) -> DataFrame:
        return self.table("current", lambda: history_log.open_versions(self.spark, self.steps))

    @property
    def titles(self) -> DataFrame:
        return self.table("titles", lambda: resolve.chart_titles(self.history))
