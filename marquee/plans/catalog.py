"""Catalog queries: conformed dump tables, the ingest job and lookups over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import audit, catalog_ops, collaboration
from marquee.session import run_dir
from marquee.sources import catalog
from marquee.sources.tables import CATALOG_DUMPS, read_table


def read_dump(spark: SparkSession, root: str, dump: str) -> DataFrame:
    """A landed dump table read with its explicit all-text schema."""
    return read_table(spark, root, dump, catalog.dump_schema(dump))


def _conformed(spark: SparkSession, root: str, dump: str) -> DataFrame:
    return catalog.CONFORM[dump](read_dump(spark, root, dump))


def conform_titles(spark: SparkSession, root: str) -> DataFrame:
    """Typed titles: ids renamed, missing markers null, years and runtime as int, genres as an array."""
    return _conformed(spark, root, "title_basics")


def conform_people(spark: SparkSession, root: str) -> DataFrame:
    """Typed people: years as int, professions and known-for ids as arrays."""
    return _conformed(spark, root, "name_basics")


def conform_principals(spark: SparkSession, root: str) -> DataFrame:
    """Typed principal credits with the JSON character list parsed to an array."""
    return _conformed(spark, root, "title_principals")


def conform_title_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed ratings: average rating as double, votes as bigint."""
    return _conformed(spark, root, "title_ratings")


def conform_crew(spark: SparkSession, root: str) -> DataFrame:
    """Crew unpivoted to one row per title, role (director or writer) and person."""
    return _conformed(spark, root, "title_crew")


def conform_title_akas(spark: SparkSession, root: str) -> DataFrame:
    """Alternative titles kept as text, missing markers null."""
    return _conformed(spark, root, "title_akas")


def catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the six conformed tables and report the rows each one holds."""
    raw = {d: read_dump(spark, root, d) for d in CATALOG_DUMPS}
    paths = catalog.ingest(raw, run_dir(spark, "catalog"))
    counts = None
    for table, path in paths.items():
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def known_for_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each person's known-for ids in list order with the catalog title, when present."""
    return catalog_ops.known_for_lookup(read_dump(spark, root, "name_basics"),
                                        read_dump(spark, root, "title_basics"))


def namesake_groups(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movie names shared by two or more titles, with their ids and years."""
    return catalog_ops.namesake_groups(read_dump(spark, root, "title_basics"))


def lookup_id_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movie id per chart title by exact name (ignoring case): candidates and smallest id."""
    return catalog_ops.lookup_id_by_title(read_table(spark, root, "rental_charts"),
                                          read_dump(spark, root, "title_basics"))


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: rated titles and approximate rating quartiles."""
    return catalog_ops.rating_quantiles(conform_title_ratings(spark, root),
                                        conform_titles(spark, root))


def collaboration_distance(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """Everyone in the credits with their distance in shared titles from ``start``, by default the busiest person."""
    credits = conform_principals(spark, root)
    start = start or collaboration.busiest_person(credits)
    reached = collaboration.distances(spark, credits, start, run_dir(spark, "collaboration"))
    return collaboration.collaboration_distance(credits, conform_people(spark, root), reached)


def audit_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key violations of the conformed catalog tables, per table and rule."""
    return audit.audit_keys({
        "titles": conform_titles(spark, root),
        "people": conform_people(spark, root),
        "principals": conform_principals(spark, root),
        "title_ratings": conform_title_ratings(spark, root),
        "crew": conform_crew(spark, root),
    }, audit.CATALOG_KEYS)
