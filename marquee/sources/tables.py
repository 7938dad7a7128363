"""Readers for the landed tables: catalog dumps, chart rows, pages and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables this library reads, one Parquet dataset each below a data root.
CATALOG_DUMPS = ("title_basics", "title_akas", "title_crew", "title_principals",
                 "title_ratings", "name_basics")
CHART_ROWS = "rental_charts"
API_RESPONSES = "api_responses"
WEB_PAGES = "web_pages"


def table_path(root: str, name: str) -> str:
    """Path of one landed table below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """One landed table below ``root`` (``<root>/<name>.parquet``), optionally with a schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


class Landed:
    """The landed tables below one data root, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
