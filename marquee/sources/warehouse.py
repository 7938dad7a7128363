"""The warehouse schema: named tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The ten warehouse tables, in load order.
TABLES = ("titles", "people", "principals", "title_ratings", "crew", "chart_history",
          "chart_ratings", "critic_reviews", "synopses", "chart_fact")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def load(spark: SparkSession, database: str, location: str,
         tables: dict[str, DataFrame]) -> DataFrame:
    """Create ``database`` if absent, then drop, recreate and fill each table.

    Returns one row per table with the rows it holds, read back by name from
    the catalog.
    """
    db = _quote(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    counts = None
    for name in TABLES:
        if name not in tables:
            continue
        full = f"{db}.{_quote(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        tables[name].write.mode("overwrite").format("parquet").saveAsTable(full)
        row = spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts
