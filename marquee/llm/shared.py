"""Tables that a job reads more than once, written below the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back, which also cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
