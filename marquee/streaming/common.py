"""Shared pieces of the streaming jobs: file-stream sources and runs that drain them.

Every job appends what a batch brings to a table and never rewrites it; the
latest state is worked out on reading, and rows that arrive twice change
nothing there.  So a batch replayed after a crash is harmless at whatever
moment the crash came.  Progress lives in the query's checkpoint folder: a
stopped stream restarts at the first batch it had not committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.sources.tables import read_table, table_path


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` as a stream (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A landed table as a stream, whether it is a single file or a folder of part files."""
    path = table_path(root, name)
    # As a pattern the path may name either; it matches nothing but itself.
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]", read_table(spark, root, name).schema,
                       files_per_batch=files_per_batch)


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str, name: str) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
