"""Landed API responses and web pages, reduced to the latest fetch per key.

The reduction is a grouped aggregation (partial results on the map side), so
a query or URL fetched very many times still costs one small group per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp column, without time-zone shifts."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, F.col(name))
    return F.unix_micros(F.col(name))


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per (kind, query): the latest body (smallest on ties) and the fetch count."""
    pick = F.min(F.struct((-epoch_micros(responses, "fetched_at")).alias("t"),
                          F.col("body"), F.col("fetched_at")))
    return (responses.groupBy("kind", "query")
            .agg(pick.alias("r"), F.count(F.lit(1)).alias("fetches"))
            .select("kind", "query", F.col("r.body").alias("body"),
                    F.col("r.fetched_at").alias("fetched_at"), "fetches"))


def latest_of_kind(responses: DataFrame, kind: str) -> DataFrame:
    """Latest response per query of one kind: query, body, fetched_at."""
    return latest_responses(responses.where(F.col("kind") == F.lit(kind))).select(
        "query", "body", "fetched_at")


def parsed_fetches(pages: DataFrame, kind: str, read: Callable[[str], Column]) -> DataFrame:
    """What ``read`` finds in every fetch of one page kind: url, and the fetch as ``r``."""
    return pages.where(F.col("kind") == F.lit(kind)).select(
        "url", F.struct("fetched_at", F.xxhash64("html").alias("checksum"), read("html").alias("found")).alias("r"))


def latest_fetches(parsed: DataFrame) -> DataFrame:
    """The latest fetch per URL of ``parsed_fetches``: url, fetched_at, found.

    Ties on the fetch time keep the page with the greatest checksum, so the
    choice is stable.
    """
    return parsed.groupBy("url").agg(F.max("r").alias("r")).select("url", "r.fetched_at", "r.found")


class PageStore:
    """What landed pages hold, each page read once and remembered between runs.

    ``fresh`` are the pages that landed since the runs whose stores lie in the
    folders ``earlier``; what is found in them goes below ``folder``.  Takes the
    place of a table of pages wherever only their latest fetches count.
    """

    def __init__(self, fresh: DataFrame, folder: str, earlier: Sequence[str] = ()):
        self.fresh, self.folder, self.earlier = fresh, folder, tuple(earlier)
        self._latest: dict[str, DataFrame] = {}

    def latest(self, kind: str, read: Callable[[str], Column]) -> DataFrame:
        """The latest fetch per URL of one kind, as ``latest_parsed`` gives it."""
        name = f"{kind}_{read.__name__}"
        if name not in self._latest:
            found = parsed_fetches(self.fresh, kind, read)
            found.write.parquet(f"{self.folder}/{name}")
            stored = [f"{folder}/{name}" for folder in (*self.earlier, self.folder)]
            self._latest[name] = latest_fetches(found.sparkSession.read.schema(found.schema).parquet(*stored))
        return self._latest[name]


def latest_parsed(pages: DataFrame | PageStore, kind: str, read: Callable[[str], Column]) -> DataFrame:
    """What ``read`` finds in the latest fetch per URL of one page kind: url, fetched_at, found.

    Every fetch is read where it lies, and only what was found travels to the
    others of its URL; the pages themselves are never shuffled.
    """
    if isinstance(pages, PageStore):
        return pages.latest(kind, read)
    return latest_fetches(parsed_fetches(pages, kind, read))
