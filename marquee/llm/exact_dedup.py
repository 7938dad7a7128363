"""Exact duplicates by a stream with lasting state.

Documents arrive as a stream of digests.  The stream's state is a table on
disk that never expires: for each digest it keeps how many rows had it, the
identifier of the row that stays and where that row's text lies.  A batch adds
its own sums to the table under its number, so a batch that is run again after
a failure replaces itself, and a run that continues on the same folder reads
only documents that arrived since.  Rows that hit a digest already taken are
then compared with the text that stays, byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import written
from marquee.streaming.common import file_stream, run_until_drained

STATE = "digest binary, kept struct<id:{id}, place:string>, copies long"


def sha256(text: Column) -> Column:
    """SHA-256 of the text in UTF-8; the default digest."""
    return F.unhex(F.sha2(text, 256))


def remember(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Advance the state below ``state`` by the rows that arrived in ``arrivals``.

    ``arrivals`` is a folder of Parquet rows ``digest``, ``id`` and ``place``,
    which may have grown since the last call.  Returns one row per digest:
    ``digest``, ``keep`` (largest id), ``place`` of that row, ``copies``.
    """
    schema = spark.read.parquet(arrivals).schema
    taken = f"{state}/taken"

    def take(batch: DataFrame, number: int) -> None:
        (batch.groupBy("digest").agg(F.max(F.struct("id", "place")).alias("kept"), F.count("*").alias("copies"))
         .write.mode("overwrite").parquet(f"{taken}/batch={number}"))

    run_until_drained(file_stream(spark, arrivals, schema), take, f"{state}/progress", "taken digests")
    stored = spark.read.schema(STATE.format(id=schema["id"].dataType.simpleString())).parquet(taken)
    found = stored.groupBy("digest").agg(F.max("kept").alias("kept"), F.sum("copies").alias("copies"))
    return found.select("digest", F.col("kept.id").alias("keep"), F.col("kept.place").alias("place"), "copies")


def deduplicate(docs: DataFrame, folder: str, id_column: str = "doc_id",
                text_column: str = "text", digest=sha256) -> DataFrame:
    """One row per document: its id, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when their bytes are; null counts as empty.  Of equal
    texts the row with the largest id stays.  Where rows repeat an id with the
    same text, all of them are marked kept; an id with different texts belongs
    to the group of each.  An empty table gives an empty
    result.  State and intermediate tables go below ``folder``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), digest(text).alias("digest"))
    marked = written(docs.select(digest(text).alias("digest"), F.col(id_column).alias("id"),
                                 F.input_file_name().alias("place")), f"{folder}/arrivals")
    state = remember(spark, f"{folder}/arrivals", f"{folder}/state")
    found = written(state.select("digest", "keep", "copies"), f"{folder}/kept")
    groups = written(marked.select("digest", "id").join(found, "digest"), f"{folder}/groups")
    hits = groups.where("copies > 1").select("id", "digest", "keep").distinct()
    texts = written(_of_rows(rows, hits).select("id", "keep", "digest", "text"), f"{folder}/hits")
    # Written first, so that Spark can split the join where one text has very many copies.
    stays = written(texts.where("id <=> keep").select("digest", F.col("text").alias("kept_text")).dropDuplicates(["digest"]),
                    f"{folder}/stays")
    other = texts.join(stays, "digest").where("text != kept_text").select("digest", "id", "text")
    if not other.isEmpty():
        groups = _regrouped(groups, rows, other.select("digest").distinct())
    return groups.select(F.col("id").alias(id_column), "digest", F.col("keep").alias("keep_id"),
                         F.col("copies").alias("group_size"),
                         F.col("id").eqNullSafe(F.col("keep")).alias("kept"))


def _of_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` that ``wanted`` names by id and digest, with its other columns; an id may repeat or be null."""
    named = wanted.withColumnsRenamed({"id": "wanted_id", "digest": "wanted_digest"})
    return rows.join(named, F.col("id").eqNullSafe(F.col("wanted_id")) & (F.col("digest") == F.col("wanted_digest"))
                     ).drop("wanted_id", "wanted_digest")


def _regrouped(groups: DataFrame, rows: DataFrame, clashing: DataFrame) -> DataFrame:
    """``groups`` with the rows of clashing digests grouped by their whole texts instead."""
    ids = groups.join(clashing, "digest", "left_semi").select("id", "digest").distinct()
    texts = _of_rows(rows, ids)
    exact = texts.groupBy("digest", "text").agg(F.max("id").alias("keep"), F.count("*").alias("copies"))
    again = texts.join(exact, ["digest", "text"]).select("digest", "id", "keep", "copies")
    return groups.join(clashing, "digest", "left_anti").unionByName(again)
