"""The corpus pipeline: from landed documents to packed training sequences.

Each stage takes the documents that the stage before it kept, written as
Parquet, and returns those it keeps with the same columns; the last returns
where each document's tokens go.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, exact_dedup, language_id, packing, simhash
from marquee.llm.queries import held_out, tokenizer
from marquee.llm.shared import written
from marquee.session import run_dir
from marquee.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told: those without any letter go."""
    profiles = language_id.learn(docs.where(~held_out(F.col("doc_id"))))
    if not profiles.languages:  # no document is labelled, so a letter is all there is to go by
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.language(F.col("text"), profiles)["language"] != language_id.UNKNOWN)


def _told_apart(docs: DataFrame) -> tuple[str, DataFrame]:
    """``docs`` with a new column, named first, that orders them by id, null ids last, and differs where their texts do."""
    taken = {column.lower() for column in docs.columns}
    name = next(n for n in map("row{}".format, itertools.count()) if n not in taken)
    text = exact_dedup.sha256(F.coalesce("text", F.lit("")))
    return name, docs.withColumn(name, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text.alias("digest")))


def _only(docs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """One document for each of ``rows``."""
    return docs.join(rows.select(name), name, "left_semi").dropDuplicates([name]).drop(name)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the largest id of each group of equal texts; one without id where none has any."""
    row, docs = _told_apart(docs)
    docs = docs.withColumn(row, F.struct(f"{row}.doc_id", f"{row}.digest"))  # so the largest is never null
    found = exact_dedup.deduplicate(docs, run_dir(spark, "exact_duplicates"), id_column=row)
    return _only(docs, found.where("kept"), row)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one without id where none has any."""
    row, docs = _told_apart(docs)
    found = simhash.near_duplicates(docs, run_dir(spark, "near_duplicates"), id_column=row, shingle=4, distance=4)
    return _only(docs, found.where(F.col(row) == F.col("component_id")), row)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.with_items_found(docs, read_table(spark, sf_dir, "benchmark"), run_dir(spark, "benchmark_items"))
    return found.where(F.size("found") == 0).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), end=0, folder=run_dir(spark, "packing"))


STAGES = [
    ("known language", known_language),
    ("one of equal texts", one_of_equal_texts),
    ("one of near duplicates", one_of_near_duplicates),
    ("without benchmark items", without_benchmark_items),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/stage={number}")
    return docs
