"""Each text operator applied to a whole landed table, as functions of (spark, data_root).

Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (alignment, decontamination, exact_dedup, fill_in_middle, language_id, length_histogram, packing,
                         pieces, secret_scan, simhash, token_files)
from marquee.llm.shared import written
from marquee.session import run_dir
from marquee.sources.tables import read_table


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Documents by exact token length, with the totals that each length gives as a context limit."""
    histogram = length_histogram.length_histogram(read_table(spark, root, "documents"),
                                                  tokenizer("byte_bpe_50k.json"))
    # Written once: the sums read it twice, and would encode every text again.
    return length_histogram.with_suffix_sums(written(histogram, f"{run_dir(spark, 'token_lengths')}/histogram"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"),
                                  end=0, folder=run_dir(spark, "packing"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum, read back from the packed token files."""
    files = token_files.write_token_files(read_table(spark, root, "documents"), run_dir(spark, "token_files"),
                                          tokenizer("word_bpe_49k.json"), end=1)
    return token_files.read_token_files(files).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains, with its edits and place."""
    found = decontamination.with_items_found(read_table(spark, root, "documents").select("doc_id", "text"),
                                             read_table(spark, root, "benchmark"), run_dir(spark, "benchmark_leaks"))
    hits = found.select("doc.doc_id", F.explode("found").alias("hit"))
    return hits.select("doc_id", F.col("hit.item").alias("item_id"), "hit.edits", "hit.words",
                       "hit.start", "hit.end")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"),
                                    run_dir(spark, "near_duplicates"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    found = exact_dedup.deduplicate(read_table(spark, root, "documents"),
                                    run_dir(spark, "exact_duplicates"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a fifth of all, by checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, root, "documents")
    profiles = language_id.learn(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language_id.language(F.col("text"), profiles).alias("l"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("l.language").alias("lang_pred"), F.col("l.score").alias("score"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each strong kind, and where all of them stand."""
    found = secret_scan.scan(read_table(spark, root, "documents"), run_dir(spark, "secrets"))
    strong = [kind.name for kind in secret_scan.STRONG]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}")
              for name in strong]
    base = secret_scan.listed(F.filter("spans", lambda s: s["kind"].isin(strong)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def _digest(column: str) -> Column:
    return F.sha2(F.col(column), 256)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how common their links are."""
    blocks = alignment.aligned_blocks(read_table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"),
                                      tokenizer("piece_bpe_32k.model"))
    # Only the groups' digests are wanted, so the groups themselves are not stored.
    digests = F.transform("documents", lambda d: d.withField(
        "groups_sha256", F.when(d["n_groups"] > 0, F.sha2(d["groups"], 256)).otherwise("")).dropFields("groups"))
    found = alignment.link_counts(blocks.withColumn("documents", digests), run_dir(spark, "aligned_tokens"))
    return found.withColumnRenamed("id", "doc_id")


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, root, "documents"))
    made = made.withColumn("restored", fill_in_middle.original_text(F.col("output"), F.col("form")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", _digest("output").alias("output_sha256"),
                       _digest("restored").alias("restored_sha256"))


def piece_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as ids of merged pieces, and the text that they decode to, as digests."""
    model = tokenizer("piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", pieces.piece_ids(F.col("text"), model).alias("ids"))
    docs = docs.withColumn("decoded", pieces.text_of_ids(F.col("ids"), model))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       _digest("ids").alias("ids_sha256"), _digest("decoded").alias("decoded_sha256"))
