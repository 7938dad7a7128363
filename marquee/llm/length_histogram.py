"""Token counts of a corpus as an exact histogram of document lengths.

One row per length holds how many documents have it, with suffix sums over all
longer ones.  Whatever the context limit, the totals, the share of documents
that fit and the tokens that truncation would cut follow from a single row,
without reading the corpus again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tokens import encoder

# Suffix sums run over blocks of so many lengths first, then inside each block.
BLOCK = 4096


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each whole text by a tokenizer file; 0 for null."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer).encode
        return pd.Series([len(encode(t)) // 4 for t in texts], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """``length`` and ``documents`` of exactly that length; every row counts, null texts as empty."""
    lengths = docs.select(token_count(F.col(text_column), tokenizer).alias("length"))
    return lengths.groupBy("length").agg(F.count("*").alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """What each length answers as a context limit.

    Adds ``documents_from`` and ``tokens_from`` (of documents at least this
    long), ``documents_cut`` (longer ones), ``tokens_kept`` and ``tokens_cut``
    under truncation to this length, and ``share_within``, the share of
    documents that fit: the lengths where it first reaches 0.5 or 0.99 are
    those quantiles.  An empty histogram stays empty.
    """
    blocked = histogram.select("length", "documents", F.floor(F.col("length") / BLOCK).alias("block"))
    tokens = F.col("length") * F.col("documents")
    blocks = blocked.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    later = blocks.select(
        "block", *(F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"later_{c}") for c in "dt"),
        *(F.sum(c).over(everything).alias(f"all_{c}") for c in "dt"))
    inside = Window.partitionBy("block").orderBy(F.desc("length"))
    sums = blocked.join(later, "block").select(
        "length", "documents", "all_d", "all_t",
        (F.sum("documents").over(inside) + F.col("later_d")).alias("documents_from"),
        (F.sum(tokens).over(inside) + F.col("later_t")).alias("tokens_from"))
    cut = F.col("tokens_from") - F.col("length") * F.col("documents_from")
    longer_documents = F.col("documents_from") - F.col("documents")
    return sums.select("length", "documents", "documents_from", "tokens_from",
                       longer_documents.alias("documents_cut"), (F.col("all_t") - cut).alias("tokens_kept"),
                       cut.alias("tokens_cut"), (1 - longer_documents / F.col("all_d")).alias("share_within"))


def at_limits(sums: DataFrame, limits: list[int]) -> DataFrame:
    """``documents_cut`` and ``tokens_cut`` for context limits of any length, from the suffix sums."""
    answers = []
    for limit in limits:
        # The next length above the limit has the sums over all documents to be cut.
        above = F.col("length") > limit
        documents = F.min_by(F.when(above, F.col("documents_from")), F.when(above, F.col("length")))
        tokens = F.min_by(F.when(above, F.col("tokens_from")), F.when(above, F.col("length")))
        answers.append(F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            F.coalesce(documents, F.lit(0)).alias("documents_cut"),
            F.coalesce(tokens - limit * documents, F.lit(0)).alias("tokens_cut")))
    return sums.agg(F.array(*answers).alias("a")).select(F.inline("a"))
