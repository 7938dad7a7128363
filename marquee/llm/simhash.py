"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Two fingerprints at most ``d`` bits apart both lie within ``d / 2`` bits of a
value between them.  Every fingerprint therefore emits all values within half
the distance, and fingerprints that meet at a value are neighbours by
construction.  At most a ball's worth of different fingerprints can meet at
one value, so no group grows with the data however many copies a text has.

A ball holds about two thousand values.  Fingerprints that provably have no
neighbour are sorted out first: of two neighbours' halves, one pair differs
in at most ``d / 2`` bits, so they meet in a far smaller ball around a half.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.components import connected_components
from marquee.llm.shared import written

SEED = 42
# Shingles hashed at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; zero without words.

    Letters A-Z are lower-cased, words end at ASCII white space, and repeated
    shingles count each time.  A text of fewer words than a shingle is one.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, k, None) for k in range(min(shingle, len(words)))))
    total, ones = 0, np.zeros(64, np.int64)
    while hashes := [xxhash.xxh64_digest(x, SEED) for x in map(b" ".join, islice(runs, BLOCK))]:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """Column of SimHash fingerprints of a text column."""
    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return of(text)


def ball(bits: int, radius: int) -> list[int]:
    """All signed 64-bit masks with at most ``radius`` of the lowest ``bits`` bits set."""
    masks = [sum(1 << b for b in flips) for n in range(radius + 1)
             for flips in combinations(range(bits), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spread(prints: DataFrame) -> DataFrame:
    """``prints`` over all partitions of a shuffle, as each row is about to become many."""
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "print")


def _with_possible_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Fingerprints that meet a neighbour, or several others, in a ball around one of their halves.

    A fingerprint meets a value once, so one value never draws more than a
    sixty-sixth of the rows (at a distance of 4).
    """
    masks = F.array(*map(F.lit, ball(32, -(-(distance // 2) // 2))))
    upper, lower = F.shiftrightunsigned("print", 32), F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))
    halves = F.explode(F.array(upper, lower.bitwiseOR(F.lit(1 << 32)))).alias("half")
    near = (_spread(prints).select("print", halves).select("print", "half", F.explode(masks).alias("mask"))
            .select("print", F.col("half").bitwiseXOR(F.col("mask")).alias("value")))
    meeting = Window.partitionBy("value").orderBy("print")
    others = near.select("print", *(step("print", n).over(meeting).alias(f"{step.__name__}{n}")
                                    for step in (F.lag, F.lead) for n in (1, 2)))
    close = [F.bit_count(F.col("print").bitwiseXOR(F.col(c))) <= distance for c in ("lag1", "lead1")]
    several = F.col("lag2").isNotNull() | F.col("lead2").isNotNull() | (
        F.col("lag1").isNotNull() & F.col("lead1").isNotNull())
    return others.where(close[0] | close[1] | several).select("print").distinct()


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all pairs of different fingerprints at most ``distance`` bits apart.

    ``prints`` holds different fingerprints in column ``print``; ``distance``
    is even.  Of the fingerprints that meet at one value each is linked to the
    next, which connects them all.  Returns ``high`` and ``low``.
    """
    if distance < 2 or distance % 2:
        raise ValueError("the distance must be an even number of bits, 2 at least")
    masks = F.array(*map(F.lit, ball(64, distance // 2)))
    near = (_spread(prints).select("print", F.explode(masks).alias("mask"))
            .select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("value")))
    before = F.lag("print").over(Window.partitionBy("value").orderBy("print"))
    return (near.select(F.col("print").alias("high"), before.alias("low"))
            .where("low IS NOT NULL").distinct()
            .where(F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= distance))


def near_duplicates(docs: DataFrame, folder: str, id_column: str = "doc_id",
                    text_column: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Every row's id with its ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id reachable over
    links.  Null texts count as empty; texts without words share fingerprint
    zero and are linked like others.  Repeated rows return repeated rows; a
    null id never names a component that has other ids.  An empty table gives
    an empty result.  Intermediate tables go below ``folder``.
    """
    marked = written(docs.select(F.col(id_column).alias("id"),
                                 fingerprint(F.col(text_column), shingle).alias("print")),
                     f"{folder}/fingerprints")
    groups = marked.groupBy("print").agg(F.min("id").alias("first"))
    candidates = written(_with_possible_neighbours(groups.select("print"), distance),
                         f"{folder}/candidates")
    roots = connected_components(linked_fingerprints(candidates, distance), f"{folder}/links")
    rooted = (groups.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    # Written first, so that Spark can split the join where one component has very many fingerprints.
    smallest = written(rooted.groupBy("root").agg(F.min("first").alias("component")), f"{folder}/components")
    named = rooted.join(smallest, "root").select("print", "component")
    return marked.join(named, "print").select(
        F.col("id").alias(id_column), F.col("print").alias("fingerprint"),
        F.col("component").alias("component_id"))
