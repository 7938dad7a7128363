"""Dense surrogate keys without a global sort.

A global ``row_number()`` without a partition collapses every row into one
task.  ``surrogate_keys`` instead numbers rows inside order-preserving buckets
in parallel and adds each bucket's offset: the total size of all buckets that
sort before it.  Buckets may be nested (a date, then a rank band, then a rank);
offsets are summed level by level, each level a window partitioned by its
parent bucket, so only the coarsest level's distinct values (dates, leading
letters) are ever ordered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def bucket_offsets(counts: DataFrame, bnames: list[str], size: str) -> DataFrame:
    """Per bucket, the total ``size`` of all buckets before it in bucket order.

    Level k sums the sizes of the level-k groups that precede a bucket's own
    group within their common parent; the offset is the sum over levels.
    """
    out = counts.select(*bnames)
    total = F.lit(0).cast("bigint")
    for k in range(len(bnames)):
        prefix, own = bnames[:k], bnames[k]
        sizes = counts.groupBy(*prefix, own).agg(F.sum(size).alias("__s"))
        earlier = Window.partitionBy(*prefix).orderBy(F.col(own).asc_nulls_first()).rowsBetween(
            Window.unboundedPreceding, -1)
        level = sizes.select(*prefix, own,
                             F.coalesce(F.sum("__s").over(earlier), F.lit(0)).alias(f"__o{k}"))
        keys = prefix + [own]
        out = out.join(level, [out[c].eqNullSafe(level[c]) for c in keys]).select(
            *[out[c] for c in bnames], *[out[f"__o{j}"] for j in range(k)], level[f"__o{k}"])
        total = total + F.col(f"__o{k}")
    return out.select(*bnames, total.alias("__off"))


def surrogate_keys(df: DataFrame, name: str, order_by: Sequence[str | Column],
                   bucket_by: Sequence[str | Column], start: int | Column = 1) -> DataFrame:
    """Add ``name``: dense keys from ``start`` in the total order ``order_by``.

    ``bucket_by`` are expressions that never decrease along ``order_by``, from
    coarse to fine (a date, a rank band, a text prefix); null buckets must
    sort first.  They decide how rows spread over tasks: rows are numbered
    within the finest bucket, and only the coarsest level's distinct values
    are ordered as a whole.  ``order_by`` must be total so that recomputation
    after a lost executor gives the same keys.
    """
    buckets = [b.alias(f"__b{i}") for i, b in enumerate(_as_cols(bucket_by))]
    bnames = [f"__b{i}" for i in range(len(buckets))]
    staged = df.select("*", *buckets)
    counts = staged.groupBy(*bnames).agg(F.count(F.lit(1)).alias("__n"))
    # A bucket's offset travels as a row of its own that comes first in it, so rows are dealt and sorted once.
    marked = staged.unionByName(bucket_offsets(counts, bnames, "__n"), allowMissingColumns=True)
    within = Window.partitionBy(*bnames).orderBy(F.col("__off").asc_nulls_last(), *_as_cols(order_by))
    numbered = marked.withColumn("__rn", F.row_number().over(within) - 1).withColumn("__before", F.max("__off").over(within))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.where("__off is null").select(
        *df.columns, (F.col("__rn") + F.col("__before") - 1 + start_col).cast("bigint").alias(name))


def rank_band(c: str | Column, width: int = 1024) -> Column:
    """A coarse band of a rank, to nest rank buckets under (ranks ``width`` wide)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col / F.lit(width))
