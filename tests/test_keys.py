"""Dense keys numbered per bucket equal a global row_number, however rows are spread."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.keys import rank_band, surrogate_keys


def rows_by_key(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[-1])


def test_bucketed_keys_equal_global_numbering(spark):
    # Made-up rows: repeated leading text, nulls sorted first, many partitions.
    rows = [(f"{p}{i:03d}" if i % 7 else None, i % 5) for p in ("THE ", "A ", "Z") for i in range(60)]
    df = spark.createDataFrame(rows, "title string, n int").repartition(13)
    order = [F.col("title").asc_nulls_first(), "n"]
    want = df.withColumn("k", F.row_number().over(Window.orderBy(*order)) + 4)
    for buckets in ([F.substring("title", 1, 3)],
                    [F.substring("title", 1, 1), F.substring("title", 1, 3)],
                    [F.substring("title", 1, 1), F.substring("title", 1, 2), "title"]):
        got = surrogate_keys(df, "k", order_by=order, bucket_by=buckets, start=5)
        assert rows_by_key(got) == rows_by_key(want)


def test_nested_rank_buckets(spark):
    # Made-up rows: three dates, ranks on both sides of a band edge.
    rows = [(d, r, s) for d in range(3) for r in (1, 2, 1500, 3000) for s in range(4)]
    df = spark.createDataFrame(rows, "d int, r int, s int").repartition(7)
    order = ["d", "r", "s"]
    got = surrogate_keys(df, "k", order_by=order, bucket_by=["d", rank_band("r"), "r"])
    want = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    assert rows_by_key(got) == rows_by_key(want)


def test_rows_are_numbered_once(spark):
    df = spark.range(100).select("id", (F.col("id") % 5).alias("b"))
    plan = surrogate_keys(df, "k", order_by=["b", "id"], bucket_by=["b"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("row_number()") == 1
