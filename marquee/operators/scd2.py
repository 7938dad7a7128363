"""Type-2 history of ranked charts.

Three ways to the same history, all giving the same rows and keys:

* ``history_from_snapshots`` rebuilds it in one pass.  A version starts where
  a key is present and was absent from, or different in, its chart's previous
  snapshot; it ends the day before the chart's next snapshot after its last
  unchanged appearance.  That needs one shuffle by key (every key holds at most
  one row per snapshot date) plus the key numbering, instead of one job per
  week.
* ``history_log.advance_history`` stores what each run date changes, so a
  backfill resumes after its last date and a late capture rebuilds from its own.
* ``merge`` applies one run date to a stored history, the way a weekly job
  does (keep, insert, retire, expire and replace); ``merge_stored`` reads and
  writes dated partitions.

All follow the same rules: validity dates are inclusive, an open version ends
on 9999-12-31, a chart that misses a week keeps its rows open, a key that
leaves and returns gets a new version, and new versions take keys above every
existing key in the order (start_date, ordering, chart, key).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.keys import rank_band, surrogate_keys
from marquee.operators.snapshots import snapshot_dates

OPEN_END = dt.date(9999, 12, 31)
SCOPE = ("store_id",)
KEY = ("product_id",)
TRACKED = ("title", "ordering")
HISTORY_COLUMNS = ["rental_id", "store_id", "product_id", "title", "ordering", "is_current",
                   "start_date", "end_date"]

HISTORY_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("ordering", T.IntegerType()),
    T.StructField("is_current", T.BooleanType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])


def _open_end() -> Column:
    return F.lit(OPEN_END)


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def number_versions(versions: DataFrame, start: int = 1,
                    scope: Sequence[str] = SCOPE, key: Sequence[str] = KEY) -> DataFrame:
    """Dense ``rental_id`` in the order start_date, ordering, chart, key."""
    keyed = surrogate_keys(
        versions, "rental_id",
        order_by=["start_date", "ordering", *scope, *key],
        bucket_by=["start_date", "ordering"], start=start)
    return keyed.select(*HISTORY_COLUMNS)


def version_spans(rows: DataFrame, scope: Sequence[str] = SCOPE, key: Sequence[str] = KEY,
                  tracked: Sequence[str] = TRACKED, carry: Sequence[str] = ()) -> DataFrame:
    """Versions of the keys in ``rows`` (one row per chart, key and run date).

    Returns one row per version: keys, tracked columns, start_date, end_date,
    is_current and the ``carry`` columns of the version's first row.  One
    shuffle by key; every key holds at most one row per run date.
    """
    scope, key, tracked, carry = list(scope), list(key), list(tracked), list(carry)
    keys = scope + key
    dates = snapshot_dates(rows, tuple(scope))
    rows = rows.select(*keys, "run_date", *tracked, *carry).join(dates, scope + ["run_date"])
    w = Window.partitionBy(*keys).orderBy("run_date")
    unchanged = F.lit(True)
    for t in tracked:
        unchanged = unchanged & F.lag(t).over(w).eqNullSafe(F.col(t))
    seen_before = F.lag("run_date").over(w)
    starts = rows.withColumn(
        "__start",
        seen_before.isNull() | (seen_before != F.col("previous_date")) | ~unchanged)
    next_starts = F.coalesce(F.lead("__start").over(w), F.lit(True))
    end_if_last = F.when(next_starts,
                         F.coalesce(F.date_sub("next_date", 1), _open_end()))
    marked = starts.withColumn("__end", end_if_last)
    ahead = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    spans = marked.withColumn("end_date", F.first("__end", ignorenulls=True).over(ahead))
    return spans.where("__start").select(
        *keys, *tracked, (F.col("end_date") == _open_end()).alias("is_current"),
        F.col("run_date").alias("start_date"), "end_date", *carry)


def history_from_snapshots(snapshots: DataFrame, scope: Sequence[str] = SCOPE,
                           key: Sequence[str] = KEY, tracked: Sequence[str] = TRACKED,
                           stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The whole type-2 history after folding every snapshot date in order.

    ``snapshots`` holds one row per (chart, key, run_date) with the tracked
    columns, as ``chart_snapshots`` gives it.  ``stage`` may materialise the
    unnumbered versions (write and read back) so that numbering them does not
    recompute the shuffle by key.
    """
    versions = version_spans(snapshots, scope, key, tracked)
    if stage is not None:
        versions = stage(versions)
    return number_versions(versions, 1, scope, key)


def first_load(snapshots: DataFrame, scope: Sequence[str] = SCOPE,
               key: Sequence[str] = KEY) -> DataFrame:
    """Each chart's earliest snapshot as current rows valid until 9999-12-31."""
    scope = list(scope)
    firsts = snapshots.groupBy(*scope).agg(F.min("run_date").alias("run_date"))
    rows = snapshots.join(firsts, scope + ["run_date"], "left_semi")
    versions = rows.select(*scope, *key, "title", "ordering", F.lit(True).alias("is_current"),
                           F.col("run_date").alias("start_date"),
                           _open_end().alias("end_date"))
    return number_versions(versions, 1, scope, key)


def current_rows(history: DataFrame) -> DataFrame:
    """The current (open) versions."""
    return history.where(F.col("is_current"))


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Versions valid on ``day`` (both bounds inclusive)."""
    d = F.lit(day)
    return history.where((F.col("start_date") <= d) & (d <= F.col("end_date")))


def classify(history: DataFrame, snapshot: DataFrame, scope: Sequence[str] = SCOPE,
             key: Sequence[str] = KEY, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Pair current history rows of the charts in ``snapshot`` with its rows, labelled.

    NOACTION: both sides, tracked columns null-safe equal; UPSERT: both sides,
    a tracked column differs; INSERT: snapshot only (re-entries included);
    NOTCURRENT: current history only.  Keeps the old row's id and dates.
    """
    scope, key, tracked = list(scope), list(key), list(tracked)
    keys = scope + key
    charts = snapshot.select(*scope).distinct()
    cur = current_rows(history).join(charts, scope, "left_semi")
    old = cur.select(*keys, *[F.col(t).alias(f"old_{t}") for t in tracked],
                     "rental_id", "start_date", "end_date")
    new = snapshot.select(*keys, *[F.col(t).alias(f"new_{t}") for t in tracked],
                          F.lit(True).alias("__in_new"))
    aligned = old.join(new, keys, "full_outer")
    action = (F.when(F.col("rental_id").isNull(), F.lit("INSERT"))
              .when(F.col("__in_new").isNull(), F.lit("NOTCURRENT"))
              .when(_same(tracked, "old_", "new_"), F.lit("NOACTION"))
              .otherwise(F.lit("UPSERT")))
    return aligned.withColumn("action", action).drop("__in_new")


def merge(history: DataFrame, snapshot: DataFrame, run_date: dt.date, next_id: int,
          scope: Sequence[str] = SCOPE, key: Sequence[str] = KEY,
          tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Apply one run date's snapshot rows to ``history``.

    Closed rows and charts without a snapshot pass through unchanged.  Old
    versions that lose their place end the day before ``run_date``; new
    versions take keys from ``next_id`` upward in the order ordering, chart, key.
    """
    scope, key, tracked = list(scope), list(key), list(tracked)
    keys = scope + key
    charts = snapshot.select(*scope).distinct()
    cur = current_rows(history)
    untouched = history.where(~F.col("is_current")).unionByName(
        cur.join(charts, scope, "left_anti"))
    aligned = classify(history, snapshot, scope, key, tracked)
    d = F.lit(run_date)
    keep = F.col("action") == F.lit("NOACTION")
    old = aligned.where(F.col("rental_id").isNotNull()).select(
        "rental_id", *keys, *[F.col(f"old_{t}").alias(t) for t in tracked],
        keep.alias("is_current"), "start_date",
        F.when(keep, F.col("end_date")).otherwise(F.date_sub(d, 1)).alias("end_date"))
    fresh = aligned.where(F.col("action").isin("INSERT", "UPSERT")).select(
        *keys, *[F.col(f"new_{t}").alias(t) for t in tracked],
        F.lit(True).alias("is_current"), d.alias("start_date"), _open_end().alias("end_date"))
    fresh = surrogate_keys(fresh, "rental_id", order_by=["ordering", *scope, *key],
                           bucket_by=[rank_band("ordering"), "ordering"], start=next_id)
    return (untouched.select(*HISTORY_COLUMNS)
            .unionByName(old.select(*HISTORY_COLUMNS))
            .unionByName(fresh.select(*HISTORY_COLUMNS)))


def next_key(history: DataFrame) -> int:
    """One above the largest stored key (a single scalar reaches the driver)."""
    top = history.agg(F.max("rental_id")).first()[0]
    return 1 if top is None else int(top) + 1


def empty_history(spark: SparkSession) -> DataFrame:
    """An empty history with the stored schema."""
    return spark.createDataFrame([], HISTORY_SCHEMA)


# ---------------------------------------------------------------- persisted fold

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def stored_dates(spark: SparkSession, root: str, column: str = "as_of") -> list[dt.date]:
    """Dates of the complete (committed) partitions below ``root``."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(dt.date.fromisoformat(name.split("=", 1)[1]))
    return sorted(out)


def read_partition(spark: SparkSession, root: str, day: dt.date,
                   column: str = "as_of") -> DataFrame:
    """One stored dated partition."""
    return spark.read.parquet(f"{root.rstrip('/')}/{column}={day.isoformat()}")


def write_partition(df: DataFrame, root: str, day: dt.date, column: str = "as_of") -> None:
    """Write (or replace) the partition of ``day``; other dates are untouched."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{column}={day.isoformat()}")


def merge_stored(spark: SparkSession, history_root: str, snapshot: DataFrame,
                 run_date: dt.date, allow_empty: bool = False,
                 scope: Sequence[str] = SCOPE, key: Sequence[str] = KEY) -> DataFrame:
    """One weekly merge against stored history partitions.

    Reads the newest history stored before ``run_date`` (none: a first load),
    merges the snapshot and writes the result as ``run_date``'s partition; a
    rerun of the same date starts from the same earlier partition, so it gives
    identical output.  The partition being read is never overwritten.
    """
    stored = stored_dates(spark, history_root)
    if stored and run_date < stored[-1]:
        raise ValueError(f"run date {run_date} is older than the newest stored history "
                         f"{stored[-1]}")
    if not allow_empty and snapshot.isEmpty():
        raise ValueError(f"empty snapshot for {run_date}: it would retire every title")
    earlier = [d for d in stored if d < run_date]
    history = (read_partition(spark, history_root, earlier[-1]) if earlier
               else empty_history(spark))
    merged = merge(history, snapshot, run_date, next_key(history), scope, key)
    write_partition(merged.select(*HISTORY_COLUMNS), history_root, run_date)
    return read_partition(spark, history_root, run_date)


# ---------------------------------------------------------------- audit

def invariant_violations(history: DataFrame, snapshots: DataFrame,
                         scope: Sequence[str] = SCOPE, key: Sequence[str] = KEY) -> DataFrame:
    """Count violations of the type-2 laws, one row per rule (all 0 when correct)."""
    scope, key = list(scope), list(key)
    keys = scope + key
    spark = history.sparkSession

    one_current = (history.groupBy(*keys)
                   .agg(F.count_if(F.col("is_current")).alias("n"))
                   .where("n > 1").agg(F.count(F.lit(1)).alias("v")))

    # Overlapping pairs per key without forming pairs: in start order, version j
    # overlaps every earlier version except those that ended before it began.
    events = (history.select(*keys, F.col("start_date").alias("t"), F.lit(0).alias("kind"),
                             F.lit(1).alias("starts"), F.lit(0).alias("ends"))
              .unionByName(history.select(*keys, F.col("end_date").alias("t"),
                                          F.lit(1).alias("kind"), F.lit(0).alias("starts"),
                                          F.lit(1).alias("ends"))))
    ew = Window.partitionBy(*keys).orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, -1)
    overlap = (events.select(
        "kind", "starts",
        F.coalesce(F.sum("starts").over(ew), F.lit(0)).alias("started"),
        F.coalesce(F.sum("ends").over(ew), F.lit(0)).alias("ended"))
        .where("kind = 0").agg(F.coalesce(F.sum(F.col("started") - F.col("ended")),
                                          F.lit(0)).alias("v")))

    open_flag = (history.where(~F.col("is_current").eqNullSafe(F.col("end_date") == _open_end()))
                 .agg(F.count(F.lit(1)).alias("v")))

    latest_day = snapshots.groupBy(*scope).agg(F.max("run_date").alias("run_date"))
    latest = snapshots.join(latest_day, scope + ["run_date"], "left_semi").select(
        *keys, "title", "ordering", F.lit(True).alias("__s"))
    cur = current_rows(history).select(*keys, "title", "ordering", F.lit(True).alias("__h"))
    cmp_cols = keys + ["title", "ordering"]
    diff = (cur.join(latest, [cur[c].eqNullSafe(latest[c]) for c in cmp_cols], "full_outer")
            .where(F.col("__h").isNull() | F.col("__s").isNull())
            .agg(F.count(F.lit(1)).alias("v")))

    dup_ids = (history.groupBy("rental_id").count().where("count > 1")
               .agg(F.count(F.lit(1)).alias("v")))

    parts = [("one_current_per_key", one_current), ("no_overlap", overlap),
             ("current_iff_open", open_flag), ("current_equals_latest_snapshot", diff),
             ("unique_rental_id", dup_ids)]
    out = None
    for rule, frame in parts:
        row = frame.select(F.lit(rule).alias("rule"), F.col("v").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out if out is not None else spark.createDataFrame([], "rule string, violations bigint")
