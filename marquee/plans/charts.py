"""Chart queries: snapshots, history, and reports over them.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; functions that must persist state write below the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import chart_patterns, chart_stats, exit_risk, history_log, scd2, snapshots as snaps
from marquee.session import run_dir, state_dir
from marquee.sources import chart_files
from marquee.sources.tables import read_table

AS_OF_DEFAULT = dt.date(2024, 6, 3)
SNAPSHOT_DAY_DEFAULT = dt.date(2024, 12, 23)


def charts(spark: SparkSession, root: str) -> DataFrame:
    """The landed chart rows."""
    return read_table(spark, root, "rental_charts")


def snapshots_of(spark: SparkSession, root: str) -> DataFrame:
    """Chart snapshots (latest capture per store and run date, one row per product)."""
    return snaps.chart_snapshots(charts(spark, root))


def staged(spark: SparkSession, name: str):
    """A stage that writes a frame once below a fresh run folder and reads it back."""
    def stage(df: DataFrame) -> DataFrame:
        path = run_dir(spark, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return stage


def history_from(spark: SparkSession, snapshot_rows: DataFrame) -> DataFrame:
    """The history of ``snapshot_rows`` in one pass, its versions staged before numbering."""
    return scd2.history_from_snapshots(snapshot_rows, stage=staged(spark, "versions"))


def history_of(spark: SparkSession, root: str) -> DataFrame:
    """The chart history rebuilt in one pass from the snapshots."""
    return history_from(spark, snapshots_of(spark, root))


def newest_run_date(spark: SparkSession, root: str) -> dt.date:
    """The latest run date in the chart rows (one scalar)."""
    return charts(spark, root).agg(F.max("run_date")).first()[0]


# ------------------------------------------------------------------ snapshots

def clean_chart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed chart lines; also writes them back as dated files with an ordering column."""
    lines = snaps.clean_chart_lines(charts(spark, root))
    chart_files.write_chart_lines(lines, run_dir(spark, "chart_lines"))
    return lines


def chart_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Latest capture per store and run date, one row per product; stored by run date."""
    out = run_dir(spark, "chart_snapshots")
    rows = snaps.chart_snapshots(charts(spark, root))
    chart_files.write_snapshots(rows, out)
    chart_files.write_rejects(snaps.chart_rejects(charts(spark, root)), out + "/_rejects")
    return chart_files.read_snapshots(spark, out)


def chart_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows of latest captures kept out of the snapshots, with the reason."""
    return snaps.chart_rejects(charts(spark, root))


def previous_snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per store and run date, the store's previous snapshot date and the gap in weeks."""
    return snaps.previous_snapshot_dates(snapshots_of(spark, root))


def snapshot_for_date(spark: SparkSession, root: str,
                      day: dt.date = SNAPSHOT_DAY_DEFAULT) -> DataFrame:
    """One run date's snapshots across stores, read from the stored partition."""
    out = run_dir(spark, "snapshot_for_date")
    rows = charts(spark, root).where(F.col("run_date") == F.lit(day))
    chart_files.write_snapshots(snaps.chart_snapshots(rows), out)
    return chart_files.read_snapshots(spark, out, day)


def chart_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one CSV per store and run date, then read every file back."""
    out = run_dir(spark, "chart_csv")
    rows = snapshots_of(spark, root)
    chart_files.write_chart_csv(rows, out)
    return chart_files.read_chart_csv(spark, out)


# ------------------------------------------------------------------ history

def scd2_first_load(spark: SparkSession, root: str) -> DataFrame:
    """Each store's first snapshot as current history rows, stored as the first dated partition."""
    first = scd2.first_load(snapshots_of(spark, root))
    out = run_dir(spark, "chart_history")
    first_day = first.agg(F.min("start_date")).first()[0]
    if first_day is not None:
        scd2.write_partition(first, out, first_day)
        return scd2.read_partition(spark, out, first_day)
    return first


def _stored_snapshots(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Snapshots of ``rows``, written by run date so that each date is read alone."""
    out = run_dir(spark, "history_snapshots")
    chart_files.write_snapshots(snaps.chart_snapshots(rows), out)
    return chart_files.read_snapshots(spark, out)


def history_steps(spark: SparkSession, root: str, state: str | None = None) -> list[history_log.Step]:
    """The stored history of all chart rows, brought up to date."""
    return history_log.advance_history(spark, state or state_dir(spark, "chart_history"),
                                       _stored_snapshots(spark, charts(spark, root)))


def chart_history_backfill(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Rebuild the whole history, storing what each run date changes.

    The stored dates lie below ``state`` (default: the job's lasting folder).
    A stopped backfill resumes at the next date, and dates whose snapshots
    have not changed since an earlier run are not applied again.
    """
    return history_log.read_history(spark, history_steps(spark, root, state))


def chart_history_rebuild_from(spark: SparkSession, root: str, day: dt.date = AS_OF_DEFAULT,
                               state: str | None = None) -> DataFrame:
    """The history with all run dates from ``day`` on rebuilt after late captures.

    Earlier dates stay as they were stored from the captures that had arrived
    by the end of their own day, keys included; late captures of those dates
    change nothing.
    """
    state = state or state_dir(spark, "chart_history")
    rows = charts(spark, root)
    next_midnight = F.date_add("run_date", 1).cast(rows.schema["captured_at"].dataType)
    on_time = rows.where((F.col("run_date") < F.lit(day)) & (F.col("captured_at") < next_midnight))
    kept = history_log.advance_history(spark, state, _stored_snapshots(spark, on_time))
    later = rows.where(F.col("run_date") >= F.lit(day))
    steps = history_log.advance_history(spark, state, _stored_snapshots(spark, later), after=kept)
    return history_log.read_history(spark, steps)


def history_as_of(spark: SparkSession, root: str, day: dt.date = AS_OF_DEFAULT) -> DataFrame:
    """The whole history as it stood after run date ``day``, keys and open ends as then."""
    return history_from(spark, snaps.chart_snapshots(
        charts(spark, root).where(F.col("run_date") <= F.lit(day))))


def _before_latest(spark: SparkSession, root: str):
    """The newest run date, the history of all earlier snapshots and the newest snapshot."""
    snapshot_rows = snapshots_of(spark, root)
    newest = newest_run_date(spark, root)
    earlier = snapshot_rows.where(F.col("run_date") < F.lit(newest))
    latest = snapshot_rows.where(F.col("run_date") == F.lit(newest)).select(
        "store_id", "product_id", "title", "ordering")
    return newest, earlier, latest


def scd2_classify(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the newest run date's chart keys against the history of earlier dates."""
    _, earlier, latest = _before_latest(spark, root)
    pairs = scd2.classify(history_from(spark, earlier), latest)
    return pairs.select("store_id", "product_id", "action", "old_title", "new_title",
                        "old_ordering", "new_ordering")


def scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the newest run date into the history stored as of the date before it."""
    newest, earlier, latest = _before_latest(spark, root)
    out = run_dir(spark, "chart_history")
    stored_day = earlier.agg(F.max("run_date")).first()[0]
    if stored_day is not None:
        scd2.write_partition(history_from(spark, earlier), out, stored_day)
    return scd2.merge_stored(spark, out, latest, newest, allow_empty=True)


def current_chart(spark: SparkSession, root: str) -> DataFrame:
    """Each store's chart as it stands now: the current history rows."""
    return scd2.current_rows(history_of(spark, root)).select(
        "store_id", "product_id", "rental_id", "title", "ordering", "start_date")


def chart_as_of(spark: SparkSession, root: str, day: dt.date = AS_OF_DEFAULT) -> DataFrame:
    """Each store's chart as it stood on ``day``, from the versioned history."""
    return scd2.as_of(history_of(spark, root), day).select(
        "store_id", "product_id", "rental_id", "title", "ordering")


def history_invariants_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the type-2 laws in the rebuilt history, one row per rule."""
    rows = snapshots_of(spark, root)
    return scd2.invariant_violations(history_from(spark, rows), rows)


# ------------------------------------------------------------------ reports

def rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Each product's move between a store's consecutive snapshots."""
    return chart_stats.rank_movement(snapshots_of(spark, root))


def chart_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per store and run date: products new, dropped, up, down or unchanged, and lines."""
    return chart_stats.chart_churn(chart_stats.rank_movement(snapshots_of(spark, root)))


def title_rank_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per store and product: its rank on each snapshot date and the change between them."""
    return chart_stats.title_rank_trend(snapshots_of(spark, root))


def weeks_on_chart(spark: SparkSession, root: str) -> DataFrame:
    """Per store and product: snapshots, best rank, first and last date, runs."""
    return chart_stats.weeks_on_chart(snapshots_of(spark, root))


def title_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and product: stores charting it, best rank and titles shown."""
    return chart_stats.title_reach(snapshots_of(spark, root))


def late_captures(spark: SparkSession, root: str) -> DataFrame:
    """Per store and run date: captures, first and last capture time, delay in hours."""
    return chart_stats.late_captures(charts(spark, root))


def stale_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose latest snapshot is older than the newest run date, with their current rows."""
    rows = snapshots_of(spark, root)
    current = scd2.current_rows(history_from(spark, rows))
    return chart_stats.stale_stores(newest_run_date(spark, root), rows, current)


# ------------------------------------------------------------------ patterns

# Least share of all charts that must hold both titles of a pair.
PAIR_SUPPORT = 0.01
# Total rank distance that a further level must save.
SHIFT_PENALTY = 40
EXIT_RISK_SINCE = dt.date(2024, 7, 1)


def titles_charting_together(spark: SparkSession, root: str, support: float = PAIR_SUPPORT) -> DataFrame:
    """Pairs of titles that share charts, with how much more often than chance they do."""
    rows = staged(spark, "titles_charting_together")(snapshots_of(spark, root))
    return chart_patterns.charting_together(rows, support)


def rank_shift_dates(spark: SparkSession, root: str, penalty: int = SHIFT_PENALTY) -> DataFrame:
    """Dates on which a title's rank on a store's chart moved to a lasting new level."""
    return chart_patterns.rank_shifts(snapshots_of(spark, root), penalty)


def chart_exit_risk(spark: SparkSession, root: str, since: dt.date = EXIT_RISK_SINCE) -> DataFrame:
    """How likely each title charting from ``since`` on is gone from the store's next chart."""
    return exit_risk.exit_risk(staged(spark, "chart_exit_risk")(snapshots_of(spark, root)), since)


# ------------------------------------------------------------------ approximate

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
TOP_TITLES = 100


def approx_distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, a sketch estimate of the distinct products charting anywhere."""
    rows = charts(spark, root).where(F.col("product_id").isNotNull())
    return rows.groupBy("run_date").agg(
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("titles"))


def approx_top_titles(spark: SparkSession, root: str, k: int = TOP_TITLES) -> DataFrame:
    """The k products that fill the most snapshot lines.

    Counting is a partially aggregated group-by (one small map-side combine
    per task), and the top k is taken per partition before the final merge,
    so the count is exact at no more cost than a sketch.
    """
    counts = snapshots_of(spark, root).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(k)


SPANS = (4, 13, 52)


def reach_over_weeks(spark: SparkSession, root: str, weeks: tuple[int, ...] = SPANS) -> DataFrame:
    """Estimate of the distinct products that charted anywhere in the weeks up to each run date.

    Stores one sketch per store and run date; every span is answered from the sketches.
    """
    path = f"{run_dir(spark, 'chart_sketches')}/sketches"
    chart_stats.product_sketches(charts(spark, root)).write.parquet(path)
    return chart_stats.reach_over_weeks(spark.read.parquet(path), weeks)
