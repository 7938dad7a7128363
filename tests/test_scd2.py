"""Type-2 history: the worked example, the fold against the one-pass rebuild, guards."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators import history_log, scd2
from marquee.operators.snapshots import chart_snapshots
from marquee.sources.tables import read_table

D = dt.date
OPEN = "9999-12-31"
SNAP_SCHEMA = "store_id bigint, run_date date, product_id bigint, title string, ordering int"


def snaps(spark, rows):
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def history_rows(df):
    return sorted((r.rental_id, r.product_id, r.title, r.ordering, r.is_current,
                   r.start_date.isoformat(), r.end_date.isoformat())
                  for r in df.collect())


def fold(spark, rows, root):
    """Merge every date of ``rows`` that is not stored yet, one after the other."""
    stored = scd2.stored_dates(spark, root)
    for day in sorted({r.run_date for r in rows.collect()} - set(stored)):
        snapshot = rows.where(F.col("run_date") == F.lit(day)).select("store_id", "product_id", "title", "ordering")
        merged = scd2.merge_stored(spark, root, snapshot, day)
    return merged


# Made-up charts: three weeks of one store; the third follows a missed week.
# Product 904 stands for a title known only by a fallback id.
WORKED_CHART = [
    (1, D(2024, 1, 1), 1, "Alpha", 1), (1, D(2024, 1, 1), 2, "Beta", 2),
    (1, D(2024, 1, 1), 3, "Gamma", 3),
    (1, D(2024, 1, 8), 1, "Alpha", 1), (1, D(2024, 1, 8), 3, "Gamma", 2),
    (1, D(2024, 1, 8), 904, "Delta", 3),
    (1, D(2024, 1, 22), 1, "Alpha Redux", 1), (1, D(2024, 1, 22), 3, "Gamma", 2),
    (1, D(2024, 1, 22), 2, "Beta", 3),
]

WORKED_HISTORY = [
    (1, 1, "Alpha", 1, False, "2024-01-01", "2024-01-21"),
    (2, 2, "Beta", 2, False, "2024-01-01", "2024-01-07"),
    (3, 3, "Gamma", 3, False, "2024-01-01", "2024-01-07"),
    (4, 3, "Gamma", 2, True, "2024-01-08", OPEN),
    (5, 904, "Delta", 3, False, "2024-01-08", "2024-01-21"),
    (6, 1, "Alpha Redux", 1, True, "2024-01-22", OPEN),
    (7, 2, "Beta", 3, True, "2024-01-22", OPEN),
]


def test_worked_example_one_pass(spark):
    got = scd2.history_from_snapshots(snaps(spark, WORKED_CHART))
    assert history_rows(got) == WORKED_HISTORY


def test_worked_example_fold(spark, tmp_path):
    got = fold(spark, snaps(spark, WORKED_CHART), str(tmp_path / "h"))
    assert history_rows(got) == WORKED_HISTORY


def test_fold_resumes_after_stop(spark, tmp_path):
    root = str(tmp_path / "h")
    rows = snaps(spark, WORKED_CHART)
    first_two = rows.where(F.col("run_date") < F.lit(D(2024, 1, 22)))
    fold(spark, first_two, root)
    assert scd2.stored_dates(spark, root) == [D(2024, 1, 1), D(2024, 1, 8)]
    got = fold(spark, rows, root)
    assert history_rows(got) == WORKED_HISTORY


def test_rerun_of_a_date_is_identical(spark, tmp_path):
    root = str(tmp_path / "h")
    rows = snaps(spark, WORKED_CHART)
    fold(spark, rows, root)
    last = rows.where(F.col("run_date") == F.lit(D(2024, 1, 22))).select(
        "store_id", "product_id", "title", "ordering")
    again = scd2.merge_stored(spark, root, last, D(2024, 1, 22))
    assert history_rows(again) == WORKED_HISTORY


def test_older_date_and_empty_snapshot_are_refused(spark, tmp_path):
    root = str(tmp_path / "h")
    rows = snaps(spark, WORKED_CHART)
    fold(spark, rows, root)
    older = rows.where(F.col("run_date") == F.lit(D(2024, 1, 8))).select(
        "store_id", "product_id", "title", "ordering")
    with pytest.raises(ValueError):
        scd2.merge_stored(spark, root, older, D(2024, 1, 8))
    empty = older.limit(0)
    with pytest.raises(ValueError):
        scd2.merge_stored(spark, root, empty, D(2024, 1, 29))
    # Only stores with a snapshot on the date take part, so an allowed empty
    # snapshot leaves the history as it was.
    allowed = scd2.merge_stored(spark, root, empty, D(2024, 1, 29), allow_empty=True)
    assert history_rows(allowed) == WORKED_HISTORY


def test_classify_labels(spark):
    rows = snaps(spark, WORKED_CHART)
    history = scd2.history_from_snapshots(rows.where(F.col("run_date") < F.lit(D(2024, 1, 22))))
    latest = rows.where(F.col("run_date") == F.lit(D(2024, 1, 22)))
    got = {(r.product_id, r.action) for r in scd2.classify(history, latest).collect()}
    assert got == {(1, "UPSERT"), (3, "NOACTION"), (904, "NOTCURRENT"), (2, "INSERT")}


def test_null_title_is_tracked_null_safely(spark):
    # Made-up rows: a title missing for two weeks, then named.
    rows = snaps(spark, [(7, D(2024, 1, 1), 5, None, 1), (7, D(2024, 1, 8), 5, None, 1),
                         (7, D(2024, 1, 15), 5, "Named", 1)])
    got = history_rows(scd2.history_from_snapshots(rows))
    assert got == [(1, 5, None, 1, False, "2024-01-01", "2024-01-14"),
                   (2, 5, "Named", 1, True, "2024-01-15", OPEN)]


def test_one_pass_equals_fold_on_chart_data(spark, data_dir, tmp_path):
    rows = chart_snapshots(read_table(spark, str(data_dir / "sf0.001"), "rental_charts"))
    one_pass = scd2.history_from_snapshots(rows)
    small = rows.where(F.col("run_date") >= F.lit(D(2024, 9, 1)))
    folded = fold(spark, small, str(tmp_path / "h"))
    assert history_rows(folded) == history_rows(scd2.history_from_snapshots(small))
    audit = {r.rule: r.violations for r in scd2.invariant_violations(one_pass, rows).collect()}
    assert audit and all(v == 0 for v in audit.values())


def test_invariant_audit_counts_planted_violations(spark):
    # Made-up history with one violation of each law planted.
    schema = ("rental_id bigint, store_id bigint, product_id bigint, title string, "
              "ordering int, is_current boolean, start_date date, end_date date")
    bad = spark.createDataFrame([
        (1, 1, 10, "A", 1, True, D(2024, 1, 1), D(9999, 12, 31)),
        (1, 1, 10, "A", 2, True, D(2024, 1, 5), D(9999, 12, 31)),
        (3, 1, 11, "B", 3, True, D(2024, 1, 1), D(2024, 1, 7)),
    ], schema)
    latest = snaps(spark, [(1, D(2024, 1, 8), 10, "A", 2)])
    got = {r.rule: r.violations for r in scd2.invariant_violations(bad, latest).collect()}
    assert got == {"one_current_per_key": 1, "no_overlap": 1, "current_iff_open": 1,
                   "current_equals_latest_snapshot": 2, "unique_rental_id": 1}


# Random weekly charts: a few stores, skipped weeks, products that leave and return.
chart_rows = st.lists(
    st.tuples(st.integers(1, 2), st.integers(0, 5), st.integers(1, 4),
              st.sampled_from(["A", "B", None]), st.integers(1, 3)),
    min_size=1, max_size=25)


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(chart_rows)
def test_one_pass_equals_in_memory_fold(spark, raw):
    seen, rows = set(), []
    for store, week, product, title, ordering in raw:
        if (store, week, product) in seen:
            continue
        seen.add((store, week, product))
        rows.append((store, D(2024, 1, 1) + dt.timedelta(weeks=week), product, title, ordering))
    df = snaps(spark, rows)
    history = scd2.empty_history(spark)
    for day in sorted({r[1] for r in rows}):
        snap = df.where(F.col("run_date") == F.lit(day)).select(
            "store_id", "product_id", "title", "ordering")
        merged = scd2.merge(history, snap, day, scd2.next_key(history))
        history = spark.createDataFrame(merged.collect(), scd2.HISTORY_SCHEMA)
    assert history_rows(scd2.history_from_snapshots(df)) == history_rows(history)


def few_weeks(spark, data_dir):
    rows = chart_snapshots(read_table(spark, str(data_dir / "sf0.001"), "rental_charts"))
    return rows.where("run_date < '2023-03-15'")


def test_stopped_backfill_resumes_at_the_next_date(spark, data_dir, tmp_path):
    rows, root = few_weeks(spark, data_dir), str(tmp_path / "log")
    stopped = history_log.advance_history(spark, root, rows.where("run_date < '2023-02-10'"), dates_at_once=1)
    # Made-up crash: the run stopped before the last date was complete.
    (Path(stopped[-1].folder).parents[1] / "_SUCCESS").unlink()
    steps = history_log.advance_history(spark, root, rows)
    assert [s.checksum for s in steps[:len(stopped)]] == [s.checksum for s in stopped]
    assert [s.folder.split("write=")[1] for s in steps[:len(stopped) - 1]] == [
        s.folder.split("write=")[1] for s in stopped[:-1]]
    assert "write=" in steps[-1].folder and steps[len(stopped) - 1].folder != stopped[-1].folder
    assert history_rows(history_log.read_history(spark, steps)) == history_rows(
        scd2.history_from_snapshots(rows))
    again = history_log.advance_history(spark, root, rows)
    assert history_rows(history_log.read_history(spark, again)) == history_rows(
        scd2.history_from_snapshots(rows))
    assert len(list(Path(root).glob("write=*"))) == len(stopped) + 1


@pytest.mark.parametrize("dates_at_once", [1, 2, 5, 99])
def test_any_number_of_dates_at_once_gives_the_same_history(spark, data_dir, tmp_path, monkeypatch, dates_at_once):
    monkeypatch.setattr(history_log, "OPEN_SET_AFTER", 3)
    rows = few_weeks(spark, data_dir)
    steps = history_log.advance_history(spark, str(tmp_path), rows, dates_at_once=dates_at_once)
    assert any(s.has_open_set for s in steps)
    for k in (4, len(steps)):  # after any date, the history is what a run up to that date gives
        assert history_rows(history_log.read_history(spark, steps[:k])) == history_rows(
            scd2.history_from_snapshots(rows.where(F.col("run_date") <= F.lit(steps[k - 1].day))))


def test_a_new_date_reads_and_writes_only_what_it_needs(spark, tmp_path):
    # Made-up charts: fifty products, of which one changes its title in the last week.
    root = str(tmp_path / "log")
    weeks = [D(2024, 1, 1) + dt.timedelta(weeks=k) for k in range(4)]
    rows = snaps(spark, [(1, w, p, "new" if (p, w) == (7, weeks[3]) else "old", p) for w in weeks for p in range(1, 51)])
    before = history_log.advance_history(spark, root, rows.where(F.col("run_date") < F.lit(weeks[3])))
    files = {f: f.stat().st_mtime_ns for f in Path(root).rglob("*.parquet")}
    steps = history_log.advance_history(spark, root, rows)
    assert files == {f: f.stat().st_mtime_ns for f in files}
    written = spark.read.parquet(steps[-1].folder).groupBy("change").count().collect()
    assert {r["change"]: r["count"] for r in written} == {"begun": 1, "closed": 1, "applied": 1}
    # With a stored open set, the changes before it are not read again.
    monthly = [*before[:2], history_log.Step(before[2].day, before[2].checksum, before[2].folder, True)]
    read = {f.split("as_of=")[1][:10] for f in history_log.open_versions(spark, monthly).inputFiles()}
    assert read <= {before[2].day.isoformat()}


def test_late_capture_leads_to_new_steps_from_its_date(spark, data_dir, tmp_path):
    rows, root, late = few_weeks(spark, data_dir), str(tmp_path / "log"), D(2023, 2, 13)
    store = rows.where(F.col("run_date") == F.lit(late)).select("store_id").first()[0]
    missing = rows.where(~((F.col("run_date") == F.lit(late)) & (F.col("store_id") == store)))
    before = history_log.advance_history(spark, root, missing)
    after = history_log.advance_history(spark, root, rows)
    for old, new in zip(before, after, strict=True):
        assert (old.checksum == new.checksum) == (old.day < late)
    for steps, want in ((before, missing), (after, rows)):
        assert history_rows(history_log.read_history(spark, steps)) == history_rows(
            scd2.history_from_snapshots(want))


def test_rebuild_keeps_earlier_versions_and_their_keys(spark, tmp_path):
    # Made-up charts of one store; the capture of 8 January arrives a week late.
    day = [D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 15)]
    on_time = snaps(spark, [(1, day[0], 10, "A", 1), (1, day[0], 11, "B", 2)])
    kept = history_log.advance_history(spark, str(tmp_path), on_time)
    later = snaps(spark, [(1, day[2], 10, "A", 1), (1, day[2], 12, "C", 2)])
    steps = history_log.advance_history(spark, str(tmp_path), later, after=kept)
    got = {tuple(r) for r in history_log.read_history(spark, steps).collect()}
    assert got == {(1, 1, 10, "A", 1, True, day[0], scd2.OPEN_END),
                   (2, 1, 11, "B", 2, False, day[0], D(2024, 1, 14)),
                   (3, 1, 12, "C", 2, True, day[2], scd2.OPEN_END)}
