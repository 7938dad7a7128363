"""Streaming jobs: many small batches, late captures, restarts and replays."""

from __future__ import annotations

import time

import duckdb
import pyarrow.parquet as pq

from marquee.operators import extract, scd2
from marquee.operators.snapshots import chart_snapshots
from marquee.sources.tables import read_table
from marquee.streaming import chart_stream, page_stream, snapshot_stream
from marquee.streaming.common import file_stream


def stage_files(source, folder, order_sql, chunks):
    """Split a landed table into ``chunks`` parquet files, written in ``order_sql`` order."""
    folder.mkdir(parents=True, exist_ok=True)
    table = duckdb.sql(f"SELECT * FROM read_parquet('{source}') ORDER BY {order_sql}").arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    step = max(1, -(-table.num_rows // chunks))
    names = []
    for i in range(chunks):
        part = table.slice(i * step, step)
        if part.num_rows:
            name = folder / f"part-{i:03d}.parquet"
            pq.write_table(part, name)
            names.append(name)
            time.sleep(0.02)
    return names


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_snapshot_stream_in_any_order(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    src = data_dir / "sf0.001" / "rental_charts.parquet"
    # Newest captures first: every later file holds older captures that must not win.
    stage_files(src, tmp_path / "in", "captured_at DESC, store_id, line_no", 7)
    schema = read_table(spark, root, "rental_charts").schema
    stream = file_stream(spark, str(tmp_path / "in"), schema, files_per_batch=2)
    snapshot_stream.land_chart_batches(stream, str(tmp_path / "out"))
    got = snapshot_stream.captured_snapshots(spark, str(tmp_path / "out"))
    want = chart_snapshots(read_table(spark, root, "rental_charts"))
    cols = want.columns
    assert rows(got, cols) == rows(want, cols)


def test_chart_stream_restart_matches_backfill(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    src = data_dir / "sf0.001" / "rental_charts.parquet"
    inbox = tmp_path / "in"
    schema = read_table(spark, root, "rental_charts").schema
    staged = stage_files(src, tmp_path / "all", "captured_at, store_id, line_no", 6)
    inbox.mkdir()
    for name in staged[:3]:
        (inbox / name.name).write_bytes(name.read_bytes())
        time.sleep(0.02)
    out = str(tmp_path / "out")
    chart_stream.merge_chart_stream(
        spark, file_stream(spark, str(inbox), schema, files_per_batch=1), out)
    for name in staged[3:]:
        (inbox / name.name).write_bytes(name.read_bytes())
        time.sleep(0.02)
    # A restart with the same checkpoint picks up only the new files.
    got = chart_stream.merge_chart_stream(
        spark, file_stream(spark, str(inbox), schema, files_per_batch=1), out)
    want = scd2.history_from_snapshots(chart_snapshots(read_table(spark, root, "rental_charts")))
    assert rows(got, scd2.HISTORY_COLUMNS) == rows(want, scd2.HISTORY_COLUMNS)
    # A batch that is processed again changes nothing.
    snapshot_stream.append_captures(spark.read.parquet(str(staged[2])), out)
    again = chart_stream.merge_chart_stream(spark, file_stream(spark, str(inbox), schema), out)
    assert rows(again, scd2.HISTORY_COLUMNS) == rows(want, scd2.HISTORY_COLUMNS)


def test_product_stream_keeps_newest_fetch(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    src = data_dir / "sf0.01" / "web_pages.parquet"
    # Newest fetches arrive first, so older fetches of the same URL come late.
    stage_files(src, tmp_path / "in", "fetched_at DESC, url", 5)
    schema = read_table(spark, root, "web_pages").schema
    got = page_stream.stream_product_details(
        spark, file_stream(spark, str(tmp_path / "in"), schema, files_per_batch=1),
        str(tmp_path / "out"))
    want = extract.product_details(read_table(spark, root, "web_pages"))
    cols = ["url", "product_id", "title", "year", "synopsis"]
    assert rows(got, cols) == rows(want, cols)
