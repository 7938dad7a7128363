"""Results that involve timestamps do not depend on the session time zone."""

from __future__ import annotations

from marquee.plans import charts, pages, resolution


def test_timestamps_are_read_as_stored(spark, data_dir):
    root = str(data_dir / "sf0.01")
    runs = (resolution.new_synopses, charts.late_captures, pages.latest_responses)
    before = [sorted(map(tuple, q(spark, root).collect())) for q in runs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [sorted(map(tuple, q(spark, root).collect())) for q in runs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
