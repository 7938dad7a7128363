"""Sources and sinks: gzip TSV dumps, chart CSV round trips, dated partitions."""

from __future__ import annotations

import datetime as dt
import gzip

from marquee.sources import catalog


def test_tsv_dump_reads_without_quoting(spark, tmp_path):
    # Made-up dump rows: a stray quote, doubled quotes, a missing-value marker
    # in every column and vote counts above the 16-bit range.
    lines = [
        "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear"
        "\truntimeMinutes\tgenres",
        'tt0000001\tmovie\t"Quoted\tUnbalanced\t0\t2001\t\\N\t90\tDrama',
        'tt0000002\tmovie\tSay ""Hi""\tSay ""Hi""\t1\t\\N\t\\N\tlong\tComedy,Drama',
        "\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N",
    ]
    path = tmp_path / "title.basics.tsv.gz"
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    raw = catalog.read_dump_tsv(spark, str(path), "title_basics")
    got = [tuple(r) for r in catalog.conform_titles(raw).collect()]
    assert got == [
        ("tt0000001", "movie", '"Quoted', "Unbalanced", False, 2001, None, 90, ["Drama"]),
        ("tt0000002", "movie", 'Say ""Hi""', 'Say ""Hi""', True, None, None, None,
         ["Comedy", "Drama"]),
        (None, None, None, None, None, None, None, None, None),
    ]

    ratings = tmp_path / "title.ratings.tsv"
    ratings.write_text("tconst\taverageRating\tnumVotes\ntt1\t7.5\t3000000\ntt2\t\\N\tmany\n",
                       encoding="utf-8")
    got = [tuple(r) for r in catalog.conform_title_ratings(
        catalog.read_dump_tsv(spark, str(ratings), "title_ratings")).collect()]
    assert got == [("tt1", 7.5, 3000000), ("tt2", None, None)]


def test_crew_unpivot(spark):
    # Made-up crew rows: repeats, empty items, missing markers.
    raw = spark.createDataFrame(
        [("tt1", "nm1,nm2,,nm1", "nm2"), ("tt2", "\\N", ""), ("tt3", "nm3", "\\N")],
        "tconst string, directors string, writers string")
    got = sorted(tuple(r) for r in catalog.conform_crew(raw).collect())
    assert got == [("tt1", "director", "nm1"), ("tt1", "director", "nm2"),
                   ("tt1", "writer", "nm2"), ("tt3", "director", "nm3")]


def test_characters_must_be_a_json_string_array(spark):
    # Made-up credits with valid and broken character lists.
    raw = spark.createDataFrame(
        [("tt1", "1", "nm1", "actor", "\\N", '["The \\"Voice\\"", "Ünïcode"]'),
         ("tt1", "2", "nm2", "actor", "\\N", "[1, 2]"),
         ("tt1", "3", "nm3", "actor", "\\N", "not json"),
         ("tt1", "x", "nm4", "self", "\\N", "[]")],
        "tconst string, ordering string, nconst string, category string, job string, "
        "characters string")
    got = [(r.ordering, r.characters) for r in catalog.conform_principals(raw).collect()]
    assert got == [(1, ['The "Voice"', "Ünïcode"]), (2, None), (3, None), (None, [])]


CSV_SCHEMA = "store_id bigint, run_date date, ordering int, title string, year int"


def test_dump_folder_ingest(spark, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    for name, cols in catalog.DUMP_COLUMNS.items():
        # Made-up single-row dumps.
        with gzip.open(folder / catalog.DUMP_FILES[name], "wt", encoding="utf-8") as f:
            f.write("\t".join(cols) + "\n" + "\t".join(["\\N"] * len(cols)) + "\n")
    raw = catalog.read_dump_folder(spark, str(folder))
    paths = catalog.ingest(raw, str(tmp_path / "out"))
    counts = {t: spark.read.parquet(p).count() for t, p in paths.items()}
    assert counts == {"titles": 1, "people": 1, "principals": 1, "title_ratings": 1,
                      "crew": 0, "akas": 1}


def test_catalog_rerun_replaces_tables(spark, data_dir, tmp_path):
    from marquee.plans.catalog import read_dump
    from marquee.sources.tables import CATALOG_DUMPS
    root = str(data_dir / "sf0.001")
    raw = {d: read_dump(spark, root, d) for d in CATALOG_DUMPS}
    out = str(tmp_path / "catalog")
    first = {t: spark.read.parquet(p).count() for t, p in catalog.ingest(raw, out).items()}
    again = {t: spark.read.parquet(p).count() for t, p in catalog.ingest(raw, out).items()}
    assert first == again
    assert first["titles"] == raw["title_basics"].count()
    assert first["akas"] == raw["title_akas"].count()


def test_stored_dumps_keep_every_row_and_text(spark, tmp_path):
    """Made-up dumps with an unbalanced quote, an empty field and a missing one."""
    for name, file in catalog.DUMP_FILES.items():
        columns = catalog.DUMP_COLUMNS[name]
        rows = [columns, ['"é'] + [""] * (len(columns) - 1), ["x "] + ["\\N"] * (len(columns) - 1)]
        with gzip.open(tmp_path / file, "wt", encoding="utf-8", newline="") as out:
            out.writelines("\t".join(row) + "\n" for row in rows)
    for _ in range(2):  # a second run replaces the tables
        found = {(r["table"], r["column"]): tuple(r)[2:]
                 for r in catalog.store_dumps(spark, str(tmp_path), str(tmp_path / "tables")).collect()}
    assert len(found) == sum(map(len, catalog.DUMP_COLUMNS.values()))
    assert found["title.crew", "tconst"] == (2, 0, 0, 4)
    assert found["title.crew", "writers"] == (2, 1, 1, 0)
