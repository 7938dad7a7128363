"""Distances between people over shared titles against a plain search."""

from __future__ import annotations

from marquee.operators import collaboration
from marquee.plans import catalog


def plain_distances(credits, start):
    titles, people = {}, {}
    for person, title in credits:
        if person is not None and title is not None:
            titles.setdefault(person, set()).add(title)
            people.setdefault(title, set()).add(person)
    found, edge, distance = {start: 0}, {start}, 0
    while edge:
        distance += 1
        edge = {p for e in edge for t in titles.get(e, ()) for p in people[t]} - set(found)
        found |= dict.fromkeys(edge, distance)
    return found


def test_long_chains_loops_and_busy_people(spark, tmp_path):
    # Made-up credits: a chain of 12, a loop back, a person on 300 titles, two people apart from all, repeats and gaps.
    credits = [(f"p{k + d}", f"t{k}") for k in range(12) for d in (0, 1)] + [("p0", "loop"), ("p4", "loop")]
    credits += [("p3", f"b{k}") for k in range(300)] + [(f"q{k}", f"b{k}") for k in range(300)]
    credits += [("x", "apart"), ("y", "apart"), ("z", None), (None, "t1"), (None, "apart")] + credits[:5]
    df = spark.createDataFrame(credits, "name_id string, imdb_id string")
    assert collaboration.busiest_person(df) == "p3"
    reached = collaboration.distances(spark, df, "p0", str(tmp_path / "run"))
    want = plain_distances(credits, "p0")
    assert {tuple(r) for r in reached.collect()} == set(want.items()) and reached.count() == len(want)
    people = spark.createDataFrame([("p0", "Ann"), ("x", "Bo"), ("x", "Bo")], "name_id string, primary_name string")
    rows = {r.name_id: tuple(r)[1:] for r in collaboration.collaboration_distance(df, people, reached).collect()}
    assert rows["p0"] == ("Ann", 0) and rows["x"] == ("Bo", None) and rows["z"] == (None, None) and None not in rows


def test_nobody_is_reached_without_credits(spark, tmp_path):
    none = spark.createDataFrame([], "name_id string, imdb_id string")
    assert collaboration.busiest_person(none) is None
    assert collaboration.distances(spark, none, None, str(tmp_path / "run")).count() == 0


def test_catalog_distances_equal_a_plain_search(spark, data_dir):
    root = str(data_dir / "sf0.001")
    credits = [(r.name_id, r.imdb_id) for r in catalog.conform_principals(spark, root).collect()]
    counts: dict = {}
    for person, title in credits:
        counts.setdefault(person, set()).add(title)
    start = min(counts, key=lambda p: (-len(counts[p]), p))
    want = plain_distances(credits, start)
    found = catalog.collaboration_distance(spark, root).collect()
    assert {r.name_id: r.distance for r in found} == {p: want.get(p) for p in counts} and len(found) == len(counts)
