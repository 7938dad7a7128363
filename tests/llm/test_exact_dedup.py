"""Exact duplicates against grouping by whole text, also under clashing digests."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.llm import exact_dedup


def expected(texts):
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[t or ""].append(k)
    return {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}


def weak(text):
    """A digest of two bits, so that many different texts clash."""
    return F.unhex(F.hex(F.length(text) % 4))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, weak])
def test_equal_texts_keep_the_largest_id(odd_documents, odd_texts, folder, digest):
    rows = exact_dedup.deduplicate(odd_documents, folder, digest=digest).collect()
    assert len(rows) == len(odd_texts)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows} == expected(odd_texts)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, weak])
def test_ids_may_repeat_with_other_texts_or_be_missing(spark, folder, digest):
    # "A" and "B" are as long as each other, and so clash under the weak digest.
    rows = [(5, "A"), (5, "B"), (6, "A"), (7, "B"), (None, "A"), (None, "CC"), (None, "DD"), (8, None), (8, None)]
    found = exact_dedup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string"), folder, digest=digest)
    assert sorted((tuple(r)[0:1] + tuple(r)[2:] for r in found.collect()), key=str) == sorted([
        (5, 6, 3, False), (5, 7, 2, False), (6, 6, 3, True), (7, 7, 2, True), (None, 6, 3, False),
        (None, None, 1, True), (None, None, 1, True), (8, 8, 2, True), (8, 8, 2, True)], key=str)


def test_state_continues_with_what_arrived_since(spark, folder):
    arrivals, state = f"{folder}/arrivals", f"{folder}/state"

    def arrive(rows):
        (spark.createDataFrame(rows, "digest binary, id long, place string")
         .write.mode("append").parquet(arrivals))
        found = exact_dedup.remember(spark, arrivals, state)
        return {bytes(r["digest"]): (r["keep"], r["place"], r["copies"]) for r in found.collect()}

    assert arrive([(b"a", 1, "one"), (b"b", 2, "one")]) == {b"a": (1, "one", 1), b"b": (2, "one", 1)}
    assert arrive([(b"a", 5, "two"), (b"b", 0, "two"), (b"c", 3, "two")]) == {
        b"a": (5, "two", 2), b"b": (2, "one", 2), b"c": (3, "two", 1)}


def test_empty_table(odd_documents, folder):
    assert exact_dedup.deduplicate(odd_documents.limit(0), folder).collect() == []
