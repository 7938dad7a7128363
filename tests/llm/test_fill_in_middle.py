"""Fill-in-the-middle texts against a plain version, and the way back."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm import fill_in_middle as f

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text: str, percent: int, suffix_first: int) -> tuple:
    """One document's row, unit by unit."""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    units = UNIT.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in f.MARKS) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text("ab \t\n é\x1f", max_size=60), st.integers(1, 70))
def test_units_end_where_single_matches_do(text, stretch):
    ends = [m.end() for m in UNIT.finditer(text)]
    assert f.unit_ends(text) == ends
    before, f.STRETCH = f.STRETCH, stretch
    try:
        assert f.unit_ends(text) == ends
    finally:
        f.STRETCH = before


@pytest.mark.parametrize("percent, suffix_first", [(50, 80), (100, 50), (100, 100), (0, 80)])
def test_equals_the_plain_version_and_restores_the_text(spark, odd_texts, percent, suffix_first):
    texts = [*odd_texts, "has <M> inside", "< P> <", "<", "M> x <S", "𝒳 𝒴 𝒵 emoji 👩‍👧", *map(str, range(60))]
    rows = [(k, t, "o") for k, t in enumerate(texts)] + [(None, "no id here", "o"), (3, "id 3 again", "o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = f.fill_in_middle(docs, percent=percent, suffix_first_percent=suffix_first)
    found = made.select("*", f.original_text(made["output"], made["form"]).alias("restored")).collect()
    want = {plainly(k, t or "", percent, suffix_first): t or "" for k, t, _ in rows}
    assert {tuple(r)[:-1]: r["restored"] for r in found} == want
    assert len(found) == len(rows)


def test_empty_table(odd_documents):
    assert f.fill_in_middle(odd_documents.limit(0)).collect() == []


@pytest.mark.parametrize("marks", [("<P>", "<P", "<M>"), ("aba", "b", "c"), ("ab", "bc", "d"), ("aa", "b", "c"), ("", "b", "c")])
def test_marks_that_can_overlap_are_refused(odd_documents, marks):
    with pytest.raises(ValueError, match="overlap"):
        f.fill_in_middle(odd_documents, marks=marks)
