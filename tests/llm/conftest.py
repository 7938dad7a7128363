"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, id string, print string, value string, digest string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Texts made up for the tests: nulls, empties, copies, near copies and one very long text."""
    base = words(1, 400)
    near = [*base[:200], "changed", *base[201:]]
    return [None, "", " \t\n", None, " ".join(base), " ".join(base), " ".join(near),
            " ".join(base).upper(), "one", "One two", "ÉTÉ été", " ".join(words(2, 60_000)),
            "  spaced   out  ", " no break em", "1234 5678", "naïve café – déjà vu", "x" * 5000]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts as documents, with extra columns whose names operators also use."""
    rows = [(k, t, "en", "i", "p", "v", "d") for k, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def folder(tmp_path) -> str:
    return str(tmp_path / "work")
