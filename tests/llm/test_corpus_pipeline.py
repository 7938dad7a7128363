"""Stages of the corpus pipeline on small tables with missing values."""

from __future__ import annotations

import pytest

import corpus_pipeline
from .conftest import words


def test_without_labels_only_texts_without_letters_go(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34 _", None), (3, None, None), (4, "été", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 4}


def test_documents_without_id_are_kept_once(spark):
    a, b, c = (" ".join(words(k, 200)) for k in range(3))
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (None, c), (5, c), (4, c)], "doc_id long, text string")
    equal = corpus_pipeline.one_of_equal_texts(spark, docs, "")
    assert equal.columns == docs.columns
    assert sorted(equal.collect(), key=str) == sorted([(None, a), (None, b), (5, c)], key=str)
    near = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert near.columns == docs.columns
    assert sorted(near.collect(), key=str) == sorted([(None, a), (None, b), (4, c)], key=str)


SCHEMA = "doc_id long, text string, lang string, row string, id string, digest string, item string"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder with a benchmark of one made-up item."""
    folder = str(tmp_path_factory.mktemp("landed"))
    spark.createDataFrame([(1, " ".join(words(50, 30)))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, landed, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), landed).collect() == []


def test_stages_keep_columns_whatever_their_names(spark, landed):
    # Made-up documents: a clean one, its copy, a near copy, one quoting the benchmark, and one without text.
    clean = words(60, 4000)
    texts = {1: clean, 2: clean, 3: [*clean[:150], "other", *clean[151:]], 4: words(61, 90) + words(50, 30) + words(62, 90)}
    docs = spark.createDataFrame([(k, " ".join(t), "en", "r", "i", "d", "t") for k, t in texts.items()]
                                 + [(5, None, None, None, None, None, None)], SCHEMA)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, landed)
        assert docs.columns == ["doc_id", "text", "lang", "row", "id", "digest", "item"]
        rows = docs.collect()
        assert all(tuple(r)[2:] == ("en", "r", "i", "d", "t") for r in rows)
        kept.append({r["doc_id"] for r in rows})
    assert kept == [{1, 2, 3, 4}, {2, 3, 4}, {2, 4}, {2}]
    places = corpus_pipeline.packed(spark, docs, landed).collect()
    assert {r["doc_id"] for r in places} == {2}
