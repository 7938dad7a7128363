"""Histogram answers against sums over the single lengths."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from marquee.llm import length_histogram as h


def test_suffix_sums_answer_every_limit(spark, monkeypatch):
    monkeypatch.setattr(h, "BLOCK", 16)
    rng = random.Random(2)
    lengths = [rng.choice([0, 3, 15, 16, 17, rng.randint(0, 300)]) for _ in range(500)]
    table = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "length long, documents long")
    sums = h.with_suffix_sums(table).cache()
    for r in sums.collect():
        n = r["length"]
        assert r["documents_from"] == sum(x >= n for x in lengths)
        assert r["tokens_from"] == sum(x for x in lengths if x >= n)
        assert r["documents_cut"] == sum(x > n for x in lengths)
        assert r["tokens_kept"] == sum(min(x, n) for x in lengths)
        assert r["tokens_cut"] == sum(max(x - n, 0) for x in lengths)
        assert abs(r["share_within"] - sum(x <= n for x in lengths) / len(lengths)) < 1e-12
    limits = [0, 1, 16, 100, 299, 5000]
    assert [tuple(r) for r in h.at_limits(sums, limits).collect()] == [
        (n, sum(x > n for x in lengths), sum(max(x - n, 0) for x in lengths)) for n in limits]


def test_every_document_counts(odd_documents, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    lengths = [len(plain.encode(t or "", add_special_tokens=False).ids) for t in odd_texts]
    found = {r["length"]: r["documents"] for r in h.length_histogram(odd_documents, path).collect()}
    assert found == {n: lengths.count(n) for n in lengths}
    assert h.with_suffix_sums(h.length_histogram(odd_documents.limit(0), path)).collect() == []
