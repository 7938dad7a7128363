"""Language profiles: worked distances, held-out accuracy and odd texts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from marquee.llm import language_id
from marquee.sources.tables import read_table
from .conftest import words


def test_ngram_counts_equal_a_plain_count():
    padded = " été ab ab "
    plain = Counter(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    del plain[" "]
    grams, counts = language_id.ngram_counts("ÉTÉ, ab; 12 ab!")

    def text(gram):
        codes = [gram >> s & 0x1FFFFF for s in (42, 21, 0)]
        return "".join(chr(c) for c in codes if c)

    assert {text(int(g)): int(n) for g, n in zip(grams, counts)} == plain


def plain_profile(texts, size):
    """The most frequent n-grams of some texts, equally frequent ones by their characters."""
    counts: Counter = Counter()
    for text in texts:
        padded = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
        counts.update(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    del counts[" "]
    # Shorter n-grams come first among equally frequent ones.
    return sorted(counts, key=lambda g: (-counts[g], len(g), g))[:size]


def test_profiles_and_distances_equal_a_plain_version(spark):
    size = 40
    texts = {f"l{k}": [" ".join(words(10 * k + j, 25)) for j in range(3)] for k in range(4)}
    rows = [(t, k) for k, own in texts.items() for t in own]
    found = language_id.learn(spark.createDataFrame(rows, "text string, lang string"), size=size)
    plain = {k: plain_profile(own, size) for k, own in texts.items()}
    for text in [t for own in texts.values() for t in own] + [" ".join(words(k, 12)) for k in range(500, 520)] + ["a", "zz é"]:
        own = plain_profile([text], size)
        apart = {k: sum(abs(p.index(g) - i) if g in p else size for i, g in enumerate(own)) for k, p in plain.items()}
        nearest = min(apart, key=lambda k: (apart[k], k))
        language, score = found.predict(text)
        assert language == nearest and abs(score - (1 - apart[nearest] / (size * len(own)))) < 1e-12


def test_blocks_of_a_long_text_add_up(monkeypatch):
    text = "the quick brown fox " * 500
    whole = dict(zip(*map(list, language_id.ngram_counts(text))))
    monkeypatch.setattr(language_id, "BLOCK", 4000)
    parts = dict(zip(*map(list, language_id.ngram_counts(text))))
    assert whole.keys() == parts.keys()
    # Only n-grams across a block's edge may be missed.
    assert sum(whole.values()) - sum(parts.values()) <= 3 * (len(text) // 4000 + 1)


def test_held_out_documents_are_recognised(spark, data_dir):
    docs = read_table(spark, str(data_dir / "sf0.01"), "documents")
    apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = language_id.learn(docs.where(~apart))
    scored = docs.where(apart).select(
        "lang", language_id.language(F.col("text"), profiles)["language"].alias("found"))
    assert scored.agg(F.avg((F.col("lang") == F.col("found")).cast("int"))).first()[0] > 0.97


def test_copies_of_a_text_count_once(spark):
    texts = {f"l{k}": " ".join(words(k, 30)) for k in range(20)}
    copies = spark.createDataFrame([(t, k) for k, t in texts.items() for _ in range(50)], "text string, lang string")
    profiles = language_id.learn(copies, documents=5)
    assert profiles.languages == sorted(texts)
    rare = [(" ".join(words(100 + k, 30)), "l0") for k in range(4)]
    mixed = language_id.learn(copies.where("lang = 'l0'").union(spark.createDataFrame(rare, copies.schema)), documents=5)
    once = language_id.learn(spark.createDataFrame([(texts["l0"], "l0"), *rare], copies.schema), documents=5)
    assert all(mixed.predict(t) == once.predict(t) for t, _ in rare)


def test_odd_texts_and_missing_labels(odd_documents, spark):
    profiles = language_id.learn(odd_documents)
    found = {r["doc_id"]: r["l"] for r in odd_documents.select(
        "doc_id", language_id.language(F.col("text"), profiles).alias("l")).collect()}
    assert {k for k, v in found.items() if v["language"] == "und"} == {0, 1, 2, 3, 14}
    assert all(0 <= v["score"] <= 1 for v in found.values())
    nothing = language_id.learn(odd_documents.limit(0))
    assert nothing.predict("text") == ("und", 0.0)
