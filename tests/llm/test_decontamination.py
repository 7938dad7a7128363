"""Benchmark items in documents against an exhaustive edit-distance search."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import decontamination as d
from .conftest import words


def plain_edits(item, text):
    """Fewest edits between an item and any run of words, by the textbook table."""
    above = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(above)


def edited(found, edits, rng):
    found = list(found)
    for _ in range(edits):
        at = rng.randrange(len(found))
        change = rng.choice("idr")
        found[at:at + (change != "i")] = [] if change == "d" else ["edit"]
    return found


def test_nearest_end_equals_the_textbook_table():
    rng = random.Random(5)
    for _ in range(300):
        item = rng.choices("abcd", k=rng.randint(1, 12))
        text = rng.choices("abcde", k=rng.randint(0, 30))
        assert d.nearest_end(item, text)[0] == min(plain_edits(item, text), len(item))


def test_texts_shorter_than_a_run_hold_no_item():
    item = words(3, 20)
    finder = d.ItemFinder([" ".join(item)])
    assert [finder.find([" ".join(item[:n])]) for n in range(5)] == [[[]]] * 5


def test_short_items_are_found_word_for_word():
    finder = d.ItemFinder(["Who wrote Hamlet?", "Yes", "?!"])
    texts = ["they asked who wrote hamlet, and why", "who really wrote hamlet", "yes"]
    assert [[h[:3] for h in hits] for hits in finder.find(texts)] == [[(0, 0, 3)], [], [(1, 0, 1)]]


def test_items_in_scripts_without_spaces_are_found_inside_sentences():
    item = "水在标准大气压下的沸点是多少摄氏度"
    finder = d.ItemFinder([item])
    texts = [f"老师问{item}然后等待回答", f"老师问{item.replace('多少', '几')}然后等待回答", "老师问今天的天气怎么样"]
    assert [[h[:2] for h in hits] for hits in finder.find(texts)] == [[(0, 0)], [(0, 2)], []]
    (_, _, _, start, end), = finder.find(texts[:1])[0]
    assert texts[0][start:end] == item


def test_leaks_with_edits_are_found_and_clean_texts_left_alone():
    rng = random.Random(9)
    items = [words(100 + k, rng.randint(8, 60)) for k in range(60)]
    texts, planted = [], []
    for k in range(300):
        text, item = words(1000 + k, 300), rng.choice([None, *range(60)])
        if item is not None:
            at, edits = rng.randrange(300), rng.randint(0, len(items[item]) // 6)
            text[at:at] = edited(items[item], edits, rng)
        texts.append(" ".join(text))
        planted.append(item)
    finder = d.ItemFinder([" ".join(i).upper() for i in items])
    found = finder.find(texts)
    missed = 0
    for text, item, hits in zip(texts, planted, found):
        assert {h[0] for h in hits} <= {item}
        missed += item is not None and not hits
        for k, edits, n, start, end in hits:
            assert edits == plain_edits(items[k], text.split()) and n == len(items[k])
            assert plain_edits(items[k], text[start:end].split()) == edits
    assert not missed


@pytest.mark.parametrize("length", [5, 10, 15, 20, 30, 59, 150])
@pytest.mark.parametrize("place", ["first", "middle", "last", "spread"])
def test_nine_in_ten_items_are_found_wherever_their_edits_fall(length, place):
    items = [words(100 + k, length) for k in range(100)]
    edits = length // 5
    first = {"first": 0, "middle": (length - edits) // 2, "last": length - edits}.get(place)
    rng = random.Random(3)
    at = rng.sample(range(length), edits) if first is None else range(first, first + edits)
    finder = d.ItemFinder([" ".join(i) for i in items])
    for changed in ("", "edit"):  # left out, or reworded
        quotes = [" ".join(changed if k in at else w for k, w in enumerate(i)) for i in items]
        inside = [" ".join([*words(1000 + k, 80), q, *words(2000 + k, 80)]) for k, q in enumerate(quotes)]
        for texts in (inside, quotes):
            found = [[h[:3] for h in hits] for hits in finder.find(texts)]
            for k, hits in enumerate(found):  # a word around the quote may happen to be one that was changed
                assert not hits or hits == [(k, edits, length)] or hits == [
                    (k, plain_edits(items[k], texts[k].split()), length)]
            assert sum(map(bool, found)) >= 90


@pytest.mark.parametrize("length", [1, 2, 3, 7, 24, 25, 61])
def test_unchanged_items_are_never_missed(length):
    items = [[*words(k, length - 1), f"end{k}"] for k in range(300)]
    finder = d.ItemFinder([" ".join(i) for i in items])
    found = finder.find([" ".join([*words(1000 + k, k % 30), *i]) for k, i in enumerate(items)])
    assert all((k, 0, length) in [h[:3] for h in hits] for k, hits in enumerate(found))


def test_a_shared_opening_adds_no_comparisons(monkeypatch):
    compared = []
    monkeypatch.setattr(d, "nearest_end", lambda item, *_, **__: compared.append(item) or (len(item), 0))
    finder = d.ItemFinder(["which of the following " + " ".join(words(k, 20)) for k in range(1000)])
    finder.find(["which of the following " + " ".join(words(5000 + k, 60)) for k in range(100)])
    assert len(compared) < 100


def test_walks_begin_only_near_rare_words_and_miss_nothing(monkeypatch):
    walked, rng, plain = [], random.Random(4), d._walked
    items = [[w for rare in words(k, 15) for w in (rng.choice(["the", "of", "and"]), rare)] for k in range(30)]
    texts = [rng.choices(["the", "of", "and"], k=500) for _ in items]
    for text, item in zip(texts, items):
        text[rng.randrange(500):0] = edited(item, 3, rng)
    finder = d.ItemFinder([" ".join(i) for i in items])
    texts = [" ".join(t) for t in texts]
    monkeypatch.setattr(d, "_walked", lambda bits, places, steps: walked.append(len(places)) or plain(bits, places, steps))
    found = finder.find(texts)
    assert sum(walked) < d.WALKS * 30 * 530 / 3
    monkeypatch.setattr(finder, "_promising", lambda text: d.np.arange(len(text)))
    assert found == finder.find(texts) and all(found)


@pytest.mark.parametrize("part", [d.WORDS_AT_ONCE, 30])
def test_odd_texts_and_items(spark, odd_documents, odd_texts, folder, monkeypatch, part):
    monkeypatch.setattr(d, "WORDS_AT_ONCE", part)
    base = words(1, 400)
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one"), (4, " ".join(base[20:50])),
                                   (5, " ".join(base[20:50])), (None, " ".join(words(2, 60_000)[-25:]))],
                                  "item_id long, text string")
    found = d.with_items_found(odd_documents, items, folder)
    rows = found.select("doc.doc_id", F.explode("found").alias("h")).collect()
    assert {(r["doc_id"], r["h"]["item"]) for r in rows} == {
        (k, i) for k in (4, 5, 6, 7) for i in (4, 5)} | {(11, None)} | {
        (k, 3) for k, text in enumerate(odd_texts) if "one" in (text or "").lower().split()}
    none = d.with_items_found(odd_documents, items.limit(0), folder).select(F.size("found").alias("n"))
    assert {r["n"] for r in none.collect()} == {0}
