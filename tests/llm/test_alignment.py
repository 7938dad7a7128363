"""Aligned tokens against a plain version that compares every byte range."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from marquee.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def ranges(tokens: list[int], sizes: list[int]) -> list[tuple[int, int, int]]:
    ends = np.cumsum(sizes).tolist()
    return list(zip(tokens, [0, *ends], ends))


def plainly(text: str | None, tokenizer: Tokenizer, model: SentencePieceProcessor) -> tuple[int, int, str, list]:
    """Tokens, groups and links of one text."""
    if not text or "▁" in text:
        return 0, 0, "", []
    a = tokenizer.encode(f" {text}", add_special_tokens=False)
    piece = [alignment.byte_alphabet()[c] for token in a.tokens for c in token]
    assert bytes(piece).decode() == f" {text}" == decoders.ByteLevel().decode(a.tokens)
    b_tokens = model.encode(text, out_type=str)
    a = ranges(a.ids, list(map(len, a.tokens)))
    b = ranges(model.encode(text), [1 if t.startswith("<0x") else len(t.replace("▁", " ").encode()) for t in b_tokens])
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = ";".join("|".join(",".join(str(k) for k, s, e in side if begin <= s and e <= end) for side in (a, b))
                      for begin, end in zip([0, *cuts], cuts))
    links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
    return len(a), len(b), groups, links


@pytest.fixture(scope="module")
def texts(odd_texts) -> list:
    # The very long text is left out here: comparing all ranges takes the square of its length.
    return [t for t in odd_texts if len(t or "") < 10_000] + [
        "▁ is a piece's space", "has <|endoftext|> and <s> in it", "語 and 😀😀", "don't  stop\n\nnow", " " * 40, "\x00", "aaaa" * 99]


@pytest.mark.parametrize("run", [512, 3])
def test_equals_the_plain_version(spark, texts, folder, monkeypatch, run):
    monkeypatch.setattr(alignment, "RUN", run)
    tokenizer, model = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    want = [plainly(t, tokenizer, model) for t in texts]
    here = alignment._align(texts, alignment.vocabularies(A, B))
    assert list(zip(here["n_a"], here["n_b"], here["groups"])) == [w[:3] for w in want]
    places, often, ends = alignment.document_links(here["links"], here["often"])
    for k, (begin, end) in enumerate(zip([0, *ends], ends)):
        named = [divmod(p, 1 << 32) for p in here["pairs"][places[begin:end]].tolist()]
        assert dict(zip(named, often[begin:end])) == Counter(want[k][3])
    if run != 512:
        return  # Spark's Python workers would not know of the shorter runs

    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, block int")
    found = alignment.link_counts(alignment.aligned_blocks(docs.repartition(4), A, B), folder).collect()
    counts = Counter(link for *_, links in want for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(found) == len(texts)
    for row in found:
        n_a, n_b, groups, links = want[row["id"]]
        assert tuple(row)[1:] == (
            n_a, n_b, len(groups.split(";")) if groups else 0, groups, len(links),
            sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links))


def test_long_texts_and_repeated_ids(spark, odd_texts, folder):
    long = max(filter(None, odd_texts), key=len)
    docs = spark.createDataFrame([(None, long), (1, long), (1, None)], "doc_id long, text string")
    rows = alignment.link_counts(alignment.aligned_blocks(docs.coalesce(1), A, B), folder).orderBy("n_a").collect()
    assert [r["id"] for r in rows][:1] == [1] and rows[0]["n_links"] == 0
    assert rows[1][1:] == rows[2][1:] and {rows[1]["id"], rows[2]["id"]} == {None, 1}
    assert rows[1]["n_links"] == rows[1]["n_a"] + rows[1]["n_b"] - rows[1]["n_groups"]


def test_tables_without_tokens(odd_documents, folder):
    empty = alignment.aligned_blocks(odd_documents.limit(0), A, B)
    assert alignment.link_counts(empty, f"{folder}/none").collect() == []
    rows = alignment.link_counts(alignment.aligned_blocks(odd_documents.where("doc_id < 2"), A, B), folder).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, "", 0, 0, 0)] * 2
