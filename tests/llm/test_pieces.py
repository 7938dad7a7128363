"""Encoding by the table of prefixes against the sentencepiece library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from marquee.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(" ▁_-.,aehinstT01\n\t", max_size=60),
                 st.lists(st.sampled_from(["the", "  ", " ", "ing", "<s>", "</s>", "<0x41>", "<unk>", "é", "语", "😀", "\x00",
                                           "ations", ",", "__", "\n\n", "'s", "https://", "1999"])).map("".join)))
def test_equals_the_library(library, text):
    encoder = pieces.piece_encoder(PATH)
    packed = encoder.encode(text)
    assert ids(packed) == library.encode(text)
    assert encoder.decode(packed) == library.decode(library.encode(text))


def test_repeats_and_long_words(library):
    encoder = pieces.piece_encoder(PATH)
    for text in ("a" * 4001, " " * 999, "_" * 1000 + "x", "thethe" * 500, "-=" * 700, "=" * 777 + "\n" * 9):
        assert ids(encoder.encode(text)) == library.encode(text)


def test_forgetting_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    encoder = pieces.PieceEncoder(PATH)
    text = "Some words, some more words, and the same words again."
    assert ids(encoder.encode(text)) == library.encode(text)


def test_columns_encode_and_decode_whole_texts(spark, odd_documents, odd_texts, library):
    found = odd_documents.withColumn("ids", pieces.piece_ids(odd_documents["text"], PATH))
    rows = found.select("doc_id", "ids", pieces.text_of_ids(found["ids"], PATH).alias("back")).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        want = library.encode(odd_texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert ids(row["ids"]) == want
        assert row["back"] == library.decode(want)
    bare = odd_documents.where("doc_id = 9").select(pieces.piece_ids(odd_documents["text"], PATH, ends=False))
    assert ids(bare.first()[0]) == library.encode(odd_texts[9])
    empty = odd_documents.limit(0).select(pieces.piece_ids(odd_documents["text"], PATH))
    assert empty.collect() == []
