"""Ids put together from remembered words equal those of whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm.tokens import encoder

PIECES = [" ", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", " ", "​", "́", "the", "don't", "'S",
          "été", "ÉTÉ", "İ", "Σ", "42", "...", "<|endoftext|>", "中文", "🙂", "a",
          "Straße", "naïve", "word.", "end.\nNext", "x_y", "?!", "&&", "ª", "ŉ", "K", "e\u0301"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_equals_plain_encoding(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True

    @settings(max_examples=600, deadline=None)
    @given(st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=12).map("".join))
    def check(text):
        found = np.frombuffer(encoder(path).encode(text), "<u4").tolist()
        assert found == plain.encode(text, add_special_tokens=False).ids

    check()
    assert encoder(path).encode(None) == b""
