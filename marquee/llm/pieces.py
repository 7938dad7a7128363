"""SentencePiece encoding by a table of prefixes, and decoding.

A model of merged pieces splits every text in one way only, and the beginning
of a text that ends with one of its tokens is split just as it is alone.  So
each prefix has one last token: the piece ending there that the last token of
the prefix before it bears as a neighbour.  An automaton lists the pieces that
end at each character, a test of the two neighbours picks the right one, and
the tokens are read off the table from the end.

Two pieces bear each other if merging their joined text ends in these two.
"""

from __future__ import annotations

import functools
import re
import string
import sys
from array import array

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in pieces
# Words and neighbours kept per Python worker (about 250 bytes each), and the longest word kept.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 40


class _Neighbours(dict):
    """Whether two pieces stay next to each other, tried out when first asked for.

    With nothing on the left it tells whether a piece is ever made at all.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text, merged pair by pair: the best score first, then the leftmost."""
        parts = list(text)
        while True:
            scores = [self._scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                return parts
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = stay = self.merged("".join(pair)) == [piece for piece in pair if piece]
        return stay


class _Ids(dict):
    """Packed ids of each token; characters without a piece are spelled in bytes."""

    def __missing__(self, character: str) -> bytes:
        return b"".join(self[b] for b in character.encode())


class PieceEncoder(dict):
    """Encodes texts by one model file; as a mapping, the ids of each word.

    For models of merged pieces that spell unknown characters in bytes and
    have no pieces of fixed text.
    """

    def __init__(self, path: str):
        self.processor = processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.vocab_size())
        spelled = [k for k in ids if processor.IsByte(k)]
        if len(spelled) != 256 or any(map(processor.IsUnused, ids)):
            raise ValueError(f"{path} has no piece for every byte, or pieces out of use")
        pieces = {processor.IdToPiece(k): k for k in ids
                  if not (processor.IsByte(k) or processor.IsControl(k) or processor.IsUnknown(k))}
        self._ids = _Ids({token: k.to_bytes(4, "little") for token, k in [*enumerate(spelled), *pieces.items()]})
        self._stay = _Neighbours({piece: processor.GetScore(k) for piece, k in pieces.items()})
        self._endings = ahocorasick.Automaton()
        for piece in pieces:
            self._endings.add_word(piece, (piece, len(piece)))
        self._endings.make_automaton()
        # Where no piece goes on, words can be encoded one by one: before spaces,
        # around line feeds, and before punctuation that follows letters.
        joined = {(a, b) for piece in pieces for a, b in zip(piece, piece[1:])}
        if any(b == SPACE != a for a, b in joined):
            self._words = re.compile(".+", re.DOTALL)
        elif any("\n" in pair for pair in joined):
            self._words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        else:
            self._words = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")
        after_letters = {b for a, b in joined if a.isalpha()}
        marks = re.escape("".join(sorted(set(string.punctuation) - after_letters)))
        self._marked = re.compile(rf"({SPACE}*[^\W\d_]+)([{marks}]+)" if marks else "(?!)")

    def tokens(self, word: str) -> list[str]:
        """The tokens of a normalised text; characters without a piece stand alone."""
        last = ["", *word]  # of each prefix; a single character unless a piece proves right
        found, stay = -1, self._stay
        for end, (piece, size) in self._endings.iter(word):
            if end > found and stay[last[end + 1 - size], piece]:
                last[end + 1] = piece
                found = end  # no other piece is right here
        tokens, end = [], len(word)
        while end:
            token = last[end]
            tokens.append(token)
            end -= len(token)
        return tokens[::-1]

    def __missing__(self, word: str) -> bytes:
        if marked := self._marked.fullmatch(word):
            return self[marked[1]] + self[marked[2]]
        packed = b"".join(map(self._ids.__getitem__, self.tokens(word)))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self._words.findall(self.processor.Normalize(text))))

    def decode(self, ids: bytes) -> str:
        """The text of such ids; begin and end ids have none."""
        numbers = array("I", ids)
        if sys.byteorder == "big":
            numbers.byteswap()
        return self.processor.Decode(numbers.tolist())


@functools.lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for one model file, which keeps its words between tasks."""
    return PieceEncoder(path)


def piece_ids(text: Column, model: str, ends: bool = True) -> Column:
    """Ids of each whole text by the ``model`` file, as little-endian unsigned 32-bit integers.

    With ``ends`` the model's begin and end ids stand around them.  Null texts
    count as empty.  A control piece's name in a text is ordinary text.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = piece_encoder(model)
        first, last = (getattr(encoder.processor, name)().to_bytes(4, "little") if ends else b""
                       for name in ("bos_id", "eos_id"))
        return pd.Series([first + encoder.encode(text) + last for text in texts], dtype=object)

    return encode(text)


def text_of_ids(ids: Column, model: str) -> Column:
    """The text that ids in such form decode to; null ids give an empty text."""
    @F.pandas_udf("string")
    def decode(batch: pd.Series) -> pd.Series:
        encoder = piece_encoder(model)
        return pd.Series([encoder.decode(one or b"") for one in batch], dtype=object)

    return decode(ids)
