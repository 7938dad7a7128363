"""Token ids of whole texts, with a memory of the words met before.

A tokenizer spends most of its time on words it has already split.  Words are
therefore encoded once per Python worker and looked up afterwards, wherever
the tokenizer treats the words of a text apart from each other.
"""

from __future__ import annotations

import functools
import re
import string
import sys
from array import array

from tokenizers import Tokenizer

# Words kept per Python worker (about 250 bytes each) and the longest one kept.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 40


class _OddSpacing(Exception):
    """A text whose white space is more than single spaces and line feeds between words."""


class _Words(dict):
    """Ids of each word after ``prefix``, encoded when first asked for."""

    def __init__(self, encoder: TextEncoder, prefix: str, spaces_count: bool):
        self._encoder, self._prefix, self._spaces_count = encoder, prefix, spaces_count
        self._most = REMEMBERED_WORDS // 2 if spaces_count else REMEMBERED_WORDS  # half each for first and later words

    def __missing__(self, word: str) -> bytes:
        encoder = self._encoder
        simple = encoder.simple_word.fullmatch(word)
        if simple and simple[2]:
            ids = self[simple[1]] + encoder.first[simple[2]]
        elif simple:
            ids = encoder.of_letters(self._prefix, word)
        elif "\n" in word and encoder.line_feed is not None:
            line, *lines = word.split("\n")
            return encoder.line_feed.join([self[line], *map(encoder.first.__getitem__, lines)])
        elif self._spaces_count and (not word or word[0].isspace() or word[-1].isspace()):
            raise _OddSpacing
        else:
            ids = encoder.plain(self._prefix + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= self._most:
                self.clear()
            self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    ids = array("I", ids)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


class TextEncoder:
    """Encodes texts by one tokenizer file; a control token's name in a text is ordinary text.

    What the tokenizer does at spaces, line feeds, letters and punctuation is
    found by trying it when the file is loaded; whatever it treats in another
    way than expected is encoded as a whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        pieces = self._pieces
        # Either white space is dropped, or a single space belongs to the word after it.
        self._dropped = pieces("a b") == pieces("a") + pieces("b")
        self._joined = pieces("a b") == pieces("a") + pieces(" b") and not self._dropped
        apart = pieces("a\nb") == pieces("a") + pieces("\n") + pieces("b")
        self.line_feed = self.plain("\n") if apart else None
        self._prefixes = {"": "", " ": pieces(" a")[0].removesuffix(pieces("a")[0]) if self._joined else ""}
        self._letters, marks = self._letters_and_marks()
        self.simple_word = re.compile(f"([{''.join(map(chr, self._letters))}]+)([{re.escape(marks)}]*)"
                                      if self._letters and marks else "(?!)")
        self.first = _Words(self, "", self._joined)
        self._later = _Words(self, " ", True) if self._joined else self.first

    def _letters_and_marks(self) -> tuple[dict[int, str], str]:
        """Latin letters, each with its form in the model's alphabet, and the punctuation that ends a word.

        Only letters that have the same form in every word, and punctuation
        that never belongs to the letters before it.
        """
        pieces, a = self._pieces, self._pieces("a")
        letters = {}
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            form = pieces(letter)
            if len(form) == 1 and pieces(f"a{letter}a") == [a[0] + form[0] + a[0]]:
                letters[ord(letter)] = form[0]
        marks = (mark for mark in string.punctuation if mark != "'")  # an apostrophe may begin a piece of letters
        return letters, "".join(mark for mark in marks if pieces(f"a{mark}{mark}") == a + pieces(mark * 2))

    def _pieces(self, text: str) -> list[str]:
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if splitter is None:
            return [text]
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)]

    def of_letters(self, prefix: str, word: str) -> bytes:
        """Ids of a word of simple letters, which is one piece to the tokenizer's model."""
        piece = self._prefixes[prefix] + word.translate(self._letters)
        return _packed([token.id for token in self._model.tokenize(piece)])

    def plain(self, text: str) -> bytes:
        """Ids of a text encoded as a whole."""
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if not (self._dropped or self._joined):
            return self.plain(text)
        first, *later = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self._later.__getitem__, later))
        except _OddSpacing:
            return self.plain(text)

    def encode_after_space(self, text: str) -> bytes:
        """Ids of a space and a text after it, in the same form."""
        if self._joined:
            try:
                return b"".join(map(self._later.__getitem__, text.split(" ")))
            except _OddSpacing:
                pass
        return self.plain(f" {text}")


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for one tokenizer file, which keeps its words between tasks."""
    return TextEncoder(path)
