"""Language of a text by rank-order n-gram profiles.

A profile lists the most frequent n-grams of one to three letters in order.
A text's own profile is compared with each language's by out-of-place
distance: how many places each n-gram of the text stands from its place in
the language, and the whole list's length where the language lacks it.  The
language at the smallest distance is the prediction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
UNKNOWN = "und"
# Learning reads about this many documents of each language, chosen by a hash of the text.
DOCUMENTS_PER_LANGUAGE = 5000
# Characters counted at a time; n-grams of a longer text are summed over such blocks.
BLOCK = 1 << 20

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _counted(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three characters as integers, and how often each occurs."""
    one = letters.astype(np.uint64)
    two = one[:-1] << np.uint64(21) | one[1:]
    three = two[:-1] << np.uint64(21) | one[2:]
    grams = np.concatenate([one, two, three])
    grams.sort()
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[starts], np.diff(starts, append=len(grams))


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a whole text and their counts; none for a text without letters.

    Case and everything but letters is ignored; a word boundary counts as a
    character, but not as an n-gram of its own.
    """
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    letters = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), "<u4")
    if len(letters) <= BLOCK:
        grams, counts = _counted(letters)
    else:
        parts = [_counted(letters[i:i + BLOCK]) for i in range(0, len(letters), BLOCK)]
        grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
    kept = grams != ord(" ")
    return grams[kept], counts[kept]


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams in order; equally frequent ones by their characters."""
    if len(grams) > size:
        least = np.partition(counts, -size)[-size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:size]


class Profiles:
    """Language profiles and the comparison of texts with them."""

    def __init__(self, grams_by_language: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size, self.languages = size, sorted(grams_by_language)
        lists = [np.array(grams_by_language[k], np.uint64) for k in self.languages]
        self._grams = np.unique(np.concatenate(lists)) if lists else np.empty(0, np.uint64)
        # One more row, for n-grams that no language has; out of any place.
        self._places = np.full((len(self._grams) + 1, len(lists)), -1, np.int64)
        for k, grams in enumerate(lists):
            self._places[np.searchsorted(self._grams, grams), k] = np.arange(len(grams))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and the share of the largest distance it stays below."""
        own = ranked(*ngram_counts(text), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self._grams, own)
        at[self._grams[np.minimum(at, len(self._grams) - 1)] != own] = len(self._grams)
        places = self._places[at]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(own))[:, None]))
        distances = apart.sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], float(1 - distances[best] / (self.size * len(own)))


def _batch_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            counted = [ngram_counts(t) for t in texts]
            grams, place = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([n for _, n in counted]), len(grams))
            yield pd.DataFrame({"language": language, "gram": grams.astype(np.int64),
                                "n": counts.astype(np.int64)})


def learn(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
          size: int = PROFILE_SIZE, documents: int = DOCUMENTS_PER_LANGUAGE) -> Profiles:
    """Profiles of every language named in ``language_column``.

    Learns from about ``documents`` different texts of each language, all
    where there are fewer; copies of a text count once.  Rows without text or
    language are passed over; no rows give no profiles, and every prediction
    is then ``und``.
    """
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")
                           ).where("language IS NOT NULL AND text IS NOT NULL")
    texts = rows.select("language", F.xxhash64("text").alias("hash")).distinct()
    counts = {r["language"]: r["n"] for r in texts.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return Profiles({}, size)
    million = 1_000_000
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, -(-documents * million // n))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(million)) < share[F.col("language")]).distinct()
    grams = (sample.mapInPandas(_batch_counts, "language string, gram long, n long")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    top = grams.withColumn("place", place).where(F.col("place") <= size).orderBy("language", "place")
    profiles: dict[str, list[int]] = {}
    for row in top.collect():  # at most ``size`` rows a language
        profiles.setdefault(row["language"], []).append(row["gram"])
    return Profiles(profiles, size)


def language(text: Column, profiles: Profiles) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or hold no letter are ``und`` with score 0.
    """
    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["language", "score"])

    return predict(text)
