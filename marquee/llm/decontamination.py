"""Finding benchmark items inside documents, also where a few words were changed.

Items and documents are compared as sequences of lower-cased words.  A random
walk over a window reads one word a step and moves on or stays, as that word
and step decide.  Two windows a few edits apart fall into step again after an
edit, so their walks mostly read the same words: edit distance becomes Hamming
distance.  Keys of a few sampled steps of several walks find the windows of
documents that read like an item, and the exact edit distance decides.

Windows begin at every word of a document near which one of an item's rarest
words stands (elsewhere too many would be missing) and are as long as the item;
items of over ``WINDOW`` words are looked for by windows of equal parts, of which
one has at most its share of the edits.  Every walk has a key that an unchanged
item always meets.  Of items with as many edits as allowed, over nine in ten are
found wherever the edits fall.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_right
from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.shared import written

# An item counts as found when at most this share of its words is inserted, deleted or replaced.
EDIT_SHARE = 0.2
# Words of the longest window, and the lengths for which steps are sampled; a window uses the next lower one.
WINDOW, LENGTHS = 24, (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19)
# Walks over each window, keys of each walk, and the most steps that a key samples.
WALKS, KEYS, SAMPLED = 6, 6, 3
# Words of benchmark text held by the driver or a task at once; a larger benchmark is looked for in turns.
WORDS_AT_ONCE = 4_000_000
# Words of documents compared at once, and those that walk together, which fit a processor's cache.
BLOCK, ABREAST = 500_000, 1 << 14
# Unknown words put before each document, where windows of items begin that lost their first words.
MARGIN = 8
# Words before and after a place among which a window's own words are looked for.
BEFORE, AFTER = 2 * MARGIN, WINDOW + 2 * MARGIN

# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words; each character counts as one.
_UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
             "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")


def lowered(text: str) -> str:
    """Lower-cased text whose characters keep their places."""
    lower = text.lower()
    if len(lower) == len(text):
        return lower
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(lowered(text or ""))


def nearest_end(item: list, words: list, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits between ``item`` and a run of ``words``, and where that run ends.

    The run may begin anywhere, or only at the first word if ``anchored``.
    Edit distances are kept as bits, one for each word of the item.
    """
    bits: dict = defaultdict(int)
    for k, word in enumerate(item):
        bits[word] |= 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = edits, 0
    for end, word in enumerate(words, 1):
        same = bits.get(word, 0)
        vertical = same | down
        level = (((same & up) + up) ^ up) | same
        more, fewer = down | full & ~(level | up), up & level
        edits += bool(more & top) - bool(fewer & top)
        more, fewer = (more << 1 | anchored) & full, fewer << 1 & full
        up, down = fewer | full & ~(vertical | more), more & vertical
        best = min(best, (edits, end))
    return best


def _sampled_steps(length: int, walk: int) -> list[list[int]]:
    """Steps of each key of a walk over windows of ``length`` words; short windows have fewer.

    A walk needs two steps a word on average.  The first key keeps to as many
    steps as there are words, which no walk can leave the window in.
    """
    rng = random.Random(length * 99 + walk)
    return [sorted(rng.sample(range(steps), min(SAMPLED, 1 + length // 4)))
            for steps in [length] + [2 * length] * (KEYS - 1)]


def _bits(text: np.ndarray, walk: int) -> np.ndarray:
    """64 random bits for every word, one for each step of a walk."""
    bits = (text + np.uint64(walk + 1 << 40)) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return bits ^ bits >> np.uint64(32)


def _walked(bits: np.ndarray, places: np.ndarray, steps: int) -> np.ndarray:
    """What walks from ``places`` read at every step."""
    seen, places = np.empty((steps, len(places)), np.uint64), places.copy()
    for step in range(steps):
        np.take(bits, places, out=seen[step], mode="clip")
        moves = seen[step] >> np.uint64(step)
        moves &= np.uint64(1)
        places += moves.view(np.int64)
    return seen


def _key(seen: np.ndarray, steps: list[int]) -> np.ndarray:
    key = seen[steps[0]].copy()
    for step in steps[1:]:
        key <<= np.uint64(1)
        key += seen[step]
    return key


class _Samples:
    """One key of every window of about the same length: sorted, with a table that rules out most others."""

    def __init__(self, steps: list[int], keys: np.ndarray, windows: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.steps, self.keys, self.windows = steps, keys[order], windows[order]
        self.shift = np.uint64(64 - min(len(keys).bit_length() + 8, 24))
        self.taken = np.zeros(1 << 64 - int(self.shift), bool)
        self.taken[self.keys >> self.shift] = True

    def meetings(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walks of ``seen`` and the windows that they share this key with."""
        mine = _key(seen, self.steps)
        hit = np.flatnonzero(self.taken.take((mine >> self.shift).view(np.int64), mode="clip"))
        if not len(hit):
            return hit, hit
        first, last = (np.searchsorted(self.keys, mine[hit], side) for side in ("left", "right"))
        times = last - first
        place = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(hit, times), self.windows[place]


class ItemFinder:
    """Finds a set of benchmark items in batches of texts."""

    def __init__(self, texts: list[str | None], edit_share: float = EDIT_SHARE):
        self.items = {k: words for k, words in enumerate(map(words_of, texts)) if words}
        self.edit_share = edit_share
        self.numbers: dict[str, int] = {}
        windows, lengths, coded = [], [], []
        for k, words in self.items.items():
            numbers = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            parts = -(-len(words) // WINDOW)
            bounds = [len(words) * part // parts for part in range(parts + 1)]
            for begin, end in zip(bounds, bounds[1:]):
                windows.append((k, begin))
                lengths.append(end - begin)
                coded.append(numbers[begin:end] + [0] * (WINDOW - end + begin))
        self.windows = np.array(windows, np.int64).reshape(-1, 2)
        self.lengths = np.array(lengths, np.int64)
        self.coded = np.array(coded, np.uint32).reshape(-1, WINDOW)
        self.fewest = self.lengths - np.floor(self.lengths * edit_share + 1e-9).astype(np.int64)
        self.samples = [list(self._samples(walk)) for walk in range(WALKS)]
        self.steps = 2 * max((s for s in LENGTHS if s <= max(lengths, default=0)), default=0)

    def _samples(self, walk: int):
        """Keys that a walk gives for the windows of each length."""
        group = np.array([bisect_right(LENGTHS, n) - 1 for n in self.lengths.tolist()], np.int64)
        for number in np.unique(group):
            mine = np.flatnonzero(group == number)
            text = np.pad(self.coded[mine], ((0, 0), (0, WINDOW))).astype(np.uint64).ravel()
            starts = np.arange(len(mine)) * 2 * WINDOW
            bits, steps = _bits(text, walk), 2 * LENGTHS[number]
            seen = _walked(bits, starts, steps)
            moved = np.cumsum([row >> np.uint64(k) & np.uint64(1) for k, row in enumerate(seen)], axis=0)
            for sampled in _sampled_steps(LENGTHS[number], walk):
                last = sampled[-1]
                inside = moved[last - 1] < self.lengths[mine] if last else np.ones(len(mine), bool)
                if inside.any():
                    yield _Samples(sampled, _key(seen, sampled)[inside], mine[inside])

    def allowed(self, words: int) -> int:
        return math.floor(words * self.edit_share + 1e-9)

    def find(self, texts: list[str | None]) -> list[list[tuple]]:
        """For each text its items: (item, edits, words, start, end), positions in characters."""
        found, begin, waiting, total = [], 0, [], 0
        for k, text in enumerate(texts):
            waiting.append(words_of(text))
            total += len(waiting[-1])
            if total >= BLOCK or k == len(texts) - 1:
                found += self._found(texts[begin:k + 1], waiting)
                begin, waiting, total = k + 1, [], 0
        return found

    def _promising(self, text: np.ndarray) -> np.ndarray:
        """Places in ``text`` where any window can have enough of its words around.

        A window may lack as many words as its edits.  So one of its rarest,
        taken one more than that, stands near wherever the window is found.
        """
        times = np.bincount(text.view(np.int64), minlength=len(self.numbers) + 1)
        often = np.where(self.coded > 0, times[self.coded], len(text) + 1)
        rarest = np.take_along_axis(self.coded, np.argsort(often, axis=1), axis=1)
        telling = np.zeros(len(times), bool)
        telling[rarest[np.arange(WINDOW) <= (self.lengths - self.fewest)[:, None]]] = True
        telling[0] = False
        so_far = np.concatenate([np.zeros(BEFORE + 1, np.int64), np.cumsum(telling[text])])
        so_far = np.pad(so_far, (0, AFTER), "edge")
        return np.flatnonzero(so_far[BEFORE + AFTER:][:len(text)] > so_far[:len(text)])

    def _candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``text`` and the windows of items that read alike there."""
        pairs, promising = [], self._promising(text)
        for walk, samples in enumerate(self.samples):
            bits = _bits(text, walk)
            for begin in range(0, len(promising) if samples else 0, ABREAST):
                places = promising[begin:begin + ABREAST]
                seen = _walked(bits, places, self.steps)
                for sample in samples:
                    starts, windows = sample.meetings(seen)
                    if len(starts):
                        pairs.append(np.unique((windows << 32) + places[starts]))
        pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        return pairs & 0xFFFFFFFF, pairs >> 32

    def _with_its_words(self, text: np.ndarray, places: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Whether so many of a window's words stand around its place that few edits can be enough."""
        around = np.arange(-BEFORE, AFTER)
        enough = np.zeros(len(places), bool)
        for begin in range(0, len(places), 4096):
            part = slice(begin, begin + 4096)
            near = text.take(places[part, None] + around, mode="clip")
            words = self.coded[windows[part]]
            there = np.zeros(words.shape, bool)
            for column in near.T:
                there |= words == column[:, None]
            enough[part] = (there & (words > 0)).sum(axis=1) >= self.fewest[windows[part]]
        return enough

    def _found(self, texts: list, documents: list[list[str]]) -> list[list[tuple]]:
        margin = np.zeros(MARGIN, np.uint64)
        coded = [part for words in documents for part in (
            margin, np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words)))]
        text = np.concatenate(coded)
        offsets = np.cumsum([0] + [len(words) + MARGIN for words in documents])
        places, windows = self._candidates(text)
        likely = self._with_its_words(text.astype(np.uint32), places, windows)
        places, (items, begins) = places[likely], self.windows[windows[likely]].T
        owners = np.searchsorted(offsets, places, "right") - 1
        starts = places - offsets[owners] - MARGIN - begins  # below 0 where a text lacks the item's opening
        pairs: dict[tuple[int, int], set[int]] = defaultdict(set)
        for owner, item, start in zip(owners.tolist(), items.tolist(), starts.tolist()):
            pairs[owner, item].add(start)
        found: list[list[tuple]] = [[] for _ in texts]
        for (owner, item), starts in sorted(pairs.items()):
            if place := self._verified(self.items[item], documents[owner], starts):
                edits, first, last = place
                spots = [m.span() for m in _WORD.finditer(lowered(texts[owner]))]
                found[owner].append((item, edits, len(self.items[item]), spots[first][0], spots[last - 1][1]))
        return found

    def _verified(self, item: list[str], words: list[str], starts: set[int]) -> tuple[int, int, int] | None:
        """Fewest edits around any of ``starts`` with the first and last word, if few enough."""
        allowed, best, reach = self.allowed(len(item)), None, -1
        ordered = sorted(starts)
        for k, start in enumerate(ordered):
            begin = max(start - allowed, 0) if reach < 0 else begin
            reach = start + len(item) + 2 * allowed
            if k + 1 < len(ordered) and ordered[k + 1] - allowed <= reach:
                continue  # one stretch of text for starts close together
            edits, end = nearest_end(item, words[begin:reach])
            if edits <= allowed and (best is None or edits < best[0]):
                best = edits, begin, begin + end
            reach = -1
        if best:
            edits, begin, end = best
            back = nearest_end(item[::-1], words[begin:end][::-1], anchored=True)[1]
            return edits, end - back, end
        return None


def with_items_found(docs: DataFrame, items: DataFrame, folder: str, text_column: str = "text",
                     item_column: str = "item_id", item_text: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with the benchmark items in its whole text as array ``found``.

    Each entry has ``item`` (the benchmark's id), ``edits`` and ``words`` (of
    the item) and ``start`` and ``end`` of the passage in characters.  Null
    and empty texts, and an empty benchmark, give empty arrays; different ids
    with the same text are each reported, rows that repeat both count once.

    The benchmark is read in blocks of bounded size.  Where there are several,
    the documents are written below ``folder`` after each, so that neither the
    driver nor a task ever holds more than one.
    """
    named = items.select(F.col(item_column).alias("item"), F.col(item_text).alias("text")).distinct()
    size = named.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // (4 * WORDS_AT_ONCE)) or 1
    kind = T.ArrayType(T.StructType([T.StructField("item", named.schema["item"].dataType)] + [
        T.StructField(name, T.IntegerType()) for name in ("edits", "words", "start", "end")]))
    searched = docs.select(F.struct("*").alias("doc"))
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        finder = ItemFinder([r["text"] for r in rows], edit_share)
        found = _finding([r["item"] for r in rows], finder, kind)(F.col("doc")[text_column])
        searched = searched.select("doc", F.concat("found", found).alias("found") if block else found.alias("found"))
        if block < blocks - 1:
            searched = written(searched, f"{folder}/block={block}")
    return searched


def _finding(names: list, finder: ItemFinder, kind: T.ArrayType):
    @F.pandas_udf(kind)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(kind.elementType.names, (names[item], *rest))) for item, *rest in hits]
                          for hits in finder.find(texts.tolist())], dtype=object)

    return find.asNondeterministic()  # or Spark searches again for each filter on what was found
