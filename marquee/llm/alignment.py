"""Which tokens of two tokenizers cover the same text.

Tokens of A and B are linked where their bytes overlap, and a text falls into
groups at the places where tokens of both end.  All documents of a block are
merged in lockstep: one state vector holds where each stands in its A and B
tokens, every step links the two tokens of each document, notes a cut where
both end together and moves on behind whichever ends first.  Documents that
are through leave the vector; long ones take several places in it.

How often two token ids are linked in the whole corpus tells which B id an A
id stands for.  A block counts its own links first, so Spark shuffles one row
for each pair of ids and block, and no pair of ids is hotter than another.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm.shared import written
from marquee.llm.token_files import from_bytes, to_bytes
from marquee.llm.tokens import encoder

# Characters of text aligned together, which bounds a task's memory.
BLOCK = 2_000_000
# A tokens that one place in the state vector goes through.
RUN = 512


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printing Latin-1 characters stand for themselves, the characters from
    U+0100 on for the other bytes in turn.
    """
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabularies:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, a: str, b: str):
        self.encoder = encoder(a)
        self.processor = processor = SentencePieceProcessor(model_file=b)
        tokenizer, alphabet = Tokenizer.from_file(a), byte_alphabet()
        named = {k: token.content for k, token in tokenizer.get_added_tokens_decoder().items()}
        self.a_bytes = [named[k].encode() if k in named else bytes(map(alphabet.__getitem__, tokenizer.id_to_token(k) or ""))
                        for k in range(tokenizer.get_vocab_size())]
        pieces = [processor.IdToPiece(k) for k in range(processor.vocab_size())]
        self.b_bytes = [bytes([int(piece[1:-1], 16)]) if processor.IsByte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # Each id with what may follow it in the text of the groups.
        self.written = [f"{k}{mark}" for k in range(max(len(pieces), len(self.a_bytes))) for mark in ",|;"]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """A and B ids of a space and the text after it; none where they do not give back its bytes."""
        if text:
            a = np.frombuffer(self.encoder.encode_after_space(text), "<u4").astype(np.int64)
            b = self.processor.Encode(text)
            spaced = f" {text}".encode()
            if (b"".join(map(self.a_bytes.__getitem__, a.tolist())) == spaced
                    == b"".join(map(self.b_bytes.__getitem__, b))):
                return a, np.array(b)
        return np.empty(0, np.int64), np.empty(0, np.int64)


@functools.lru_cache(maxsize=2)
def vocabularies(a: str, b: str) -> Vocabularies:
    return Vocabularies(a, b)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, documents: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between the A and B tokens of all documents, and after which of them a cut is.

    ``a_ends`` and ``b_ends`` are where tokens end in the bytes of all
    documents together, ``documents`` the A tokens of each.
    """
    last = np.cumsum(documents)
    runs = -(-documents // RUN)
    a = np.repeat(last - documents, runs) + RUN * (np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs))
    stop = np.minimum(a + RUN, np.repeat(last, runs))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    a_cuts, b_cuts = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a_links, b_links = [], []
    while len(a):
        a_links.append(a.astype(np.int32))
        b_links.append(b.astype(np.int32))
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        a_cuts[a[both]] = b_cuts[b[both]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    none = [np.empty(0, np.int32)]
    return np.concatenate(a_links or none), np.concatenate(b_links or none), a_cuts, b_cuts


def _groups(words: list[str], a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray,
            ends: np.ndarray) -> list[str]:
    """Each document's groups as text, given the number of tokens up to its end."""
    a_last, b_last = np.flatnonzero(a_cuts) + 1, np.flatnonzero(b_cuts) + 1  # of each group
    a_group, b_group = np.cumsum(a_cuts) - a_cuts, np.cumsum(b_cuts) - b_cuts
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[np.arange(len(a_ids)) + np.append(0, b_last)[a_group]] = 3 * a_ids + a_cuts
    order[np.arange(len(b_ids)) + a_last[b_group]] = 3 * b_ids + 2 * b_cuts
    begins = np.append(0, ends[:-1])
    return ["".join(map(words.__getitem__, order[k:m].tolist()))[:-1] for k, m in zip(begins.tolist(), ends.tolist())]


def _align(texts: list[str | None], known: Vocabularies) -> dict:
    """What one block holds: figures and groups of its documents, and its links by pair of ids."""
    a_ids, b_ids = zip(*map(known.encode, texts))
    n_a, n_b = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])
    a_ids, b_ids = np.concatenate(a_ids), np.concatenate(b_ids)
    a, b, a_cuts, b_cuts = lockstep(np.cumsum(known.a_sizes[a_ids]), np.cumsum(known.b_sizes[b_ids]), n_a)
    owner = np.repeat(np.arange(len(texts)), n_a)
    n_groups = np.bincount(owner[a_cuts], minlength=len(texts))
    place, pairs = pd.factorize(a_ids[a] << 32 | b_ids[b])
    times = np.bincount(place, minlength=len(pairs))
    # Frequent pairs get small numbers, and a document's are listed in order: both make them short to store.
    number = np.empty(len(pairs), np.int64)
    number[np.argsort(-times, kind="stable")] = np.arange(len(pairs))
    links = np.sort(owner[a] << 32 | number[place])
    first = np.flatnonzero(np.diff(links, prepend=-1))
    links, often = links[first], np.diff(np.append(first, len(links)))
    documents, numbers = links >> 32, links & 0xFFFFFFFF
    ends = np.searchsorted(documents, np.arange(len(texts)), "right")
    steps = np.where(np.diff(documents, prepend=-1) > 0, numbers, np.diff(numbers, prepend=0))
    order = np.argsort(number)
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups,
            "groups": _groups(known.written, a_ids, b_ids, a_cuts, b_cuts, np.cumsum(n_a + n_b)),
            "pairs": pairs[order], "times": times[order],
            "links": to_bytes(steps.astype(np.uint64), ends), "often": to_bytes(often.astype(np.uint64), ends)}


def aligned_blocks(docs: DataFrame, a: str, b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Blocks of documents aligned between the tokenizer file ``a`` and the sentencepiece model ``b``.

    ``documents`` lists for each document its id, ``n_a`` and ``n_b`` tokens,
    ``n_groups`` and ``groups``: ``a1,a2|b1;a3|b2,b3`` with the ids of each
    group in order.  ``pairs`` are the linked ids (A's in the upper 32 bits) and
    ``times`` how many links each has.  ``links`` and ``often`` tell which of
    them each document has, see ``document_links``.

    Texts are encoded after a space, as ``b`` does anyway, and control tokens'
    names are ordinary text.  Texts that are null, empty or not given back by
    both tokenizers have no tokens.  Repeated rows are aligned each.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    document = f"id: {kind}, n_a: bigint, n_b: bigint, n_groups: bigint, groups: string"
    numbers = pa.list_(pa.int64())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = vocabularies(a, b), TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            found = _align(texts, known)
            listed = pa.StructArray.from_arrays(
                [pa.chunked_array(ids).combine_chunks(), *[pa.array(found[name]) for name in ("n_a", "n_b", "n_groups")],
                 pa.array(found["groups"], pa.string())], ["id", "n_a", "n_b", "n_groups", "groups"])
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed),
                 *[pa.array([found[name]], numbers) for name in ("pairs", "times")],
                 *[pa.array([found[name]], pa.binary()) for name in ("links", "often")]],
                ["block", "documents", "pairs", "times", "links", "often"])

        for batch in batches:
            begin = 0
            for k, text in enumerate(batch.column("text")):
                texts.append(text.as_py())
                size += 1 + len(texts[-1] or "")
                if size >= BLOCK:
                    ids.append(batch.column("id").slice(begin, k + 1 - begin))
                    yield block()
                    ids, texts, size, begin, number = [], [], 0, k + 1, number + 1
            if begin < len(batch):
                ids.append(batch.column("id").slice(begin))
        if texts:
            yield block()

    return rows.mapInArrow(align, f"block long, documents array<struct<{document}>>, pairs array<long>, "
                                  "times array<long>, links binary, often binary")


def document_links(links: bytes, often: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in the block's ``pairs`` of all documents' pairs, how often each is linked, and where documents end."""
    steps, ends = from_bytes(links)
    places = np.cumsum(steps.astype(np.int64))
    begins = np.append(0, ends[:-1])
    before = np.append(0, places)[begins]  # each document counts from 0 again
    return places - np.repeat(before, ends - begins), from_bytes(often)[0].astype(np.int64), ends


_SUMS = T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("n_links", "n_best", "count_sum")])


@F.pandas_udf(_SUMS)
def _summed(links: pd.Series, often: pd.Series, place: pd.Series, count: pd.Series, best: pd.Series) -> pd.DataFrame:
    """Per document of each block: its links, those that are their B id's most frequent, and their counts' sum."""
    rows = []
    for packed, times, places, counts, bests in zip(links, often, place, count, best):
        own, times, ends = document_links(packed, times)
        counted, favoured = np.zeros((2, 0 if places is None else len(places)), np.int64)
        if places is not None:
            counted[places], favoured[places] = counts, bests
        sums = [np.append(0, np.cumsum(x))[ends] for x in (times, times * favoured[own], times * counted[own])]
        rows.append([np.diff(x, prepend=0) for x in sums])
    return pd.DataFrame(rows, columns=_SUMS.names)


def link_counts(blocks: DataFrame, folder: str) -> DataFrame:
    """One row per document: all that ``documents`` holds, and how common its links are in the corpus.

    ``n_links``; ``n_best``, links whose pair of ids is the most frequent of
    its B id, ties included; ``count_sum``, the pairs' counts summed over the
    links.  Intermediate tables go below ``folder``.
    """
    blocks = written(blocks, f"{folder}/blocks")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "link")).select(
        "block", "place", "link.pairs", "link.times")
    counts = pairs.groupBy("pairs").agg(F.sum("times").alias("count"))
    # At most one row for each id of A meets in a window.
    most = F.max("count").over(Window.partitionBy(F.col("pairs").bitwiseAND(0xFFFFFFFF)))
    counts = counts.select("pairs", "count", (F.col("count") == most).cast("long").alias("best"))
    found = pairs.join(counts, "pairs").groupBy("block").agg(
        F.collect_list(F.struct("place", "count", "best")).alias("found"))
    columns = [F.col(f"found.{name}") for name in ("place", "count", "best")]
    summed = blocks.join(found, "block", "left").select("documents", _summed("links", "often", *columns).alias("sums"))
    rows = summed.select(F.explode(F.arrays_zip("documents", *[F.col(f"sums.{name}").alias(name) for name in _SUMS.names]))
                         .alias("row"))
    return rows.select("row.documents.*", *[f"row.{name}" for name in _SUMS.names])
