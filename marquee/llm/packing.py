"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the
sum of squared lengths, as attention stays within a document).  Pieces are
placed in order of falling length, each into the open sequence that holds it
under every capacity and fits best: the one left with the smallest weighted
residual norm, or the one whose residual has the largest weighted dot product
with the piece's demand.

Each task packs the pieces it reads, some tens of thousands at a time, so
packing moves no text between machines.  What a task's windows leave half
empty is packed once more together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import written
from marquee.llm.tokens import encoder

# Pieces packed together, which bounds a task's memory.
WINDOW = 16_384
# Sequences filled to a smaller share are packed again, together with those of other tasks.
LOOSE = 0.98


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each capacity counts in the choice.

    By default documents and attention cost only bind where a sequence could
    not hold more tokens anyway.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    fit: str = "norm"

    def __post_init__(self):
        if self.fit not in ("norm", "dot"):
            raise ValueError("fit must be 'norm' or 'dot'")
        if self.documents < 1 or self.attention < self.tokens * self.tokens:
            raise ValueError("a piece as long as a sequence must fit into an empty one")


def pack(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given in order of falling length."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    free = np.empty((3, len(lengths)))
    numbers = np.empty(len(lengths), np.int64)  # of the open sequences, in step with ``free``
    sequence, offset = np.empty((2, len(lengths)), np.int64)
    open_, made = 0, 0
    least = lengths.min(initial=capacity.tokens)
    for k, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) * length])
        rest = free[:, :open_] - need[:, None]
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            if capacity.fit == "norm":
                scores = weights @ (rest[:, fits] / limits[:, None]) ** 2
            else:
                scores = -(weights * need / limits ** 2) @ free[:, fits]
            at = fits[scores.argmin()]
        else:
            at, open_, made = open_, open_ + 1, made + 1
            free[:, at], numbers[at] = limits, made - 1
        sequence[k], offset[k] = numbers[at], capacity.tokens - free[0, at]
        free[:, at] -= need
        if free[0, at] < least or free[1, at] < 1:  # nothing fits any more
            open_ -= 1
            free[:, at], numbers[at] = free[:, open_], numbers[open_]
    return sequence, offset


def _pieces(texts: pa.Array, tokenizer: str, end: int, tokens: int) -> Iterator[tuple]:
    """(row, piece, start, length, checksum) of each piece; the first one takes the remainder."""
    encode, last = encoder(tokenizer).encode, end.to_bytes(4, "little")
    for row, text in enumerate(texts):
        ids = memoryview(encode(text.as_py()) + last)
        total, start = len(ids) // 4, 0
        pieces = -(-total // tokens)
        for piece in range(pieces):
            stop = total - (pieces - 1 - piece) * tokens
            yield row, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])
            start = stop


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, tokens: int) -> Iterator[pa.Table]:
    for batch in batches:
        columns = list(zip(*_pieces(batch.column("text"), tokenizer, end, tokens))) or [[]] * 5
        rows, *rest = (pa.array(c, pa.int64()) for c in columns)
        yield pa.table([batch.column("id").take(rows), *rest], ["id", "piece", "start", "length", "ids_crc32"])


def _packed(tables: Iterator[pa.Table], capacity: Capacity, first: int) -> Iterator[pa.RecordBatch]:
    """Pieces with their sequence, packed in windows; sequence ids of the task begin at ``first``."""
    first += TaskContext.get().partitionId() << 32
    waiting, count = [], 0

    def placed():
        table = pa.concat_tables(waiting).sort_by([("length", "descending")])
        number, offset = pack(table["length"].to_numpy(), capacity)
        filled = np.bincount(number, table["length"]).astype(np.int64)[number]
        for name, values in (("sequence_id", first + number), ("offset", offset), ("filled", filled)):
            table = table.append_column(name, pa.array(values))
        return int(number.max()) + 1, table.combine_chunks().to_batches()

    for table in tables:
        waiting.append(table)
        count += len(table)
        if count >= WINDOW:
            used, batches = placed()
            yield from batches
            first, waiting, count = first + used, [], 0
    if count:
        yield from placed()[1]


def pack_documents(docs: DataFrame, tokenizer: str, end: int, folder: str, capacity: Capacity = Capacity(),
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each piece of every document goes.

    A document is the ids of its text by the ``tokenizer`` file and the id
    ``end``; only documents longer than a sequence are cut.  Returns the
    document's id, ``piece`` (from 0), ``start`` (its ids before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset`` in the sequence, without gaps.
    Null texts count as empty and still take their end id; repeated rows are
    packed each; an empty table gives no rows.  Intermediate tables go below
    ``folder``.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = (f"id {kind}, piece long, start long, length long, ids_crc32 long, "
              "sequence_id long, offset long, filled long")

    def cut_and_pack(batches):
        return _packed(_cut(batches, tokenizer, end, capacity.tokens), capacity, 0)

    def pack_again(batches):
        return _packed(map(lambda b: pa.Table.from_batches([b]), batches), capacity, 1 << 62)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    first = written(rows.mapInArrow(cut_and_pack, schema), f"{folder}/windows")
    loose = F.col("filled") < LOOSE * capacity.tokens
    left = first.where(loose).select("id", "piece", "start", "length", "ids_crc32")
    parts = -(-left.count() // (4 * WINDOW)) or 1
    again = left.repartition(parts, "id", "piece").mapInArrow(pack_again, schema)
    packed = first.where(~loose).unionByName(again)
    return packed.select(F.col("id").alias(id_column), F.col("piece").cast("int").alias("piece"), "start",
                         "length", "ids_crc32", "sequence_id", "offset")
