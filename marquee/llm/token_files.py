"""Token ids in compact binary files, documents in order of their ids.

Ids are packed into 64-bit words (Simple-8b): the lowest four bits of a word
select how many ids it holds and in how many bits each.  Every 256 ids begin a
block whose first word is listed, so all blocks are packed and unpacked at
once by array operations, and a reader can begin at any of them.  A value of
more than 60 bits takes an escape word and a word of its own.

A file is: the number of ids, documents and words (unsigned 64-bit, little
endian), ids up to the end of each document, the first word of each block, and
the words.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import written
from marquee.session import shared_folder
from marquee.llm.tokens import encoder

BLOCK = 256
# Ids packed by the same array operations; so many stay in a processor's cache.
AT_ONCE = 256 * BLOCK
# Ids that a word holds by its selector, most first; each takes 60 // count bits.  The next selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
ESCAPE = len(COUNTS)
# Ids gathered before a file is written, about 32 MB of them in memory.
FILE_IDS = 8_000_000
U = np.uint64


def pack_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold ``values`` (unsigned 64-bit), and the first word of each block."""
    n = len(values)
    blocks = -(-n // BLOCK)
    grid = np.zeros(blocks * BLOCK, U)
    grid[:n] = values
    ends = np.minimum(np.arange(1, blocks + 1) * BLOCK, n)
    # The first selector, and so the largest count, whose next values all fit.
    choice = np.full(n, ESCAPE, np.int8)
    place = np.arange(n)
    left = np.repeat(ends, BLOCK)[:n] - place
    for selector in range(len(COUNTS) - 1, -1, -1):
        # From each value on, how many in a row fit.
        wide = np.where(grid[:n] >> U(BITS[selector]), place, n)
        fitting = np.minimum.accumulate(wide[::-1])[::-1] - place
        fits = np.minimum(fitting, left) >= COUNTS[selector]
        choice[fits] = selector
        if not fits.any() and (wide < n).all():
            break  # nor do any fit in fewer bits
    counts = np.append(COUNTS, 1)
    begins = np.zeros(n, bool)  # where a word's first value stands
    at = np.arange(blocks) * BLOCK
    while len(at):  # one word of every block at a time
        begins[at] = True
        at = at + counts[choice[at]]
        more = at < ends
        at, ends = at[more], ends[more]
    at = np.flatnonzero(begins)
    chosen = choice[at]
    index = np.arange(len(at)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(at) + np.count_nonzero(chosen == ESCAPE), U)
    words[index] = chosen.astype(U)
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        if selector == ESCAPE:
            words[index[mine] + 1] = grid[at[mine]]
            continue
        packed, first = words[index[mine]], at[mine]
        for k in range(COUNTS[selector]):
            packed |= grid[first + k] << U(4 + k * BITS[selector])
        words[index[mine]] = packed
    return words, index[np.searchsorted(at, np.arange(blocks) * BLOCK)]


def unpack_words(words: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """The values in ``words``, given where each block starts and how many values there are."""
    selectors = (words & U(15)).astype(np.int8)
    raw = np.zeros(len(words), bool)
    if (selectors >= ESCAPE).any():  # the word after an escape is a value; escapes stand in single file
        at, ends = starts.copy(), np.append(starts[1:], len(words))
        while len(at):
            escaped = selectors[at] == ESCAPE
            raw[at[escaped] + 1] = True
            at = at + 1 + escaped
            at, ends = at[at < ends], ends[at < ends]
    sizes = np.where(raw, 0, np.append(COUNTS, [1, 0])[np.minimum(selectors, ESCAPE + 1)])
    first = np.cumsum(sizes) - sizes
    values = np.empty(count, U)
    for selector in np.unique(selectors[~raw]):
        mine = np.flatnonzero((selectors == selector) & ~raw)
        if selector == ESCAPE:
            values[first[mine]] = words[mine + 1]
            continue
        mask = U((1 << int(BITS[selector])) - 1)
        for k in range(COUNTS[selector]):
            values[first[mine] + k] = words[mine] >> U(4 + k * BITS[selector]) & mask
    return values


def to_bytes(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """One file's content from all ids and the ends of its documents."""
    packed = [pack_words(ids[k:k + AT_ONCE]) for k in range(0, max(len(ids), 1), AT_ONCE)]
    words = np.concatenate([w for w, _ in packed])
    before = np.cumsum([0] + [len(w) for w, _ in packed[:-1]])
    starts = np.concatenate([s + b for (_, s), b in zip(packed, before)])
    head = np.array([len(ids), len(ends), len(words)])
    return b"".join(a.astype("<u8").tobytes() for a in (head, ends, starts, words))


def from_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and document ends of a file's content."""
    data = np.frombuffer(content, "<u8")
    count, documents, _ = data[:3].astype(int)
    blocks = -(-count // BLOCK)
    ends, starts, words = np.split(data[3:], [documents, documents + blocks])
    return unpack_words(words, starts.astype(np.int64), count), ends.astype(np.int64)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    """Write files of whole documents; a row for each with its name, document ids and number of ids."""
    store, path = fs.FileSystem.from_uri(folder)
    encode, last = encoder(tokenizer).encode, end.to_bytes(4, "little")
    names, texts, size = [], [], 0

    def file():
        name = f"{uuid.uuid4().hex}.ids"  # of this attempt alone; files of lost attempts are never listed
        ends = np.cumsum([len(t) // 4 for t in texts])
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(to_bytes(np.frombuffer(b"".join(texts), "<u4").astype(U), ends))
        ids = pa.chunked_array(names).combine_chunks()
        documents = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
        return pa.RecordBatch.from_arrays([pa.array([name]), documents, pa.array([int(ends[-1])])],
                                          ["file", "documents", "ids"])

    for batch in batches:
        begin = 0
        for k, text in enumerate(batch.column("text")):
            texts.append(encode(text.as_py()) + last)
            size += len(texts[-1]) // 4
            if size >= FILE_IDS:
                names.append(batch.column("id").slice(begin, k + 1 - begin))
                yield file()
                names, texts, size, begin = [], [], 0, k + 1
        if begin < len(batch):
            names.append(batch.column("id").slice(begin))
    if texts:
        yield file()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Write all documents' ids below ``folder``, in ascending order of document id.

    A document is the ids of its text by the ``tokenizer`` file and the id
    ``end``.  Returns the list of files: ``file``, ``documents`` (their ids in
    order), ``ids`` (how many) and ``start`` (ids in all files before).  Null
    texts count as empty, null document ids come first, repeated rows follow
    each other; an empty table gives no files.
    """
    spark = docs.sparkSession
    uri = shared_folder(spark, f"{folder}/files")
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id")
    files = written(ordered.mapInArrow(lambda b: _write(b, uri, tokenizer, end),
                                       f"file string, documents array<{kind}>, ids long"), f"{folder}/list")
    before = Window.orderBy(F.col("documents")[0], F.element_at("documents", -1), "file").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return files.join(starts, "file").select(F.concat(F.lit(uri + "/"), "file").alias("file"), "documents", "ids", "start")


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document in the listed files: ``id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is of
    its ids as little-endian unsigned 32-bit integers.
    """
    kind = files.schema["documents"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                store, path = fs.FileSystem.from_uri(batch.column("file")[k].as_py())
                with store.open_input_stream(path) as source:
                    ids, ends = from_bytes(source.read())
                begins = np.append(0, ends[:-1])
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("documents")[k].values, pa.array(begins + batch.column("start")[k].as_py()),
                     pa.array(ends - begins), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    # The list is small but the files are not: a stated number of tasks is never merged into fewer.
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts).mapInArrow(read, f"id {kind}, start long, n_tokens long, ids_crc32 long")
