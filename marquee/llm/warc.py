"""WARC archives of captured pages, and one ordered index over all of them.

Every task writes one archive of compressed records and a run: the archive's
captures sorted by URL key and time.  The runs are then merged into one index.
Each merging task takes a range of keys, reads that range of every run as a
stream and keeps the runs' next captures in a loser tree, so it holds a few
batches a run however long the range is.  Where there are more runs than a
tree should have, groups of runs are merged into longer ones first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import written
from marquee.session import shared_folder

# Runs merged by one tree, captures in a row group of a run, and captures in a merging task's range.
FAN_IN, GROUP_ROWS, RANGE_ROWS = 64, 4096, 500_000

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CAPTURE = pa.schema([(name, pa.string()) for name in ("place", "key", "url", "time", "page", "archive")]
                    + [("offset", pa.int64()), ("length", pa.int64())])
INDEX = CAPTURE.names[1:]
RECORD = pa.schema([("page", pa.string()), ("type", pa.string()), ("bytes", pa.int64()), ("digest", pa.string()),
                    ("refers_to", pa.string())])


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def url_key(url: str | None) -> str:
    """URL with its host reversed and without scheme, ``www`` or fragment, so that sites stay together."""
    try:
        parts = urlsplit((url or "").strip())
        host = re.sub(r"^www\d*\.", "", (parts.netloc or "").lower().rpartition("@")[2])
    except ValueError:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def record(page: str, url: str, time: str, payload: bytes | None, digest: str, first: str | None) -> bytes:
    """One record: the payload as a response, or without it as a revisit of page ``first``."""
    lines = [("WARC-Type", "revisit" if first else "response"), ("WARC-Record-ID", f"<urn:page:{page}>"),
             ("WARC-Target-URI", re.sub(r"\s", "%20", url)), ("WARC-Date", time),
             ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "text/html; charset=utf-8")]
    if first:
        lines += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                  ("WARC-Refers-To", f"<urn:page:{first}>")]
    content = b"" if first else payload or b""
    lines.append(("Content-Length", str(len(content))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines)
    return head.encode() + b"\r\n" + content + b"\r\n\r\n"


def records(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of a decompressed archive."""
    while line := source.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, source.read(int(headers["Content-Length"]))


def merged(runs: list[Iterable], key: Callable) -> Iterator:
    """All items of sorted ``runs`` in order, by a loser tree; equal ones in order of their runs.

    Each inner node keeps the loser of its match, so the next item costs one
    match a level, from the winner's leaf to the root.
    """
    sources = [iter(run) for run in runs]
    leaves = len(sources)

    def following(run: int):
        for item in sources[run]:
            return (0, key(item), run), item
        return (1, None, run), None  # an ended run loses to every other

    heads = [following(run) for run in range(leaves)]

    def beats(a: int, b: int) -> bool:
        x, y = heads[a][0], heads[b][0]
        return x[2] < y[2] if x[0] and y[0] else x < y if x[0] == y[0] else x[0] < y[0]

    losers = [0] * leaves
    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if leaves > 1 else 0
    while leaves and not heads[best][0][0]:
        yield heads[best][1]
        heads[best] = following(best)
        node = (best + leaves) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _archived(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages as one archive and its captures as one sorted run."""
    store, path = fs.FileSystem.from_uri(folder)
    name = uuid.uuid4().hex  # of this attempt alone; files of lost attempts are never listed
    captures, offset, out = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            out = out or store.open_output_stream(f"{path}/{name}.warc.gz", compression=None)
            url = row["url"] or ""
            content = gzip.compress(record(row["page"], url, row["time"], row["payload"], row["digest"], row["first"]), 3)
            out.write(content)
            key = url_key(url)
            captures.append({"place": "\t".join((key, row["time"], row["page"])), "key": key, "url": url,
                             "time": row["time"], "page": row["page"], "archive": f"{name}.warc.gz",
                             "offset": offset, "length": len(content)})
            offset += len(content)
    if out:
        out.close()
        captures.sort(key=itemgetter("place"))
        _write_run(captures, store, f"{path}/{name}.run")
        marks = [c["place"] for c in captures[::GROUP_ROWS]]
        yield pa.RecordBatch.from_pylist([{"name": name, "marks": marks}])


def _write_run(captures: Iterable[dict], store: fs.FileSystem, path: str) -> None:
    captures = iter(captures)
    with store.open_output_stream(path) as target, pq.ParquetWriter(target, CAPTURE) as out:
        while group := list(islice(captures, GROUP_ROWS)):
            out.write_table(pa.Table.from_pylist(group, CAPTURE))


def _read_run(store: fs.FileSystem, path: str, low: str, high: str | None) -> Iterator[dict]:
    """Captures of a sorted run from ``low`` up to but without ``high``, a row group at a time."""
    with store.open_input_file(path) as source:
        file = pq.ParquetFile(source)
        for number in range(file.num_row_groups):
            span = file.metadata.row_group(number).column(0).statistics
            if span and span.has_min_max and (span.max < low or high is not None and span.min >= high):
                continue
            for capture in file.read_row_group(number).to_pylist():
                if capture["place"] >= low and (high is None or capture["place"] < high):
                    yield capture


def _merge_runs(spark: SparkSession, folder: str, runs: list[str]) -> list[str]:
    """Names of at most FAN_IN runs with all captures of ``runs``, merged group by group."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for group in batch.column("runs").to_pylist():
                name = uuid.uuid4().hex
                sources = [_read_run(store, f"{path}/{run}.run", "", None) for run in group]
                _write_run(merged(sources, itemgetter("place")), store, f"{path}/{name}.run")
                yield pa.RecordBatch.from_pylist([{"name": name}])

    turn = 0
    while len(runs) > FAN_IN:
        groups = [(runs[k:k + FAN_IN],) for k in range(0, len(runs), FAN_IN)]
        table = spark.createDataFrame(groups, "runs array<string>").repartition(len(groups))
        longer = written(table.mapInArrow(merge, "name string"), f"{folder}/merged={turn}")
        runs, turn = [r["name"] for r in longer.collect()], turn + 1
    return runs


def merged_index(listed: DataFrame, folder: str) -> DataFrame:
    """All captures in order of URL key, time and page, numbered by ``position``.

    ``listed`` names the runs below ``folder`` with every so many of their
    places.  Names and range bounds are all that reaches the driver, one for
    each archive and each half million captures.
    """
    spark = listed.sparkSession
    marks = listed.select(F.explode("marks").alias("mark"))
    ranges = -(-marks.count() * GROUP_ROWS // RANGE_ROWS) or 1
    bounds = sorted(r["low"] for r in marks.repartitionByRange(ranges, "mark").groupBy(
        F.spark_partition_id()).agg(F.min("mark").alias("low")).collect())
    runs = _merge_runs(spark, folder, [r["name"] for r in listed.select("name").collect()])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                sources = [_read_run(store, f"{path}/{run}.run", row["low"], row["high"]) for run in runs]
                ordered = merged(sources, itemgetter("place"))
                position = row["number"] << 32
                while group := list(islice(ordered, GROUP_ROWS)):
                    yield pa.RecordBatch.from_pylist(
                        [{"position": position + k} | {f: c[f] for f in INDEX} for k, c in enumerate(group)])
                    position += len(group)

    spans = [(k, low if k else "", high) for k, (low, high) in enumerate(zip(bounds, [*bounds[1:], None]))]
    table = spark.createDataFrame(spans, "number long, low string, high string").repartition(max(1, len(spans)))
    return table.mapInArrow(merge, "position long, key string, url string, time string, page string, "
                                   "archive string, offset long, length long")


def _read_archives(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Identifier, type, payload size and digest, and referred page of every record."""
    store, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for name in batch.column("name").to_pylist():
            with store.open_input_file(f"{path}/{name}.warc.gz") as source, gzip.GzipFile(fileobj=source) as archive:
                found = map(_summary, records(io.BufferedReader(archive, 1 << 20)))
                while group := list(islice(found, GROUP_ROWS)):
                    yield pa.RecordBatch.from_pylist(group, RECORD)


def _summary(item: tuple[dict[str, str], bytes]) -> dict:
    headers, content = item
    named = lambda field: headers[field].removeprefix("<urn:page:").removesuffix(">") if field in headers else None
    response = headers["WARC-Type"] == "response"
    digest = base64.b32encode(hashlib.sha1(content).digest()).decode() if response else None
    return {"page": named("WARC-Record-ID"), "type": headers["WARC-Type"], "bytes": len(content) if response else None,
            "digest": digest or headers["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": named("WARC-Refers-To")}


def archive_pages(pages: DataFrame, folder: str, smallest_revisit: int = 0, page_column: str = "page_id",
                  url_column: str = "url", time_column: str = "captured_at", payload_column: str = "html") -> DataFrame:
    """Archive all pages below ``folder``, index them, and return what the archives hold.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the
    one with the smallest id is written as a response, the others as revisits
    of it.  One row per page: its id, ``payload_bytes`` and ``payload_digest``
    (of the full payload, also for revisits), ``record_type``, ``refers_to``,
    and ``position`` in the index of all captures by URL key and time.

    Null payloads and URLs count as empty, null times as 1970; repeated rows
    are each archived.  An empty table gives no rows.
    """
    spark, kind = pages.sparkSession, pages.schema[page_column].dataType.simpleString()
    uri = shared_folder(spark, f"{folder}/archives")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    time = F.date_format(F.coalesce(F.col(time_column), F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(F.col(page_column).alias("id"), F.col(url_column).alias("url"), time.alias("time"),
                        payload.alias("payload"), payload_digest(payload).alias("digest"))
    # Decided on ids and digests alone, so that no task holds all copies of a payload.
    digests = written(rows.select("id", "digest", (F.octet_length("payload") >= smallest_revisit).alias("may_revisit")),
                      f"{folder}/digests")
    firsts = written(digests.where("may_revisit").groupBy("digest").agg(F.min("id").alias("first")), f"{folder}/firsts")
    revisits = written(digests.join(firsts, "digest").where("id != first").select(
        F.col("id").alias("revisit"), F.col("digest").alias("known"), "first").distinct(), f"{folder}/revisits")
    same = (F.col("id") == F.col("revisit")) & (F.col("digest") == F.col("known"))
    decided = rows.join(revisits, same, "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page"), "url", "time",
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"), "digest",
        F.col("first").cast("string").alias("first"))
    listed = written(decided.mapInArrow(lambda b: _archived(b, uri), "name string, marks array<string>"),
                     f"{folder}/list")
    index = written(merged_index(listed, uri), f"{folder}/index")
    read = written(listed.select("name").repartition(max(1, listed.count())).mapInArrow(
        lambda b: _read_archives(b, uri), "page string, type string, bytes long, digest string, refers_to string"),
        f"{folder}/records")
    sizes = written(read.where("type = 'response'").groupBy("digest").agg(F.max("bytes").alias("full")), f"{folder}/sizes")
    places = index.groupBy("page").agg(F.min("position").alias("position"))
    return read.join(sizes, "digest").join(places, "page").select(
        F.col("page").try_cast(kind).alias(page_column), F.col("full").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").try_cast(kind).alias("refers_to"), "position")
