"""A chart history stored as what each run date changed.

A step holds one run date: the versions that began on it and those that it
closed.  A closed version is written once and never touched again; the open
ones are those that began and were not closed.  Every few steps the whole
open set is stored as well, so a new date reads that set and the changes
since, and writes only its own changes.  Cost follows the size of the charts,
not of the history.

Many dates are applied at once: one pass over their snapshots and the open
versions finds all that they change, and one write stores it date by date.

A step's folder is named for its date and for a checksum of all snapshots up
to that date.  So a later run finds exactly the steps that still hold: it
resumes after the last of them, and a late or repeated capture leads to new
steps from its own date on.  A write counts once it is complete, and nothing
is ever overwritten, so a run that stops at any moment, or one that is
repeated, loses nothing.  Keys are stored with the versions and never change.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import scd2
from marquee.operators.keys import surrogate_keys

# Part of every checksum; to be raised when the rules of the history change.
RULES = 2
# Dates applied by one write; a run that stops loses at most so many.
DATES_AT_ONCE = 52
# Steps after which the whole open set is stored again.
OPEN_SET_AFTER = 13

BEGUN, CLOSED, OPEN_SET, APPLIED = "begun", "closed", "open", "applied"
VERSION_COLUMNS = ["rental_id", *scd2.SCOPE, *scd2.KEY, *scd2.TRACKED, "start_date", "end_date"]
STORED_SCHEMA = ("rental_id bigint, store_id bigint, product_id bigint, title string, ordering int, "
                 "start_date date, end_date date, change string")


@dataclass(frozen=True)
class Step:
    """A stored step: its run date, the checksum of all input up to it, its folder, and what that holds."""

    day: dt.date
    checksum: str
    folder: str
    has_open_set: bool


def stored_steps(spark: SparkSession, root: str) -> dict[tuple[dt.date, str], Step]:
    """All steps of complete writes below ``root``, by date and checksum."""
    fs, every, jvm = scd2._fs(spark, f"{root}/write=*/as_of=*/input=*/change=*")
    complete = {s.getPath().getParent().getName()
                for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/write=*/_SUCCESS")) or []}
    found: dict[tuple[dt.date, str], Step] = {}
    changes = sorted(str(s.getPath()) for s in fs.globStatus(every) or [])
    for folder, held in itertools.groupby(changes, lambda path: path.rsplit("/", 1)[0]):
        write, day, checksum = re.search(r"(write=[^/]+)/as_of=([^/]+)/input=([^/]+)$", folder).groups()
        if write in complete:
            key = dt.date.fromisoformat(day), checksum
            found.setdefault(key, Step(*key, folder, any(path.endswith(f"={OPEN_SET}") for path in held)))
    return found


def _stored(spark: SparkSession, steps: Sequence[Step], *changes: str) -> DataFrame:
    """Rows of the given kinds of change, from the folders of ``steps`` alone."""
    found = spark.createDataFrame([], STORED_SCHEMA)
    folders = sorted(s.folder for s in steps)
    for root, mine in itertools.groupby(folders, lambda folder: folder.rsplit("/write=", 1)[0]):
        read = spark.read.schema(STORED_SCHEMA).option("basePath", root).parquet(*mine)
        found = found.unionByName(read.select(*found.columns))
    return found.where(F.col("change").isin(*changes))


def open_versions(spark: SparkSession, steps: Sequence[Step]) -> DataFrame:
    """The versions still open after the last of ``steps``."""
    since = max((k for k, step in enumerate(steps) if step.has_open_set), default=-1)
    later = steps[since + 1:]
    begun = _stored(spark, later, BEGUN)
    if since >= 0:
        begun = begun.unionByName(_stored(spark, steps[since:since + 1], OPEN_SET))
    return begun.join(_stored(spark, later, CLOSED), "rental_id", "left_anti").select(*VERSION_COLUMNS)


def read_history(spark: SparkSession, steps: Sequence[Step]) -> DataFrame:
    """The whole history after the last of ``steps``."""
    closed = _stored(spark, steps, CLOSED).select(*VERSION_COLUMNS, F.lit(False).alias("is_current"))
    still_open = open_versions(spark, steps).withColumn("is_current", F.lit(True))
    return closed.unionByName(still_open).select(*scd2.HISTORY_COLUMNS)


def _apply(spark: SparkSession, root: str, rows: DataFrame, steps: Sequence[Step],
           days: Sequence[tuple[dt.date, str]]) -> list[Step]:
    """Apply ``days`` (date and checksum) to the history after ``steps`` and store what they change."""
    keys = [*scd2.SCOPE, *scd2.KEY]
    first, last = days[0][0], days[-1][0]
    # The open versions stand for their charts' last snapshot before these dates.
    before = open_versions(spark, steps).select(
        *keys, F.lit(first - dt.timedelta(days=1)).alias("run_date"), *scd2.TRACKED, "rental_id",
        F.col("start_date").alias("began"))
    listed = rows.where(F.col("run_date").between(F.lit(first), F.lit(last)))
    spans = scd2.version_spans(before.unionByName(listed, allowMissingColumns=True), carry=["rental_id", "began"])
    name = uuid.uuid4().hex
    spans.write.parquet(f"{root}/spans={name}")  # read several times below
    spans = spark.read.parquet(f"{root}/spans={name}")

    fresh = spans.where("rental_id is null")
    begun = {r["start_date"]: r["count"] for r in fresh.groupBy("start_date").count().collect()}
    last_key = _stored(spark, steps[-1:], APPLIED).agg(F.max("rental_id")).first()[0] or 0
    keyed = surrogate_keys(fresh.drop("rental_id"), "rental_id", order_by=["start_date", "ordering", *keys],
                           bucket_by=["start_date", "ordering"], start=last_key + 1).select(*VERSION_COLUMNS)
    kept = spans.where("rental_id is not null").withColumn("start_date", F.col("began")).select(*VERSION_COLUMNS)
    versions = keyed.unionByName(kept)

    forever = F.lit(scd2.OPEN_END)
    closed = F.col("end_date") < forever
    since = next((k for k, step in enumerate(reversed(steps)) if step.has_open_set), len(steps))
    whole = since + len(days) >= OPEN_SET_AFTER
    changes = versions.select("*", F.inline(F.array_compact(F.array(
        F.when(F.col("start_date") >= F.lit(first), F.struct(F.lit(BEGUN).alias("change"), F.col("start_date").alias("as_of"))),
        F.when(closed, F.struct(F.lit(CLOSED).alias("change"), F.date_add("end_date", 1).alias("as_of"))),
        F.when(~closed & F.lit(whole), F.struct(F.lit(OPEN_SET).alias("change"), F.lit(last).alias("as_of")))))))
    changes = changes.withColumn("end_date", F.when(F.col("change") == CLOSED, F.col("end_date")).otherwise(forever))
    # Each date has a row of its own with the largest key up to it, so one that changes nothing is known too.
    tops = itertools.accumulate(begun.get(day, 0) for day, _ in days)
    applied = spark.createDataFrame([(APPLIED, day, last_key + top) for (day, _), top in zip(days, tops)],
                                    "change string, as_of date, rental_id bigint")
    inputs = spark.createDataFrame(days, "as_of date, input string")
    (changes.unionByName(applied, allowMissingColumns=True).join(inputs, "as_of").hint("rebalance", "as_of", "change")
     .write.partitionBy("as_of", "input", "change").parquet(f"{root}/write={name}"))
    return [Step(day, checksum, f"{root}/write={name}/as_of={day}/input={checksum}", whole and day == last)
            for day, checksum in days]


def advance_history(spark: SparkSession, root: str, snapshots: DataFrame, after: Sequence[Step] = (),
                    dates_at_once: int = DATES_AT_ONCE) -> list[Step]:
    """Apply all run dates of ``snapshots`` in order and return the steps that hold the result.

    Steps already stored below ``root`` for the same input are used as they
    are.  With ``after`` the history continues from those steps, whatever
    input they were made from; ``snapshots`` then holds later dates only.
    One row per run date reaches the driver.
    """
    rows = snapshots.select(*scd2.SCOPE, *scd2.KEY, "run_date", *scd2.TRACKED)
    content = F.xxhash64(*[c for c in rows.columns if c != "run_date"]).cast("decimal(38,0)")
    dates = rows.groupBy("run_date").agg(F.count("*").alias("n"), F.sum(content).alias("sum"))
    checksum, chain = after[-1].checksum if after else f"rules {RULES}", []
    for day, n, total in dates.orderBy("run_date").collect():
        checksum = hashlib.sha256(f"{checksum} {day} {n} {total}".encode()).hexdigest()[:32]
        chain.append((day, checksum))
    stored = stored_steps(spark, root)
    known = list(itertools.takewhile(stored.__contains__, chain))
    steps = [*after, *map(stored.__getitem__, known)]
    for k in range(len(known), len(chain), dates_at_once):
        steps += _apply(spark, root, rows, steps, chain[k:k + dates_at_once])
    return steps
