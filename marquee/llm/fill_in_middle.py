"""Fill-in-the-middle texts: a document's middle moved behind its prefix and suffix.

A text is cut between words.  One match of a repeated group over the whole
text keeps the end of every repetition, which gives both the number of words
and the places of the two cuts; Spark then puts the parts together.  Where to
cut, and in which form, follows from the document's id alone, so a repeated or
restarted run gives the same texts.
"""

from __future__ import annotations

import re

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_SPACE = r"\x20\x09-\x0D"
# A unit is a word with the white space before it; white space at the end of a text is one of its own.
_UNITS = regex.compile(f"([{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+)*")
_WORD_END = regex.compile(f"[^{_SPACE}](?=[{_SPACE}])")
# Characters matched at once; a match holds some hundred bytes for each of its words.
STRETCH = 1_000_000


def unit_ends(text: str) -> list[int]:
    """Where each unit of ``text`` ends; very long texts are matched in stretches of whole units."""
    ends, begin = [], 0
    while begin < len(text):
        cut = _WORD_END.search(text, begin + STRETCH)
        stop = cut.end() if cut else len(text)
        ends += _UNITS.fullmatch(text, begin, stop).ends(1)
        begin = stop
    return ends


_CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix", "middle")])


@F.pandas_udf(_CUTS)
def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Units of each text, characters before its first cut, and between both cuts."""
    rows = []
    for text, *draws in zip(texts, first, second):
        ends = [0, *unit_ends(text)]
        begin, end = sorted(ends[draw % len(ends)] for draw in draws)
        rows.append((len(ends) - 1, begin, end - begin))
    return pd.DataFrame(rows, columns=_CUTS.names)


def _check(marks: tuple[str, str, str]) -> None:
    """Marks must not run into each other, or a text could not be told from them."""
    for a in marks:
        for b in marks:
            if not a or any(a.endswith(b[:k]) for k in range(1, len(b))) or (a is not b and a in b):
                raise ValueError(f"marks {a!r} and {b!r} can overlap")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   marks: tuple[str, str, str] = MARKS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The training text of every document.

    ``percent`` of the documents are rearranged, and of those
    ``suffix_first_percent`` begin with their suffix.  Returns the document's
    id, ``n`` (its units), ``form``, ``prefix_chars`` and ``middle_chars``
    (code points, null in plain texts) and ``output``.  Empty texts and those
    that contain a mark stay plain.  Null texts count as empty, null ids as an
    empty id; rows with equal ids are cut by the same draws.
    """
    _check(marks)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), *draws)
    rows = rows.select("*", _cuts("text", "draw0", "draw1").alias("cut"))
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= percent), PLAIN)
            .when(F.col("draw3") % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    rows = rows.withColumn("form", form)

    def part(begin: Column | int, length: Column) -> Column:
        return F.substring("text", F.lit(1) + begin, length)

    before, moved = F.col("cut.prefix").cast("int"), F.col("cut.middle").cast("int")
    prefix = F.concat(F.lit(marks[0]), part(0, before))
    suffix = F.concat(F.lit(marks[1]), part(before + moved, F.length("text")))
    middle = F.concat(F.lit(marks[2]), part(before, moved))
    output = (F.when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
              .when(F.col("form") == SUFFIX_FIRST, F.concat(suffix, prefix, middle)).otherwise(F.col("text")))
    cut = F.col("form") != PLAIN
    return rows.select(F.col("id").alias(id_column), "cut.n", "form",
                       F.when(cut, F.col("cut.prefix")).alias("prefix_chars"),
                       F.when(cut, F.col("cut.middle")).alias("middle_chars"), output.alias("output"))


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of the given form was made from."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
