"""Secrets in documents, with the parts of one credential linked to each other.

Some texts are secrets by their form alone and always reported.  Others, such
as forty mixed characters or an address, mean something only beside the rest
of a credential.  These weak candidates are reported when the parts that
complete them stand in the same scope: a secret key near an access
identifier, an endpoint near both.

Everything runs as expressions and joins.  A match's place follows from the
lengths of the matches and of the text between them, so no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import written

# Characters between the parts of one credential at most.
SCOPE = 400


@dataclass(frozen=True)
class Kind:
    """One kind of match; ``value`` is the group that needs ``least`` characters, 0 the whole match."""

    name: str
    pattern: str
    value: int = 0
    least: int = 1


# Reported wherever they stand, in the order in which equal places are listed.
STRONG = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value=1, least=6),
    Kind("access", r"AKIA[A-Z0-9]+", least=20),
    Kind("hex", r"[0-9a-f]{24,}"),
)
# Reported near their complements only.
SECRET_KEY = Kind("secret_key", r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")
ENDPOINT = Kind("endpoint", r"""\bhttps?://[^\s"'<>]+""")
KINDS = (*STRONG, SECRET_KEY, ENDPOINT)


def _matches(text: Column, kind: Kind) -> Column:
    """Per match the characters before it (since the last one), its own and its value's."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value))
    gaps = F.split(text, kind.pattern, -1)
    lengths = F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("all"),
                                       values.alias("value")),
                          lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["all"]).alias("all"),
                                             F.length(m["value"]).alias("value")))
    return F.when(text.rlike(kind.pattern), lengths)


def _spans(scanned: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of every match that is long enough; ``kind`` is its place in KINDS."""
    exploded = None
    for number, kind in enumerate(KINDS):
        rows = scanned.where(F.col(kind.name).isNotNull()).select(
            "row", F.lit(number).alias("kind"), F.posexplode(kind.name).alias("n", "m"))
        exploded = rows if exploded is None else exploded.unionByName(rows)
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    least = F.array(*(F.lit(k.least) for k in KINDS))
    end = F.sum(F.col("m.gap") + F.col("m.all")).over(so_far)
    return exploded.select("row", "kind", (end - F.col("m.all")).alias("start"), end.alias("end"),
                           (F.col("m.value") >= least[F.col("kind")]).alias("kept")).where("kept").drop("kept")


def _near(candidates: DataFrame, complements: DataFrame, scope: int) -> DataFrame:
    """Candidates that begin at most ``scope`` characters before or after a complement in the same row.

    Both sides are dealt into stretches of text a scope long, a complement also
    into the stretches that it reaches, so that only near parts ever meet.
    """
    reach = F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))
    there = complements.select("row", F.explode(reach).alias("stretch"), F.col("start").alias("its_start"),
                               F.col("end").alias("its_end"))
    here = candidates.withColumn("stretch", F.floor(F.col("start") / scope))
    close = [here["row"] == there["row"], here["stretch"] == there["stretch"],
             here["start"].between(there["its_start"] - scope, there["its_end"] + scope)]
    return here.join(there, close, "left_semi").drop("stretch")


def linked(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Strong matches, and weak ones whose complements stand within ``scope`` characters."""
    number = {kind.name: k for k, kind in enumerate(KINDS)}
    of = lambda *names: spans.where(F.col("kind").isin(*(number[n] for n in names)))
    keys = _near(of("secret_key"), of("access"), scope)
    ends = _near(_near(of("endpoint"), of("access"), scope), keys.unionByName(of("assign")), scope)
    return of(*(k.name for k in STRONG)).unionByName(keys).unionByName(ends)


def scan(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
         scope: int = SCOPE) -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``start, order, kind, end``.

    Places are in characters, the end exclusive, in order of start and then of
    kind.  Whole texts are read; null counts as empty and repeated rows are
    kept apart.  Documents without secrets have an empty array; an empty table
    gives no rows.  Intermediate tables go below ``folder``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = [_matches(text, kind) for kind in KINDS]
    identified = text.rlike(STRONG[1].pattern)  # weak parts need an access identifier in the document
    parts[len(STRONG):] = [F.when(identified, p) for p in parts[len(STRONG):]]
    scanned = written(docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                                  *(p.alias(k.name) for p, k in zip(parts, KINDS))), f"{folder}/matches")
    spans = written(_spans(scanned), f"{folder}/spans")
    names = F.array(*(F.lit(k.name) for k in KINDS))
    found = linked(spans, scope).groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", F.col("kind").alias("order"), names[F.col("kind")].alias("kind"), "end"))).alias("spans"))
    empty = F.array().cast(found.schema["spans"].dataType)
    return scanned.select("id", "row").join(found, "row", "left").select(
        F.col("id").alias(id_column), F.coalesce("spans", empty).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
