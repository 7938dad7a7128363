"""Key and reference audits: the constraints Parquet cannot enforce, counted."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Primary keys of the catalog tables.
CATALOG_KEYS = {
    "titles": ["imdb_id"],
    "people": ["name_id"],
    "principals": ["imdb_id", "ordering"],
    "title_ratings": ["imdb_id"],
    "crew": ["imdb_id", "role", "name_id"],
}


def _one(df: DataFrame, **labels) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()],
                     F.col("v").cast("bigint").alias("violations"))


def audit_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Two rows per table: repeated non-null keys ('pk_unique') and null keys ('pk_not_null')."""
    out = None
    for name, key in keys.items():
        df = tables[name]
        any_null = F.lit(False)
        for c in key:
            any_null = any_null | F.col(c).isNull()
        unique = (df.where(~any_null).groupBy(*key).count().where("count > 1")
                  .agg(F.count(F.lit(1)).alias("v")))
        nulls = df.agg(F.count_if(any_null).alias("v"))
        part = _one(unique, table=name, rule="pk_unique").unionByName(
            _one(nulls, table=name, rule="pk_not_null"))
        out = part if out is None else out.unionByName(part)
    return out


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    target: str
    target_column: str
    is_array: bool = False


def audit_foreign_keys(tables: dict[str, DataFrame], rules: list[ForeignKey]) -> DataFrame:
    """Orphan counts per reference; a null reference passes.

    Each rule is a left anti-join of the referencing values against the
    target's distinct keys, so no side is collected or broadcast unchecked.
    """
    out = None
    for r in rules:
        src = tables[r.table]
        value = F.explode(r.column) if r.is_array else F.col(r.column)
        refs = src.select(value.alias("ref")).where(F.col("ref").isNotNull())
        keys = tables[r.target].select(F.col(r.target_column).alias("ref")).distinct()
        orphans = refs.join(keys, "ref", "left_anti").agg(F.count(F.lit(1)).alias("v"))
        part = orphans.select(F.lit(r.table).alias("table"), F.lit(r.column).alias("column"),
                              F.lit(f"{r.target}.{r.target_column}").alias("target"),
                              F.col("v").cast("bigint").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out


def audit_columns(tables: dict[str, DataFrame], unique: dict[str, list[str]],
                  required: dict[str, list[str]]) -> DataFrame:
    """Repeated values per unique column and nulls per required column, one row per rule."""
    parts = []
    for name, columns in unique.items():
        for c in columns:
            repeated = (tables[name].where(F.col(c).isNotNull()).groupBy(c).count().where("count > 1")
                        .agg(F.count("*").alias("v")))
            parts.append(_one(repeated, table=name, column=c, rule="unique"))
    for name, columns in required.items():
        nulls = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        counts = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns]))
        parts.append(nulls.select(counts).select(
            F.lit(name).alias("table"), "column", F.lit("not_null").alias("rule"), F.col("v").alias("violations")))
    return reduce(DataFrame.unionByName, parts)
