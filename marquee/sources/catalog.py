"""Catalog dumps: read headered TSV (gzip or plain) and conform to typed tables.

The dumps hold every column as text with the two characters ``\\N`` for a
missing value.  Reading turns quoting off, so a stray ``"`` never joins two
fields, and uses an explicit all-string schema per dump.  Conforming renames,
nulls the marker and types each column with native expressions.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import digits_int, json_string_array, split_list, unmark

# Column names of each dump, in file order.
DUMP_COLUMNS = {
    "title_basics": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                     "startYear", "endYear", "runtimeMinutes", "genres"],
    "title_akas": ["titleId", "ordering", "title", "region", "language", "types",
                   "attributes", "isOriginalTitle"],
    "title_crew": ["tconst", "directors", "writers"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "title_ratings": ["tconst", "averageRating", "numVotes"],
    "name_basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                    "knownForTitles"],
}

# Warehouse table written from each dump.
DUMP_TABLE = {
    "title_basics": "titles", "name_basics": "people", "title_principals": "principals",
    "title_ratings": "title_ratings", "title_crew": "crew", "title_akas": "akas",
}


def dump_schema(name: str) -> T.StructType:
    """The all-text schema of one dump."""
    return T.StructType([T.StructField(c, T.StringType()) for c in DUMP_COLUMNS[name]])


def read_dump_tsv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a headered tab-separated dump: a file or a folder of them (gzip is decompressed natively).

    The rows equal the text of the file: quotes mean nothing, an empty field is
    an empty text, and ``conform`` turns ``\\N`` into null.  Lines that equal
    the header are headers, however many files the dump has.
    """
    columns = DUMP_COLUMNS[name]
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != "\t".join(columns))
    fields = F.split(F.regexp_replace("value", "\r$", ""), "\t", -1)
    return lines.select(*(F.get(fields, F.lit(k)).alias(c) for k, c in enumerate(columns)))


def conform_titles(raw: DataFrame) -> DataFrame:
    """Titles: renamed, missing markers null, years as int, genres as an array."""
    adult = unmark("isAdult")
    return raw.select(
        unmark("tconst").alias("imdb_id"),
        unmark("titleType").alias("title_type"),
        unmark("primaryTitle").alias("primary_title"),
        unmark("originalTitle").alias("original_title"),
        F.when(adult == "1", F.lit(True)).when(adult == "0", F.lit(False)).alias("is_adult"),
        digits_int(unmark("startYear")).alias("start_year"),
        digits_int(unmark("endYear")).alias("end_year"),
        digits_int(unmark("runtimeMinutes")).alias("runtime_minutes"),
        split_list(unmark("genres")).alias("genres"))


def conform_people(raw: DataFrame) -> DataFrame:
    """People: years as int, professions and known-for ids as arrays."""
    return raw.select(
        unmark("nconst").alias("name_id"),
        unmark("primaryName").alias("primary_name"),
        digits_int(unmark("birthYear")).alias("birth_year"),
        digits_int(unmark("deathYear")).alias("death_year"),
        split_list(unmark("primaryProfession")).alias("primary_profession"),
        split_list(unmark("knownForTitles")).alias("known_for_titles"))


def conform_principals(raw: DataFrame) -> DataFrame:
    """Principal credits with the JSON character list parsed."""
    return raw.select(
        unmark("tconst").alias("imdb_id"),
        digits_int(unmark("ordering")).alias("ordering"),
        unmark("nconst").alias("name_id"),
        unmark("category").alias("category"),
        unmark("job").alias("job"),
        json_string_array(unmark("characters")).alias("characters"))


def conform_title_ratings(raw: DataFrame) -> DataFrame:
    """Ratings: average as double, votes as bigint."""
    return raw.select(
        unmark("tconst").alias("imdb_id"),
        unmark("averageRating").try_cast("double").alias("average_rating"),
        digits_int(unmark("numVotes"), "bigint").alias("num_votes"))


def conform_crew(raw: DataFrame) -> DataFrame:
    """One row per title, role and person; a person listed twice in a list counts once."""
    def people(c: str):
        return F.array_distinct(F.coalesce(split_list(unmark(c), keep_empty_items=False),
                                           F.array().cast("array<string>")))
    roles = F.array(
        F.struct(F.lit("director").alias("role"), people("directors").alias("ids")),
        F.struct(F.lit("writer").alias("role"), people("writers").alias("ids")))
    per_role = raw.select(unmark("tconst").alias("imdb_id"), F.inline(roles))
    return per_role.select("imdb_id", "role", F.explode("ids").alias("name_id"))


def conform_title_akas(raw: DataFrame) -> DataFrame:
    """Alternative titles as text, missing markers null."""
    return raw.select(*[unmark(c).alias(c) for c in DUMP_COLUMNS["title_akas"]])


CONFORM = {
    "title_basics": conform_titles,
    "name_basics": conform_people,
    "title_principals": conform_principals,
    "title_ratings": conform_title_ratings,
    "title_crew": conform_crew,
    "title_akas": conform_title_akas,
}


# File name of each dump as published: dots instead of underscores, gzip TSV.
DUMP_FILES = {name: name.replace("_", ".") + ".tsv.gz" for name in DUMP_COLUMNS}


def read_dump_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six dumps of a landed folder (``title.basics.tsv.gz`` and so on)."""
    return {name: read_dump_tsv(spark, f"{folder.rstrip('/')}/{file}", name)
            for name, file in DUMP_FILES.items()}


def ingest(raw_dumps: dict[str, DataFrame], out_root: str) -> dict[str, str]:
    """Conform each dump and write its table below ``out_root``, replacing it.

    Returns the written path per table.  Each table is repartitioned only by
    the writer's file layout; conforming is a narrow map with no shuffle.
    """
    paths = {}
    for dump, df in raw_dumps.items():
        table = DUMP_TABLE[dump]
        path = f"{out_root.rstrip('/')}/{table}"
        CONFORM[dump](df).write.mode("overwrite").parquet(path)
        paths[table] = path
    return paths


def store_dumps(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Store the dumps of a landed folder as text tables, replacing earlier ones, and profile them.

    Tables are named after their dumps (``title.basics``); only the missing
    marker becomes null.  Returns per table and column how many ``rows``,
    ``nulls``, ``empties`` (empty texts) and ``characters`` it has.
    """
    profiles = []
    for name, dump in read_dump_folder(spark, folder).items():
        table = name.replace("_", ".")
        path = f"{out_root.rstrip('/')}/{table}"
        dump.select(*(unmark(c).alias(c) for c in dump.columns)).write.mode("overwrite").parquet(path)
        facts = [F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.count("*").alias("rows"),
                          F.count_if(F.col(c).isNull()).alias("nulls"), F.count_if(F.col(c) == "").alias("empties"),
                          F.coalesce(F.sum(F.char_length(c)), F.lit(0)).alias("characters")) for c in dump.columns]
        profiles.append(spark.read.schema(dump.schema).parquet(path).agg(F.array(*facts).alias("facts"))
                        .select(F.inline("facts")))
    return functools.reduce(DataFrame.unionByName, profiles)
