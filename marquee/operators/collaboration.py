"""How many shared titles lie between a person and everyone else in the credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def busiest_person(credits: DataFrame) -> str | None:
    """The person credited on the most different titles, the smallest id on ties."""
    titles = credits.groupBy("name_id").agg(F.count_distinct("imdb_id").alias("titles"))
    row = titles.orderBy(F.desc("titles"), "name_id").first()
    return row and row.name_id


def distances(spark: SparkSession, credits: DataFrame, start: str | None, folder: str) -> DataFrame:
    """Each person that shared titles connect with ``start``, with the smallest number of them.

    ``credits`` holds ``name_id`` and ``imdb_id``; rows without either link
    nobody.  Each round goes from the people found last to their titles and on
    to everyone credited there, and is stored below ``folder``, a new folder.
    People of one title are at most one apart, so only the round before has to
    be left out, and a round costs the credits it touches.  The credits are
    filtered by semi joins before anything is grouped: the many titles of one
    person, or a title's many people, may be spread over tasks.
    """
    links = f"{folder}/links"
    credits.select("name_id", "imdb_id").dropna().distinct().write.parquet(links)
    links = spark.read.parquet(links)

    def stored(found: DataFrame, kind: str, distance: int) -> DataFrame:
        path = f"{folder}/{kind}/distance={distance}"
        found.write.parquet(path)
        return spark.read.schema(found.schema).parquet(path)

    people = stored(links.where(F.col("name_id") == F.lit(start)).select("name_id").distinct(), "people", 0)
    titles, distance = None, 0
    while not people.isEmpty():
        met = links.join(people, "name_id", "left_semi").select("imdb_id").distinct()
        titles = stored(met if titles is None else met.join(titles, "imdb_id", "left_anti"), "titles", distance)
        distance += 1
        others = links.join(titles, "imdb_id", "left_semi").select("name_id").distinct()
        people = stored(others.join(people, "name_id", "left_anti"), "people", distance)
    return spark.read.schema("name_id string, distance int").parquet(f"{folder}/people")


def collaboration_distance(credits: DataFrame, people: DataFrame, reached: DataFrame) -> DataFrame:
    """Everyone in the credits with name and distance, null where no chain of titles leads there."""
    names = people.groupBy("name_id").agg(F.min("primary_name").alias("primary_name"))
    everyone = credits.select("name_id").dropna().distinct()
    return everyone.join(names, "name_id", "left").join(reached, "name_id", "left").select("name_id", "primary_name", "distance")
