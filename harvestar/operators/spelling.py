"""Matches misspelt texts to the known texts that they most resemble, without comparing all with all.

Two texts that are at most d single-character edits apart have a spelling in common once up to d
characters are left out of each. So both sides are indexed by all such shortened spellings, a join
finds the candidates, and their edit distance is then checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_shorter(texts: Column) -> Column:
    """All distinct spellings that lack one character of one of ``texts``."""
    def without_each(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))
    return F.array_distinct(F.flatten(F.transform(texts, without_each)))


def _index(texts: DataFrame, name: str, max_distance: int) -> DataFrame:
    """A row for each distinct text and hash of a shortened spelling of it."""
    # Few short texts have many spellings, so they are spread before they are shortened.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = texts.repartition(tasks, name).withColumns({"_last": F.array(name), "_all": F.array(name)})
    for _ in range(max_distance):
        rows = rows.withColumn("_last", _one_shorter(F.col("_last"))).withColumn("_all", F.concat("_all", "_last"))
    hashes = F.array_distinct(F.transform("_all", lambda spelling: F.xxhash64(spelling)))
    return rows.select(name, F.explode(hashes).alias("_spelling"))


def closest_texts(requests: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each distinct text of ``requests`` (column request), the closest text of ``known`` (column text).

    Returns request, distance (characters to insert, delete or replace), candidates (known texts at
    that distance) and text, which is NULL if there are several candidates. Without a known text
    within ``max_distance``, distance is NULL and candidates 0. Characters are code points; case and
    spaces count. NULLs are left out. Meant for short texts, such as names: a text of n characters has
    up to n ** max_distance shortened spellings.
    """
    wanted = requests.select("request").where("request is not null").distinct()
    texts = known.select("text").where("text is not null").distinct()
    pairs = (_index(wanted, "request", max_distance).join(_index(texts, "text", max_distance), "_spelling")
             .select("request", "text").distinct()
             .withColumn("distance", F.levenshtein("request", "text")).where(F.col("distance") <= max_distance))
    closest = (pairs.groupBy("request", "distance").agg(F.count("*").alias("candidates"), F.min("text").alias("text"))
               .groupBy("request").agg(F.min_by(F.struct("distance", "candidates", "text"), "distance").alias("best")))
    return wanted.join(closest, "request", "left").select(
        "request", "best.distance", F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.text")).alias("text"))
