"""Columns whose text follows from one or two others, as candidates for lookup tables.

A column follows from others if every combination of their values goes with a single value of it.
Most columns don't, and a small sample of rows is enough to show that. Only what the sample leaves
possible is checked over the whole table, by one aggregation per combination of columns.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.operators.reshape import profile_columns
from harvestar.sources.tables import read_table

MEASURES = ("value", "cv_percent")
SAMPLE_ROWS = 20_000
SCHEMA = "dependent STRING, determinant_1 STRING, determinant_2 STRING, lookup_rows BIGINT"


def possible_dependents(sample: pd.DataFrame) -> dict[tuple[str, ...], list[str]]:
    """For every column and pair of columns, the other columns that no sampled row rules out."""
    codes = sample.apply(lambda column: pd.factorize(column, use_na_sentinel=False)[0])
    found = {}
    for size in (1, 2):
        for chosen in combinations(sorted(codes.columns), size):
            rest = [c for c in codes.columns if c not in chosen]
            groups = codes.groupby(list(chosen))[rest]
            single = (groups.max() == groups.min()).all()
            found[chosen] = [c for c in rest if single[c]]
    return found


def _checked(rows: DataFrame, chosen: tuple[str, ...], dependents: list[str]) -> DataFrame:
    """The ``dependents`` that follow from the ``chosen`` columns in all rows. Values are compared by a
    64-bit hash, which is as good as the text and combines in place."""
    value = lambda c: F.xxhash64(F.col(c).isNull(), c)
    groups = rows.groupBy(*chosen).agg(*[(F.min(value(c)) == F.max(value(c))).alias(f"_{c}") for c in dependents])
    result = groups.agg(F.count(F.lit(1)).alias("lookup_rows"), *[F.min(f"_{c}").alias(f"_{c}") for c in dependents])
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("dependent"), F.col(f"_{c}").alias("holds")) for c in dependents]))
    second = F.lit(chosen[1]) if len(chosen) > 1 else F.lit(None).cast("string")
    return result.select(each.alias("d"), "lookup_rows").where("d.holds").select(
        "d.dependent", F.lit(chosen[0]).alias("determinant_1"), second.alias("determinant_2"), "lookup_rows")


def dependent_columns(rows: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per column and each column or pair that it follows from, with the number of rows that a
    lookup table would have. A pair isn't listed if one of its columns is enough. NULL is a value."""
    if len(rows.columns) < 2 or rows.isEmpty():
        return rows.sparkSession.createDataFrame([], SCHEMA)
    possible = possible_dependents(rows.limit(sample_rows).toPandas())

    def check(size: int, known: set[tuple[str, str]]) -> list:
        parts = []
        for chosen, dependents in possible.items():
            dependents = [c for c in dependents if not any((one, c) in known for one in chosen)]
            if len(chosen) == size and dependents:
                parts.append(_checked(rows, chosen, dependents))
        return reduce(DataFrame.unionByName, parts).collect() if parts else []  # a row per pair of column names

    single = check(1, set())
    double = check(2, {(r.determinant_1, r.dependent) for r in single})
    return rows.sparkSession.createDataFrame([tuple(r) for r in single + double], SCHEMA)


def census_lookup_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Dump columns, measures and constant columns aside, that one or two others determine."""
    texts = read_table(spark, folder, "census_dump").drop(*MEASURES)
    varying = [r["column_name"] for r in profile_columns(texts).where("kept").collect()]
    return dependent_columns(texts.select(*varying))
