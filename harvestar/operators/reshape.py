"""Reshaping operators: unpivot, tagged union, sorting, first rows, column profiles."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR_COLUMN = re.compile(r"^y?([0-9]{4})$")


def year_columns(df: DataFrame) -> list[str]:
    """Columns named for a year (``1974`` or ``y1974``), in year order."""
    found = [c for c in df.columns if YEAR_COLUMN.match(c)]
    return sorted(found, key=lambda c: int(YEAR_COLUMN.match(c).group(1)))


def unpivot_years(df: DataFrame, id_cols: Sequence[str], value_col: str = "cell") -> DataFrame:
    """Turns a row-per-item, column-per-year matrix into one row per item and year.

    The year is taken from each column's name. Blank and NULL cells still give a row.
    """
    years = year_columns(df)
    long = df.unpivot(list(id_cols), years, "_year_col", value_col)
    return long.withColumn("year", F.regexp_extract("_year_col", r"([0-9]{4})$", 1).cast("int")).drop("_year_col")


def union_tagged(parts: Sequence[tuple[DataFrame, dict[str, object]]]) -> DataFrame:
    """Duplicate-removing union of tables, each given constant tag columns (NULL allowed)."""
    out = None
    for df, tags in parts:
        tagged = df.withColumns({k: (F.lit(v) if v is not None else F.lit(None).cast("string"))
                                 for k, v in tags.items()})
        out = tagged if out is None else out.unionByName(tagged)
    return out.distinct()


def sort_keys(*keys: str | Column, descending: Sequence[str] = ()) -> list[Column]:
    """Sort expressions with NULLs last in both directions."""
    out = []
    for k in keys:
        if isinstance(k, Column):
            out.append(k)
        elif k in descending:
            out.append(F.col(k).desc_nulls_last())
        else:
            out.append(F.col(k).asc_nulls_last())
    return out


def sort_rows(df: DataFrame, *keys: str, descending: Sequence[str] = ()) -> DataFrame:
    """Sorts ascending with NULLs last (descending for the keys named in ``descending``)."""
    return df.orderBy(*sort_keys(*keys, descending=descending))


def first_rows(df: DataFrame, order_by: Sequence[Column], n: int | None = None) -> DataFrame:
    """First ``n`` rows in order; ``n`` of 0 or None means all rows. A limit after a sort
    runs as a per-task top-n followed by one small merge."""
    ordered = df.orderBy(*order_by)
    return ordered.limit(n) if n else ordered


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: distinct_values counts its distinct values (NULL counts as one
    value, text compared exactly), and kept is false for a column with a single value.

    Every cell becomes a (column, value) pair; the distinct pairs are found by one hash
    aggregation that combines repeats map-side, so a column holding one value everywhere
    costs one row per task.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns
    ]))
    return (
        df.select(pairs.alias("p")).select("p.*")
        .groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
        .withColumn("kept", F.col("distinct_values") != 1)
    )


def drop_constant_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Removes columns holding a single value (all NULL counts as one value)."""
    constant = {r["column_name"] for r in profile_columns(df).where(~F.col("kept")).collect()}
    return df.select(*[c for c in df.columns if c not in constant or c in keep])
