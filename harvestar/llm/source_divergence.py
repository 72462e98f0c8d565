"""How far the sources of a language differ in their words.

Every (language, source) group is a row of a matrix of term counts, and every common term of the
language a column. A group's smoothed share of each term gives its profile; two groups differ by
the sum of the absolute differences over all terms.

Most of the matrix is empty. It is kept as a quadtree with K x K children per node, in which an
all-zero quadrant is one missing child. For a pair of groups, both trees are descended together,
and only where one of them has counts. All terms that neither group uses have the same difference,
so they are priced at once: their number times that difference.

Tasks get tiles of ``ROWS`` groups by about ``COLUMNS`` terms, so no task depends on the size of a group.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestar.llm.components import stored
from harvestar.sources.tables import read_table

K = 4
ROWS, COLUMNS = 64, 1024
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
UNIT, PRIOR = 1_000_000_000, 5  # shares are whole billionths; each term starts with PRIOR occurrences
_PIECE = 1 << 20
_HELD = 500_000  # distinct terms that a task counts before it passes them on
# ASCII other than letters separates terms; only A-Z are folded.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _terms(text: str):
    """Lists of the terms of a text, about a megabyte at a time."""
    data, at = text.encode().translate(_FOLD), 0
    while at < len(data):
        end = data.find(b" ", at + _PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _counted(batches):
    groups: dict[tuple, tuple[Counter, Counter]] = {}

    def rows():
        columns = [], [], [], [], []
        for (lang, source), (times, documents) in groups.items():
            # A row without a term stands for the group itself, which may have no terms.
            for column, values in zip(columns, ([lang] * (len(times) + 1), [source] * (len(times) + 1), [None, *times],
                                                [0, *times.values()], [0, *(documents[t] for t in times)])):
                column.extend(values)
        groups.clear()
        terms = pa.array(columns[2], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), terms,
                                           pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                                          ["lang", "source", "term", "times", "documents"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            times, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            before, own = len(times), set()
            for terms in _terms(text):
                times.update(terms)
                own.update(terms)
            documents.update(own)
            held += len(times) - before
            if held >= _HELD:
                yield rows()
                held = 0
    yield rows()


def share(times: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one. Exact at any size."""
    over = (times + PRIOR).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", over, (total + PRIOR * terms).cast("decimal(19,0)"))


def _pyramid(used: np.ndarray) -> list[np.ndarray]:
    """Levels of the tree from the root to the cells: which quadrants hold a count."""
    levels = [used]
    while len(levels[0]) > 1:
        side = len(levels[0]) // K
        levels.insert(0, levels[0].reshape(side, K, side, K).any(axis=(1, 3)))
    return levels


def tile_differences(left: np.ndarray, right: np.ndarray, left_zero: np.ndarray, right_zero: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row of ``left`` and of ``right`` (shares, 0 where a group lacks the term): the summed
    absolute difference over the columns that either uses, and the number of such columns. The
    other two give each row's share of a term that it lacks."""
    side = K
    while side < max(len(left), len(right), left.shape[1]):
        side *= K
    trees = []
    for shares in (left, right):
        used = np.zeros((side, side), bool)
        used[:len(shares), :shares.shape[1]] = shares > 0
        trees.append(_pyramid(used))
    a = b = c = np.zeros(1, np.int64)
    step = np.arange(K)
    for own, other in zip(trees[0][1:], trees[1][1:]):
        a, b, c = (np.broadcast_to(x, (len(a), K, K, K)).ravel() for x in (
            (a * K)[:, None, None, None] + step[:, None, None], (b * K)[:, None, None, None] + step[:, None], (c * K)[:, None, None, None] + step))
        width = side // len(own)  # rows that a quadrant covers
        kept = (own[a, c] | other[b, c]) & (a * width < len(left)) & (b * width < len(right))
        a, b, c = a[kept], b[kept], c[kept]
    x, y = left[a, c], right[b, c]
    gap = np.abs(np.where(x > 0, x, left_zero[a]) - np.where(y > 0, y, right_zero[b]))
    pair, shape = a * len(right) + b, (len(left), len(right))
    # Sums of up to COLUMNS shares are exact as doubles.
    return (np.bincount(pair, gap, len(left) * len(right)).astype(np.int64).reshape(shape),
            np.bincount(pair, minlength=len(left) * len(right)).reshape(shape))


def _tile(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Differences of all pairs of a tile's groups. Every group of a block has a row without a term,
    so that those without counts here take part."""
    lang, _, first, second = key
    column, terms = pd.factorize(cells["term"])
    sides = []
    for block in (first, second):
        own = (cells["block"] == block).to_numpy()
        row, names = pd.factorize(cells["source"][own])
        shares, absent = np.zeros((len(names), len(terms)), np.int64), np.zeros(len(names), np.int64)
        absent[row] = cells["absent"][own]
        row, used = row[column[own] >= 0], own & (column >= 0)
        shares[row, column[used]] = cells["share"][used]
        sides.append((shares, absent, np.asarray(names, object)))
    (left, left_absent, a), (right, right_absent, b) = sides
    value, count = tile_differences(left, right, left_absent, right_absent)
    i, j = np.nonzero((a[:, None] < b[None, :]).astype(bool) if first == second else np.ones(value.shape, bool))
    return pd.DataFrame({"lang": lang, "a": a[i], "b": b[j], "value": value[i, j], "used": count[i, j],
                         "absent": np.abs(left_absent[i] - right_absent[j])})


def source_differences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compares the (lang, source) groups of ``docs`` (text, lang, source; null counts as empty).

    Returns (lang, source, part, item, value, rank). Part ``pair`` has every other source of the
    language as item, and how far the two differ. Part ``term`` has the ``top`` terms that the group
    uses more than its language does, with the difference. Terms in fewer than ``least_documents``
    rows of a language don't count; without any, groups differ by 0. Other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = stored(texts.mapInArrow(_counted, "lang string, source string, term string, times bigint, documents bigint")
                     .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents")), "terms")
    common = stored(counted.where("term is not null").groupBy("lang", "term")
                    .agg(F.sum("documents").alias("documents"), F.sum("times").alias("lang_times"))
                    .where(F.col("documents") >= least_documents).drop("documents"), "common-terms")
    matrix = stored(counted.drop("documents").join(common, ["lang", "term"]), "matrix")
    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    groups = stored(
        counted.where("term is null").select("lang", "source")
        .join(matrix.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
        .withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0))
        .withColumn("strips", F.greatest(F.lit(1), F.ceil(F.col("terms") / COLUMNS)).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("source"), F.ceil(F.count("*").over(Window.partitionBy("lang")) / ROWS)).cast("int"))
        .withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("lang")) / ROWS).cast("int")), "groups")

    used = matrix.join(groups, ["lang", "source"]).withColumn("share", share(F.col("times"), F.col("total"), F.col("terms")))
    excess = F.col("share") - share(F.col("lang_times"), F.col("lang_total"), F.col("terms"))
    own_terms = used.select("lang", "source", F.col("term").alias("item"), excess.alias("value")).where("value > 0")

    columns = ["lang", "source", "term", "share", "absent", "block", "blocks", "strip"]
    cells = (used.withColumn("strip", F.pmod(F.xxhash64("term"), "strips").cast("int")).select(columns)
             .unionByName(groups.withColumns({"strip": F.explode(F.sequence(F.lit(0), F.col("strips") - 1)), "term": F.lit(None).cast("string"),
                                              "share": F.lit(0).cast("bigint")}).select(columns)))
    # A block of groups meets itself and every other block.
    tiles = (cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    pairs = (tiles.select("lang", "strip", "first", "second", "block", "source", "term", "share", "absent")
             .groupBy("lang", "strip", "first", "second")
             .applyInPandas(_tile, "lang string, a string, b string, value bigint, used bigint, absent bigint")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("used").alias("used"), F.first("absent").alias("absent"))
             .join(langs.select("lang", "terms"), "lang", "left")
             .withColumn("value", F.col("value") + F.coalesce(F.col("terms") - F.col("used"), F.lit(0)) * F.col("absent")))
    pairs = stored(pairs.select("lang", "a", "b", "value"), "pairs")
    both = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").unionByName(
        pairs.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = both.withColumns({"part": F.lit("pair"), "rank": rank}).unionByName(
        own_terms.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def document_source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of each language in the documents table."""
    return source_differences(read_table(spark, folder, "documents"))
