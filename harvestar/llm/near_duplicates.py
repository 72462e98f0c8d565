"""Near-duplicate documents by the Jaccard similarity of their word shingles, found exactly.

Documents with one shingle set form a class, and classes link when they share at least
``SIMILARITY`` of their joint shingles. Two facts keep the search small:

- Order every set by one common rule and let n be its size and t the least overlap that a
  partner needs. Then two linked sets share at least k of their first n - t + k shingles, for
  every k (a prefix of multiplicity k).
- A set links with nothing unless at least t of its shingles occur in other sets.

``screen`` applies the first one with k at a tenth of the set and a random order, which drops
most documents after a single shuffle of a third of the shingles. The rest get exact shingle
frequencies, and the second fact drops those that only share a passage. What is left is
ordered from rare to frequent, and each set chooses its own multiplicity by estimated cost:
sets full of frequent shingles take longer prefixes and ask for more shared shingles before
a pair is compared. Groups of similar sets are first hung on one member each, their hub, so
that only pairs across groups remain. Sets around one hub that are not similar enough to it
are paired in tiles, all others by the shingles that they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from harvestar.llm.components import broadcast_if_small, connected_components, stored
from harvestar.llm.words import WHITE_SPACE, byte_values, mixed, slices, small_batches, words
from harvestar.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
MULTIPLICITIES = (1, 2, 4, 8, 16, 32, 64)
# Comparing two sets costs about as much as reading so many shared shingles.
COMPARE_COST = 50
# Sets in a block, and shingles counted at a time, when the sets around one hub are paired.
BLOCK = 512
TILE_SHINGLES = 4096
_VALUES = byte_values(WHITE_SPACE, fold_case=True)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted 64-bit shingle hashes of each text that has a word. Words are runs of
    anything but ASCII white space, with A-Z as a-z; a text of fewer than five words is one
    shingle."""
    factors = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    for part in slices(texts):
        found = words(part, _VALUES)
        bounds = np.searchsorted(found.row, np.arange(len(part.offsets)))
        runs = np.zeros(max(0, len(found.hash) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            runs += found.hash[k:k + len(runs)] * factors[k]
        runs = mixed(runs)
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if b - a >= SHINGLE_WORDS:
                yield part.first + row, np.unique(runs[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield part.first + row, mixed((found.hash[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))


def _needed(n):
    """Least number of shared shingles of a set of n with any set it links with."""
    return -(-n * SIMILARITY_PERCENT // 100)


def _screen_multiplicity(n):
    return max(1, min(_needed(n), n // 10))


def _signature(shingles: np.ndarray) -> int:
    return int(mixed((mixed(shingles).sum(keepdims=True) ^ np.uint64(len(shingles)))).view(np.int64)[0])


def _summaries(batches):
    for batch in batches:
        size, signature = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows
        for row, shingles in shingle_sets(batch["text"]):
            size[row], signature[row] = len(shingles), _signature(shingles)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size), pa.array(signature, pa.int64())],
                                         ["doc_id", "n_shingles", "class"])


def _prefixes(batches):
    """Rows of (shingle, class) for the first shingles of each class that the task meets."""
    seen: set[int] = set()
    for batch in small_batches(batches):
        shingles, classes = [], []
        for _, found in shingle_sets(batch["text"]):
            signature = _signature(found)
            if signature not in seen:
                seen.add(signature)
                shingles.append(found[:len(found) - _needed(len(found)) + _screen_multiplicity(len(found))])
                classes.append(np.full(len(shingles[-1]), signature))
        if shingles:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)),
                                              pa.array(np.concatenate(classes))], ["shingle", "class"])


def _sets(batches):
    for batch in small_batches(batches):
        found = [shingles for _, shingles in shingle_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [pa.array([_signature(x) for x in found], pa.int64()), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))],
            ["node", "shingles"])


@F.arrow_udf(BooleanType())
def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two sorted shingle sets are similar enough."""
    out = []
    for x, y in zip(a, b):
        x, y = x.values.to_numpy(), y.values.to_numpy()
        both = np.concatenate([x, y])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        out.append(100 * shared >= SIMILARITY_PERCENT * (len(x) + len(y) - shared))
    return pa.array(out, pa.bool_())


def screen(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Classes that share enough of their first shingles, in hash order, with others."""
    over = Window.partitionBy("shingle")
    shared = (docs.select("text").mapInArrow(_prefixes, "shingle bigint, class bigint")
              .withColumn("alone", F.min("class").over(over) == F.max("class").over(over))
              .where(~F.col("alone")).distinct().groupBy("class").agg(F.count("shingle").alias("shared")))
    n = F.col("n_shingles")
    return classes.join(shared, "class").where(
        F.col("shared") >= F.greatest(F.lit(1), F.least(_ceil_percent(n), F.floor(n / 10))))


def _ceil_percent(n: Column) -> Column:
    return F.floor((n * SIMILARITY_PERCENT + 99) / 100)


def prefixes(sets: DataFrame) -> DataFrame:
    """Rows (node, n, k, own, shingle): the prefix of each set that may have a partner, from rare
    to frequent, with the multiplicity k that it chose and the share of shingles that only it has."""
    tokens = sets.select("node", F.size("shingles").cast("bigint").alias("n"), F.explode("shingles").alias("shingle"))
    shared = (tokens.withColumn("df", F.count("node").over(Window.partitionBy("shingle"))).where("df > 1")
              .groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("common"))
              .withColumn("t", _ceil_percent(F.col("n"))).where(F.size("common") >= F.col("t")))
    # Shingles that no other set has come first in the order, so they only shorten the rest.
    length = lambda k: (F.size("common") - F.col("t") + k).cast("int")
    # Sets of equal size need to share more than t, so they are compared only from k plus the difference.
    cost = lambda k: F.aggregate(F.slice("common", 1, length(k)), F.lit(0).cast("double"), lambda a, x: a + x["df"] - 1) * (
        1 + COMPARE_COST / (k + 1 + F.floor(2 * F.col("n") * SIMILARITY_PERCENT / (100 + SIMILARITY_PERCENT)) - F.col("t")))
    choices = F.array_compact(F.array(*[F.when(F.col("t") >= k, F.struct(cost(k).alias("cost"), F.lit(k).alias("k")))
                                        for k in MULTIPLICITIES]))
    return (shared.withColumn("k", F.array_min(choices)["k"])
            .select("node", "n", "k", (1 - F.size("common") / F.col("n")).alias("own"),
                    F.explode(F.slice("common", 1, length(F.col("k")))["shingle"]).alias("shingle")))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").where(_linked("of_a", "of_b")).select("a", "b")


def _tile_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of sets from the two blocks of a tile that share enough of their prefixes."""
    _, row, column = key
    sides = [rows[rows["block"] == block] for block in (row, column)]
    if sides[0].empty or sides[1].empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    shingles = [np.concatenate(side["shingles"].to_numpy()) for side in sides]
    owners = [np.repeat(np.arange(len(side)), side["shingles"].map(len)) for side in sides]
    known = np.intersect1d(*shingles)
    common = np.zeros((len(sides[0]), len(sides[1])), np.float32)
    for first in range(0, len(known), TILE_SHINGLES):
        part = known[first:first + TILE_SHINGLES]
        holds = []
        for side, found, owner in zip(sides, shingles, owners):
            at = np.minimum(np.searchsorted(part, found), len(part) - 1)
            hit = part[at] == found
            holds.append(np.zeros((len(side), len(part)), np.float32))
            holds[-1][owner[hit], at[hit]] = 1
        common += holds[0] @ holds[1].T
    values = lambda name: (sides[0][name].to_numpy()[:, None], sides[1][name].to_numpy()[None, :])
    (a, b), (n, m), (c, d) = values("node"), values("n"), values("component")
    enough = (common + np.maximum(*values("rest"))) * (100 + SIMILARITY_PERCENT) >= (n + m) * SIMILARITY_PERCENT
    i, j = np.nonzero((common > 0) & enough & (c != d) & ((a < b) | (row != column)))
    return pd.DataFrame({"a": a[i, 0], "b": b[0, j]})


def _pairs_around_hubs(postings: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare among the sets around one hub. These share many shingles with each
    other, so they are counted in tiles of two blocks of sets instead of a row per shared shingle."""
    sets = stored(postings.groupBy("around", "node", "n", "rest", "component").agg(F.collect_list("shingle").alias("shingles")), "around")
    blocks = stored(sets.groupBy("around").agg(F.count("node").alias("sets"), F.ceil(F.count("node") / BLOCK).alias("blocks"))
                    .where("sets > 1").drop("sets"), "blocks")
    return (sets.join(broadcast_if_small(blocks), "around")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("row", F.least("block", "other")).withColumn("column", F.greatest("block", "other"))
            .groupBy("around", "row", "column").applyInPandas(_tile_pairs, "a bigint, b bigint"))


def links_between_sets(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect exactly the sets that similar pairs connect.

    ``sets`` has ``node`` (unique) and ``shingles`` (sorted, distinct). Within a group of
    similar sets, not every similar pair is returned.
    """
    postings = stored(prefixes(sets), "postings")
    over = Window.partitionBy("shingle")
    # Sets with few shingles of their own are in the middle of their group and link with most of it.
    hub = F.min(F.struct("own", "node", "n")).over(over)
    near = lambda n, m: F.least(n, m) * 100 >= F.greatest(n, m) * SIMILARITY_PERCENT
    # First, each set is compared with the hub that it shares most prefix shingles with.
    best = stored(postings.withColumn("hub", hub).where((F.col("node") != F.col("hub.node")) & near(F.col("n"), F.col("hub.n")))
                  .groupBy(F.col("node").alias("a"), F.col("hub.node").alias("b")).agg(F.count("n").alias("common"))
                  .groupBy("a").agg(F.max_by("b", F.struct("common", -F.col("b"))).alias("b")), "hubs")
    links = stored(_verified(best, sets), "links")
    # Then every pair across the groups found so far, if it shares enough of both prefixes: all
    # that a pair shares beyond them lies in the rest of one set, t - k shingles at most.
    groups = stored(connected_components(links), "groups")
    around = (best.join(groups.select(F.col("node").alias("b"), F.col("component").alias("of_hub")), "b", "left")
              .select(F.col("a").alias("node"), F.coalesce("of_hub", "b").alias("of_hub")))
    grouped = (postings.join(groups, "node", "left").join(around, "node", "left")
               .select("node", "n", "shingle", (_ceil_percent(F.col("n")) - F.col("k")).alias("rest"),
                       F.coalesce("component", "node").alias("component"), F.coalesce("component", "of_hub", "node").alias("around")))
    open_ones = stored(grouped.withColumn("closed", F.min("component").over(over) == F.max("component").over(over))
                       .where(~F.col("closed")).drop("closed"), "postings")
    a, b = open_ones.alias("a"), open_ones.alias("b")
    apart = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node"))
                    & (F.col("a.around") != F.col("b.around")) & (F.col("a.component") != F.col("b.component"))
                    & near(F.col("a.n"), F.col("b.n")))
             .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
             .agg(F.count("*").alias("common"), F.max(F.greatest("a.rest", "b.rest")).alias("rest"),
                  F.max(F.col("a.n") + F.col("b.n")).alias("both"))
             .where((F.col("common") + F.col("rest")) * (100 + SIMILARITY_PERCENT) >= F.col("both") * SIMILARITY_PERCENT)
             .select("a", "b"))
    pairs = apart.unionByName(_pairs_around_hubs(open_ones))
    return links.unionByName(_verified(pairs, sets))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, and component_id, the
    smallest doc_id reachable by links.

    A text without words, or null, has no shingles and links with nothing. Rows with equal
    texts link with each other, whether or not their ids differ. Rows without an id link with
    nothing. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    summary = stored(docs.mapInArrow(_summaries, "doc_id bigint, n_shingles bigint, class bigint"), "summaries")
    classes = stored(summary.where("class is not null and doc_id is not null").groupBy("class")
                     .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")), "classes")
    open_docs = stored(screen(docs, classes).select("doc_id"), "screened")
    sets = stored(docs.join(broadcast_if_small(open_docs), "doc_id").select("text")
                  .mapInArrow(_sets, "node bigint, shingles array<bigint>").dropDuplicates(["node"]), "sets")
    groups = connected_components(links_between_sets(sets)).withColumnRenamed("node", "class")
    members = classes.join(groups, "class").select("class", "component", "doc_id")
    first = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = (classes.join(members.join(first, "component").select("class", "component_id"), "class", "left")
                .select("class", F.coalesce("component_id", "doc_id").alias("component_id")))
    return (summary.join(of_class, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
