"""Vector compression: each vector becomes a short code of codebook entries, one per part.

Components are scaled to whole numbers and vectors cut into equal parts. Every part position has
a codebook, fitted by a few passes that assign each part to its nearest entry and move the entry
to the mean of its parts. All arithmetic is on whole numbers, so results don't depend on how the
rows are spread over tasks.

The nearest entry is found in a tree over the codebook (GNAT). A node holds split points and, for
each split point and each subtree, the smallest and largest distance between them. By the triangle
inequality, a query whose distance to a split point lies outside such a range by more than its best
distance so far can't have its nearest entry in that subtree. Ranges are widened for rounding and
subtrees are dropped only if strictly farther; those left are compared in whole numbers.

Codebooks (parts x entries numbers) are the only thing that passes through the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.llm.components import broadcast_if_small, stored
from harvestar.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LARGEST = 2.0**14  # so that squared distances of scaled vectors fit 64 bits
SPLITS, LEAF = 12, 24
_ROUNDING = 1e-9


class Node(NamedTuple):
    """Entries of the codebook by number. A leaf has no subtrees; otherwise ``entries`` are the split
    points, and ``low`` and ``high`` the range of distances from split point i to subtree j."""

    entries: np.ndarray
    subtrees: list[Node]
    low: np.ndarray | None
    high: np.ndarray | None


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two arrays of whole numbers."""
    peak = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0), 1)
    # Products of doubles are exact below 2**53 and much faster.
    kind = np.float64 if 4.0 * float(peak) ** 2 * max(a.shape[1], 1) < 2.0**53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)[None, :]).astype(np.int64)


def build_tree(book: np.ndarray, entries: np.ndarray | None = None) -> Node:
    """Tree over all rows of ``book``, or over the given ones."""
    entries = np.arange(len(book)) if entries is None else entries
    if len(entries) <= LEAF:
        return Node(entries, [], None, None)
    # Split points far from each other: each is the entry farthest from those before it.
    splits = [0]
    gaps = squared_distances(book[entries], book[entries[:1]])[:, 0]
    while len(splits) < SPLITS and gaps.max() > 0:
        splits.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, squared_distances(book[entries], book[entries[splits[-1:]]])[:, 0])
    if len(splits) == 1:  # equal entries: only the first can win
        return Node(entries[:1], [], None, None)
    distances = squared_distances(book[entries[splits]], book[entries])
    rest = np.setdiff1d(np.arange(len(entries)), splits)
    nearest = distances[:, rest].argmin(0)
    groups = [rest[nearest == i] for i in range(len(splits))]
    groups = [g for g in groups if len(g)]
    roots = np.sqrt(distances.astype(np.float64))
    return Node(entries[splits], [build_tree(book, entries[g]) for g in groups],
                np.stack([roots[:, g].min(1) for g in groups], 1) * (1 - _ROUNDING),
                np.stack([roots[:, g].max(1) for g in groups], 1) * (1 + _ROUNDING))


def nearest_entries(parts: np.ndarray, book: np.ndarray, tree: Node) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry, the lower of equally near ones, and its squared distance."""
    index = np.full(len(parts), len(book))
    best = np.full(len(parts), np.iinfo(np.int64).max)

    def search(node: Node, rows: np.ndarray) -> None:
        found = squared_distances(parts[rows], book[node.entries])
        closest = found.min(1)
        entry = np.where(found == closest[:, None], node.entries, len(book)).min(1)
        better = (closest < best[rows]) | (closest == best[rows]) & (entry < index[rows])
        best[rows[better]], index[rows[better]] = closest[better], entry[better]
        if not node.subtrees:
            return
        away = np.sqrt(found.astype(np.float64))
        # The subtree that may hold the nearest entry first, as it shrinks the radius for the others.
        gap = np.maximum(node.low[None] - away[:, :, None], away[:, :, None] - node.high[None]).max(1)
        first = gap.argmin(1)
        for own in (True, False):
            for j, subtree in enumerate(node.subtrees):
                radius = np.sqrt(best[rows].astype(np.float64)) + _ROUNDING * (1 + away.max(1))
                near = np.flatnonzero(((first == j) == own) & (gap[:, j] <= radius))
                if len(near):
                    search(subtree, rows[near])

    if len(parts):
        search(tree, np.arange(len(parts)))
    return index, best


def _scaled_parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """(parts, rows, components) whole numbers of a batch of usable vectors of one length."""
    flat = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
    rows = np.floor(SCALE * flat).astype(np.int64).reshape(batch.num_rows, parts, -1)
    return rows.transpose(1, 0, 2)


def _usable(vectors: DataFrame, parts: int) -> DataFrame:
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = vectors.where(fits).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    length = rows.where("vec_id is not null").agg(F.min_by(F.size("embedding"), F.struct("vec_id", "embedding"))).first()[0] or 0
    return rows.where((F.size("embedding") == length) & F.lit(length % parts == 0))


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part, from stored usable vectors. It starts as the parts of the vectors with
    the smallest ids; each round moves every used entry to the mean of its parts, rounded down."""
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    if not first.num_rows:
        return []
    books = [b.copy() for b in _scaled_parts(first.combine_chunks().to_batches()[0], parts)]
    for _ in range(rounds):
        def sums(batches, books=books):
            trees = [build_tree(b) for b in books]
            total = np.zeros((parts, len(books[0]), books[0].shape[1] + 1), np.int64)
            for batch in batches:
                for part, values in enumerate(_scaled_parts(batch, parts)):
                    index, _ = nearest_entries(values, books[part], trees[part])
                    np.add.at(total[part], index, np.column_stack([values, np.ones(len(values), np.int64)]))
            part, entry = np.nonzero(total[:, :, -1])
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()),
                                              pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

        moved = (rows.select("embedding").mapInArrow(sums, "part int, entry int, sums array<bigint>")
                 .select("part", "entry", F.posexplode("sums").alias("place", "value"))
                 .groupBy("part", "entry", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
        found: dict[tuple, dict] = {}
        for r in moved.collect():  # parts x entries x components numbers at most
            found.setdefault((r.part, r.entry), {})[r.place] = int(r.value)
        books = [b.copy() for b in books]
        for (part, entry), value in found.items():
            count = value.pop(books[part].shape[1])
            books[part][entry] = [value[i] // count for i in range(len(value))]
    return books


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """(vec_id, label, codes, error) for every usable row of ``vectors`` (vec_id, embedding, label), and
    the codebooks: ``codes`` holds an entry number per part, ``error`` the squared distance to them.

    Vectors that are null or hold null or non-finite components are left out, and so are those with
    a component beyond ``LARGEST``, or of another length than the first vector by id, or of a length
    that ``parts`` doesn't divide. Repeated rows count each. Other columns are ignored.
    """
    rows = stored(_usable(vectors, parts), "vectors")
    books = fit_codebooks(rows, parts, entries, rounds)

    def encoded(batches):
        trees = [build_tree(b) for b in books]
        for batch in batches:
            found = [nearest_entries(p, b, t) for p, b, t in zip(_scaled_parts(batch, parts), books, trees)]
            codes = np.stack([index for index, _ in found], 1).astype(np.int32)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(list(codes), pa.list_(pa.int32())), pa.array(error)],
                                             ["vec_id", "label", "codes", "error"])

    types = dict(rows.dtypes)
    return rows.mapInArrow(encoded, f"vec_id {types['vec_id']}, label {types['label']}, codes array<int>, error bigint"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding in hex digits, its error, and the summed error of its label."""
    found, books = compress_vectors(read_table(spark, folder, "embeddings"))
    found = stored(found, "codes")
    by_label = broadcast_if_small(stored(found.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return (found.join(by_label, found["label"].eqNullSafe(by_label["label"]))
            .select("vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")))
