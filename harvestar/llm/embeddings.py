"""Near-duplicate vectors by cosine similarity, compared in int8 tiles.

Vectors of one label are cut into blocks of ``BLOCK``, and every pair of blocks is one tile: a
matrix product of the vectors scaled to whole numbers from -127 to 127. Rounding moves a
vector by a known distance, which bounds how far a tile's cosine can be off; only pairs that
may reach the threshold are computed again in double precision. A label of any size is spread
over many tiles, and a tile needs two blocks in memory.

Equal vectors are compared once and counted with their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.llm.components import connected_components, stored
from harvestar.sources.tables import read_table

SIMILARITY = 0.93
BLOCK = 1024


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows with a cosine of at least ``threshold``."""
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b)]
    scale = [np.abs(x).max(axis=1, keepdims=True) / 127 for x in unit]
    small = [np.rint(x / s).astype(np.int8) for x, s in zip(unit, scale)]
    # |x.y - x'.y'| <= |x - x'| + |x'||y - y'| for the rounded x' and y', with |x'| <= 1 + |x - x'|.
    error = [np.linalg.norm(x - q * s, axis=1) for x, q, s in zip(unit, small, scale)]
    bound = error[0][:, None] + (1 + error[0])[:, None] * error[1][None, :]
    # Whole numbers this small multiply exactly in single precision up to 1,000 dimensions;
    # the last term covers rounding beyond.
    tile = (small[0].astype(np.float32) @ small[1].astype(np.float32).T) * (scale[0] * scale[1].T)
    i, j = np.nonzero(tile >= threshold - bound - 1e-6 * a.shape[1])
    exact = np.einsum("ij,ij->i", a[i], b[j]) / (np.linalg.norm(a[i], axis=1) * np.linalg.norm(b[j], axis=1))
    return i[exact >= threshold], j[exact >= threshold]


def _tile(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the two blocks of a tile; a block met with itself gives each pair once."""
    _, _, row, column = key
    left = rows[rows["block"] == row]
    right = rows[rows["block"] == column]
    if left.empty or right.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    i, j = similar_pairs(np.stack(left["vector"]).astype(np.float64), np.stack(right["vector"]).astype(np.float64))
    a, b = left["node"].to_numpy()[i], right["node"].to_numpy()[j]
    keep = a < b if row == column else a != b
    return pd.DataFrame({"a": a[keep], "b": b[keep]})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links (other rows
    linked directly), component_id (smallest vec_id reachable, itself included) and kept.

    Rows link when their labels are equal and not null and their cosine reaches ``SIMILARITY``.
    Vectors that are null, empty, zero or hold null or non-finite components link with nothing;
    vectors of different lengths aren't compared. Rows that repeat an id count as vectors of
    their own. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select("vec_id", "label", F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"))
                  .withColumn("class", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))), "vectors")
    classes = stored(rows.where("class is not null").groupBy("class", "label", "vector")
                     .agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
                     .withColumn("length", F.size("vector")).withColumnRenamed("class", "node"), "classes")
    # Blocks of about BLOCK vectors by a hash, so that no row needs a number.
    groups = classes.groupBy("label", "length").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (classes.join(F.broadcast(groups), ["label", "length"])  # a row per label
              .withColumn("block", F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks"))))
    # Each block goes to the tiles that pair it with itself and every other block.
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "label", "length", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "block", "node", "vector")
    links = stored(tiles.groupBy("label", "length", "row", "column").applyInPandas(_tile, "a bigint, b bigint"), "links")
    copies = classes.select(F.col("node").alias("b"), "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = both.join(copies, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    found = (classes.join(degree, "node", "left").join(connected_components(links), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    first = found.groupBy("component").agg(F.min("vec_id").alias("first"))
    found = found.join(first, "component").select(F.col("node").alias("class"), "first",
                                                  (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.join(found, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("first", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return link_vectors(read_table(spark, folder, "embeddings"))
