"""Connected components of a table of links, kept in tables throughout."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.session import fresh_folder

# With at most this many rows of two or three BIGINTs, a side of a join is broadcast.
BROADCAST_ROWS = 1_000_000
# Links that one task joins up in memory.
LINKS_PER_TASK = 500_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a new table in the shared folder and reads it back. That cuts its
    lineage, and the rows outlive lost executors."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def finished_shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes a query's shuffle files when the query ends, not when they are next
    collected as garbage. For jobs that shuffle much in one query after another."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table of narrow rows for broadcast when it has at most ``rows``; a
    larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def _local_roots(batches):
    """Each node of the task's links with the smallest node that these links reach."""
    links = [(b["a"].to_numpy(), b["b"].to_numpy()) for b in batches if b.num_rows]
    if not links:
        return
    a, b = (np.concatenate(side) for side in zip(*links))
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        lower = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], lower)
        np.minimum.at(root, root[b], lower)
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (columns a and b, BIGINT, in any order).

    Returns ``node`` and ``component``, the smallest node reachable; each node once. Links
    with a null side, to itself or given repeatedly are harmless; no links give no rows.

    Tasks first join up the links they happen to hold, a bounded number each, which leaves
    every node with one root per task that knows it. Nodes with several roots link those
    roots, and the same is done for these far fewer links until none are left. The links of
    a node with very many neighbours are spread over all tasks.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    levels = []
    while count := edges.count():
        roots = (edges.repartition(math.ceil(count / LINKS_PER_TASK))
                 .mapInArrow(_local_roots, "node bigint, root bigint")
                 .groupBy("node").agg(F.min("root").alias("root"), F.collect_set("root").alias("roots")))
        levels.append(stored(roots, "roots"))
        edges = stored(levels[-1].where(F.size("roots") > 1).select(F.explode("roots").alias("a"), F.col("root").alias("b"))
                       .where("a <> b").distinct(), "links")
    if not levels:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = levels.pop().select("node", F.col("root").alias("component"))
    for level in reversed(levels):
        above = found.select(F.col("node").alias("root"), "component")
        found = level.join(above, "root", "left").select("node", F.coalesce("component", "root").alias("component"))
    return found
