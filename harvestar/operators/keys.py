"""Keyed operators: ids, get-or-create keys, last row per key, upsert and keyed update.

None of them sends a table through the driver or into a single task. Ids come from range
partitions numbered with per-partition offsets; last-row-per-key and upsert are single
hash aggregations, so a hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookups (labels, codes, places) at or below this many rows are broadcast to every task.
BROADCAST_ROWS = 2_000_000
# New ids for at most this many rows (per call) are numbered in one window per group.
SMALL_ID_SET = 100_000


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when a count shows ``df`` has at most ``max_rows`` rows (default
    ``BROADCAST_ROWS``). Call it on stored or checkpointed lookups, where the count is
    cheap."""
    return df.count() <= (BROADCAST_ROWS if max_rows is None else max_rows)


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Marks ``df`` for broadcast when ``small``; otherwise the planner keeps a shuffle join."""
    return F.broadcast(df) if small else df


def sized_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Marks ``df`` for broadcast when a count shows it has at most ``max_rows`` rows;
    otherwise the planner keeps a shuffle join."""
    return broadcast_if(df, fits_broadcast(df, max_rows))


def assign_ids(df: DataFrame, order_by: Sequence[str], id_col: str = "id", start: int = 1,
               by: str | None = None, start_col: str | None = None,
               partitions: int | None = None) -> DataFrame:
    """Numbers rows 0, 1, 2 ... in ``order_by`` order (within each ``by`` group) and adds
    ``start`` (or the row's ``start_col`` value), giving consecutive unique ids.

    ``order_by`` must be unique within a group. The rows are checkpointed and counted; a
    set of at most ``SMALL_ID_SET`` rows (new labels of a lookup, typically) is numbered by
    one window per group. A larger set is range-partitioned on the sort key and
    checkpointed again, since range bounds are sampled and must not change if a task is
    re-run; each partition is numbered on its own, and the per-partition row counts (one
    small row per partition) give the offsets.
    """
    spark = df.sparkSession
    keys = ([by] if by else []) + list(order_by)
    group = [by] if by else []
    base = F.col(start_col).cast("bigint") if start_col else F.lit(start).cast("bigint")
    stored = df.checkpoint(eager=True)
    if stored.count() <= SMALL_ID_SET:
        # A checked small set: number each group in one window; the sort key is unique, so
        # the numbering is the same if a task is re-run.
        window = Window.partitionBy(*group).orderBy(*[F.col(k).asc_nulls_last() for k in order_by])
        return stored.withColumn(id_col, base + F.row_number().over(window) - 1)
    df = stored
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *[F.col(k).asc_nulls_last() for k in keys])
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(*group, "_part").count().collect()
    offsets: dict[tuple, int] = {}
    running: dict = {}
    for row in sorted(counts, key=lambda r: (tuple(r[g] is None for g in group), tuple(r[g] for g in group), r["_part"])):
        g = tuple(row[x] for x in group)
        offsets[g + (row["_part"],)] = running.get(g, 0)
        running[g] = running.get(g, 0) + row["count"]
    offset_schema = ", ".join([f"{by} {dict(df.dtypes)[by]}"] if by else []) + (", " if by else "") + "_part INT, _offset BIGINT"
    offset_df = spark.createDataFrame([k + (v,) for k, v in offsets.items()], offset_schema)
    window = Window.partitionBy(*group, "_part").orderBy(*[F.col(k).asc_nulls_last() for k in order_by])
    return (
        ranged.join(F.broadcast(offset_df), [*group, "_part"])
        .withColumn(id_col, base + F.col("_offset") + F.row_number().over(window) - 1)
        .drop("_part", "_offset")
    )


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def get_or_create_keys(existing: DataFrame, incoming: DataFrame, natural_key: Sequence[str],
                       id_col: str, by: str | None = None) -> DataFrame:
    """Dimension after adding unseen natural keys: known keys keep their ids, and each new
    distinct key gets a new id above the current maximum (within ``by`` when given).

    Keys compare exactly, NULL equal to NULL. Running it again with the same input adds
    nothing. Returns the whole dimension (existing rows unchanged, plus new rows).
    """
    cols = ([by] if by else []) + list(natural_key)
    wanted = incoming.select(*cols).distinct()
    known = existing.select(*cols)
    new = wanted.join(known, _null_safe_on(wanted, known, cols), "left_anti")
    if by:
        tops = existing.groupBy(by).agg(F.max(id_col).alias("_top"))
        new = (new.join(F.broadcast(tops), by, "left")
               .withColumn("_start", F.coalesce(F.col("_top"), F.lit(0)) + 1).drop("_top"))
    else:
        top = existing.agg(F.max(id_col)).collect()[0][0] or 0
        new = new.withColumn("_start", F.lit(top + 1))
    id_type = dict(existing.dtypes)[id_col]
    numbered = assign_ids(new, list(natural_key), id_col=id_col, by=by, start_col="_start")
    numbered = numbered.withColumn(id_col, F.col(id_col).cast(id_type)).drop("_start")
    return existing.unionByName(numbered.select(*existing.columns))


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keeps, for each key, the row that is last in ``order_by`` order (the largest), as
    overwriting a dict entry does. ``order_by`` should be unique within a key; exact
    repeated rows agree, so any of them may win."""
    value_cols = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), order).alias("_last"))
        .select(*keys, "_last.*")
    )


def upsert_by_key(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str]) -> DataFrame:
    """Inserts new keys and overwrites existing ones; among incoming rows of one key the
    last in ``order_by`` wins. One aggregation over the union, so each key is shuffled
    once and a repeated delivery leaves the result unchanged."""
    value_cols = [c for c in target.columns if c not in keys]
    ranked_target = target.withColumn("_rank", F.struct(F.lit(0).alias("src"), *[
        F.lit(None).cast(t).alias(c) for c, t in incoming.select(*order_by).dtypes]))
    ranked_incoming = incoming.withColumn("_rank", F.struct(F.lit(1).alias("src"), *[
        F.col(c) for c in order_by]))
    both = ranked_target.select(*keys, *value_cols, "_rank").unionByName(
        ranked_incoming.select(*keys, *value_cols, "_rank"))
    return (
        both.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), F.col("_rank")).alias("_v"))
        .select(*keys, "_v.*")
    )


def update_by_key(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  cols: Sequence[str]) -> DataFrame:
    """Sets ``cols`` on target rows whose key is in ``changes`` (one row per key); other
    rows keep their values and no row is inserted."""
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols],
                             F.lit(True).alias("_matched"))
    joined = target.join(renamed, list(keys), "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in target.columns
    ])
