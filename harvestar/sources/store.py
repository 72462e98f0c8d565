"""A folder of Parquet tables with committed versions, for jobs that write and re-run.

Parquet files cannot be updated in place, and a table that is being read cannot be
overwritten. So a table that a job replaces (a lookup, a daily series) is written to a new
version folder, and a small commit log names the current version of each table. Readers
only see committed versions, so a job that dies half way leaves the previous contents in
place, and the next attempt writes the same version folder again. Fact tables are plain
append folders, as a fact load appends again when it is re-run.

The commit log is itself an append-only Parquet table with one row per commit; it holds a
few rows per job run and is the only thing collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from harvestar.operators.keys import upsert_by_key
from harvestar.session import fresh_folder

_LOG = "_commits"
_LOG_SCHEMA = "name STRING, version INT, kind STRING"


def aligned(df: DataFrame, target: DataFrame) -> DataFrame:
    """``df`` with the columns of ``target``, in their order and types."""
    unknown = sorted(set(df.columns) - set(target.columns))
    if unknown:
        raise ValueError(f"the table has no column {', '.join(unknown)}")
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in target.schema])


class TableStore:
    """Tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commits seen by this object; a store has one writer at a time, so after the first
        # read of the log only this object's own commits can change it.
        self._seen: list[tuple[str, int, str]] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "TableStore":
        """A store in a new folder below the session's checkpoint folder."""
        return cls(spark, fresh_folder(spark, label))

    # -- commit log -------------------------------------------------------------------

    def _commits(self) -> list[tuple[str, int, str]]:
        if self._seen is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/{_LOG}").collect()
            except AnalysisException:
                rows = []
            self._seen = [(r["name"], r["version"], r["kind"]) for r in rows]
        return self._seen

    def _log(self, name: str, version: int, kind: str, *more: tuple[str, int, str]) -> None:
        entries = [(name, version, kind), *more]
        rows = self.spark.createDataFrame(entries, _LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{_LOG}")
        self._commits().extend(entries)

    def version(self, name: str) -> int | None:
        """Latest committed version of a replaced table, or None."""
        found = [v for n, v, k in self._commits() if n == name and k == "table"]
        return max(found) if found else None

    def is_done(self, step: str) -> bool:
        """True when a step of a resumable job was marked done."""
        return any(n == step and k == "step" for n, _, k in self._commits())

    def done_steps(self) -> list[str]:
        """Steps marked done, in commit order."""
        return [n for n, _, k in self._commits() if k == "step"]

    def mark_done(self, step: str) -> None:
        self._log(step, 0, "step")

    # -- tables -----------------------------------------------------------------------

    def path(self, name: str, version: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if version is None else f"{base}/v={version:06d}"

    def replace(self, df: DataFrame, name: str, version: int | None = None,
                done_step: str | None = None) -> DataFrame:
        """Writes ``df`` as the next version of ``name`` (or as ``version``, e.g. one derived
        from a stream's batch number, so that a repeated batch rewrites the same folder)
        and returns the stored rows. ``done_step`` is marked done in the same commit."""
        version = version if version is not None else (self.version(name) or 0) + 1
        df.write.mode("overwrite").parquet(self.path(name, version))
        self.commit(name, version, done_step)
        return self.read(name)

    def replace_many(self, tables: dict[str, DataFrame], done_step: str | None = None) -> None:
        """Writes several tables as their next versions and commits them together (one
        commit-log append), so readers see all of them or none."""
        entries = []
        for name, df in tables.items():
            version = (self.version(name) or 0) + 1
            df.write.mode("overwrite").parquet(self.path(name, version))
            entries.append((name, version, "table"))
        if done_step:
            entries.append((done_step, 0, "step"))
        self._log(*entries[0], *entries[1:])

    def commit(self, name: str, version: int, done_step: str | None = None) -> None:
        """Makes a version folder that a caller wrote itself the current one, and marks
        ``done_step`` done with it."""
        more = [(done_step, 0, "step")] if done_step else []
        self._log(name, version, "table", *more)

    def append(self, df: DataFrame, name: str, partition: str | None = None) -> None:
        """Appends rows to an append-only table, matched to its columns by name: a missing column is
        NULL, and an unknown one raises ValueError. ``partition`` names a sub-folder that is
        overwritten instead, so that writing one batch twice stores it once."""
        if partition is None:
            if self.exists(name):
                df = aligned(df, self.read(name))
            df.write.mode("append").parquet(self.path(name))
        else:
            df.write.mode("overwrite").parquet(f"{self.path(name)}/{partition}")

    def replace_parts(self, df: DataFrame, name: str, by: Sequence[str]) -> None:
        """Replaces the parts of a table that ``df`` has rows of, and touches no other. A part holds
        the rows with one value of the columns ``by``. A call that was stopped may leave such parts
        missing until it is repeated, so ``df`` must be stored and not read the table itself."""
        (df.hint("rebalance", *map(F.col, by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(self.path(name)))

    def upsert_parts(self, df: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[str], by: Sequence[str]) -> None:
        """Upserts ``df`` by ``keys``, of which ``by`` names the parts. Only parts with a delivered row
        are read and rewritten. The last row of a key in ``order_by`` order counts. May be repeated."""
        if self.exists(name):
            table = self.read(name)
            df = upsert_by_key(table.join(df.select(*by).distinct(), [*by], "left_semi").select(*table.columns), df, keys, order_by)
        self.replace_parts(self.replace(df, f"{name}_changes"), name, by)

    def exists(self, name: str) -> bool:
        if self.version(name) is not None:
            return True
        try:
            self.spark.read.parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Current rows of a table: its latest committed version, else its append folder."""
        version = self.version(name)
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        if version is not None:
            return reader.parquet(self.path(name, version))
        try:
            return reader.option("recursiveFileLookup", "false").parquet(self.path(name))
        except AnalysisException:
            if schema:
                return self.spark.createDataFrame([], schema)
            raise

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.read(name).select(*[F.col(f.name).cast(f.dataType) for f in
                                        self.spark.createDataFrame([], schema).schema])
