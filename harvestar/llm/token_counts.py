"""Token counts of whole texts, without ids.

Every distinct piece of text (white space and the word behind it) is tokenized once for the
whole corpus. A document's count is then the sum over its own piece frequencies. The most
frequent pieces, ``FREQUENT`` at most, make up nearly all text; their counts go to every task,
which also keeps hot keys out of the join. Only the rest is joined, as (document, piece) rows.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.llm.components import stored
from harvestar.llm.pieces import split_pieces, tokenizer
from harvestar.sources.tables import read_table

FREQUENT = 1 << 17
TOKEN_LIMIT = 1024
# Distinct pieces that a task gathers before it passes their frequencies on.
_GATHERED = 500_000
_BATCH = 10_000


def _frequencies(batches):
    found: Counter[str] = Counter()

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["piece", "n"])

    for batch in batches:
        for text in batch["text"]:
            found.update(split_pieces(text.as_py() or ""))
            if len(found) > _GATHERED:
                yield rows()
                found.clear()
    if found:
        yield rows()


def count_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Every distinct piece of all texts with its number of occurrences and of tokens."""

    def counted(batches):
        found = tokenizer(path)
        for batch in batches:
            for i in range(0, batch.num_rows, _BATCH):
                part = batch.slice(i, _BATCH)
                tokens = [len(e) for e in found.encode_batch(part["piece"].to_pylist(), add_special_tokens=False)]
                yield pa.RecordBatch.from_arrays([part["piece"], part["n"], pa.array(tokens, pa.int64())], ["piece", "n", "tokens"])

    return stored(docs.select("text").mapInArrow(_frequencies, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
                  .mapInArrow(counted, "piece string, n bigint, tokens bigint"), "pieces")


def _frequent(pieces: DataFrame, count: int) -> dict[str, int]:
    """Tokens of the most frequent pieces: all above the lowest frequency that leaves at most
    ``count`` of them."""
    step = F.floor(F.log2("n") * 8).cast("int")
    left, lowest = count, None
    for row in pieces.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= row["count"]
        if left < 0:
            break
        lowest = row["step"]
    if lowest is None:
        return {}
    return {r["piece"]: r["tokens"] for r in pieces.where(step >= lowest).select("piece", "tokens").toLocalIterator()}


def count_tokens(docs: DataFrame, path: str, frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8) and n_tokens, as the
    tokenizer of the file ``path`` gives them without special tokens added. A null text counts
    as empty. Rows that repeat an id are counted apart. Other columns are ignored."""
    pieces = count_pieces(docs, path)
    known = docs.sparkSession.sparkContext.broadcast(_frequent(pieces, frequent))
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.string()), ("piece", pa.string()), ("n", pa.int64()), ("n_bytes", pa.int64())])

    def split(batches):
        """A row for each rare piece of a text, and one with the bytes and the tokens of all
        others. The latter has no piece to look up; its key spreads such rows over the join."""
        frequent = known.value
        for batch in batches:
            columns = [[], [], [], [], []]
            for doc_id, row, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "row", "text"))):
                text, total, rare = text or "", 0, []
                for piece, n in Counter(split_pieces(text)).items():
                    tokens = frequent.get(piece)
                    if tokens is None:
                        rare.append((piece, n))
                    else:
                        total += n * tokens
                rare.append((f"{row} {row}", total))
                for column, values in zip(columns, ([doc_id] * len(rare), [row] * len(rare), [p for p, _ in rare], [n for _, n in rare],
                                                    [None] * (len(rare) - 1) + [len(text.encode())])):
                    column += values
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    rows = (docs.select("doc_id", F.monotonically_increasing_id().cast("string").alias("row"), "text")
            .mapInArrow(split, "doc_id bigint, row string, piece string, n bigint, n_bytes bigint"))
    tokens = F.when(F.col("n_bytes").isNotNull(), F.col("n")).otherwise(F.col("n") * F.col("tokens"))
    return (rows.join(pieces.select("piece", "tokens"), "piece", "left").groupBy("doc_id", "row")
            .agg(F.max("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens")).drop("row"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (count_tokens(read_table(spark, folder, "documents"), path)
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))
