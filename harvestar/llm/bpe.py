"""Byte-pair encoding and decoding of whole texts, reusing chunks that documents share.

A rolling hash of the last 32 bytes decides where a text is cut, so equal passages are cut
alike wherever they stand, and copies, templates and quotations give equal chunks. A chunk that
several documents hold is encoded once, by the first of them, and kept in a table; the other
holders get it by a join. Every other chunk is encoded where it stands. Cuts fall anywhere, also
inside words. So at each join the text between the nearest white space on both sides is encoded
again, reaching on over chunks without white space, until the result agrees with the encoding of
the whole text.

Only documents that hold shared chunks are shuffled, with the chunks that they need.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.llm.components import broadcast_if_small, stored
from harvestar.llm.pieces import PieceCodec, codec
from harvestar.llm.words import byte_values, slices, small_batches
from harvestar.sources.tables import read_table

SHORTEST, LONGEST = 128, 8192
_CUT_BITS = 10  # a chunk has about 2**10 bytes
_VALUES = byte_values(b"", fold_case=False).astype(np.uint32)


class Chunk(NamedTuple):
    """An encoded chunk: its first and last piece as text, as their neighbours may change them,
    and the result for the pieces between. A chunk of one piece has no last piece."""

    head: str
    ids: str
    decoded: str
    tail: str | None


def chunk_texts(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Row and chunks of every text; an empty or null text has none."""
    for part in slices(texts):
        rolled = _VALUES[part.data]
        for step in (1, 2, 4, 8, 16):
            rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
        # The sum's upper bits depend on the last 32 bytes. Characters stay whole.
        cuts = np.flatnonzero((rolled >> np.uint32(32 - _CUT_BITS) == 0) & (part.data & 0xC0 != 0x80))
        data = part.data.tobytes()
        at = np.searchsorted(cuts, part.offsets)
        for row in range(len(part.offsets) - 1):
            start, end = int(part.offsets[row]), int(part.offsets[row + 1])
            chunks = []
            for cut in [*cuts[at[row]:at[row + 1]].tolist(), end]:
                while cut - start > LONGEST:
                    limit = start + LONGEST
                    while data[limit] & 0xC0 == 0x80:
                        limit -= 1
                    chunks.append(data[start:limit])
                    start = limit
                if cut - start >= SHORTEST or cut == end and cut > start:
                    chunks.append(data[start:cut])
                    start = cut
            yield part.first + row, chunks


def _digest(chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16).digest()


def _digests(batches):
    for batch in batches:
        found = [(_digest(c), i) for i, chunks in chunk_texts(batch["text"]) for c in chunks]
        digests, rows = zip(*found) if found else ((), ())
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), batch["_doc"].take(rows), batch["_hash"].take(rows)],
                                         ["chunk", "_doc", "_hash"])


def encode_chunk(pieces: PieceCodec, chunk: bytes) -> Chunk:
    found = pieces.split(chunk.decode())
    return Chunk(found[0], *pieces.encode(found[1:-1]), found[-1] if len(found) > 1 else None)


def encode_chunks(pieces: PieceCodec, chunks: list[bytes], known: dict[bytes, Chunk]) -> tuple[str, str]:
    """Ids (decimal, joined by spaces) and decoded text of a text cut into ``chunks``."""
    results, open_text = [], ""
    for chunk in chunks:
        now = known.get(_digest(chunk)) if known else None
        now = now or encode_chunk(pieces, chunk)
        open_text += now.head
        if now.tail is not None:
            results += pieces.encode(pieces.split(open_text)), (now.ids, now.decoded)
            open_text = now.tail
    return pieces.joined([*results, pieces.encode(pieces.split(open_text))])


def shared_chunks(texts: DataFrame, path: str) -> DataFrame:
    """Chunks that several of ``texts`` (_doc, _hash, text) hold, each encoded once: for every holder
    (_doc, _hash), ``chunks`` has those that it needs."""
    chunks = stored(texts.mapInArrow(_digests, "chunk binary, _doc bigint, _hash int"), "chunks")
    holder = F.struct("_doc", "_hash")
    shared = stored(chunks.groupBy("chunk").agg(F.min(holder).alias("first"), F.max(holder).alias("last"))
                    .where("first <> last").select("chunk", "first.*"), "shared-chunks")
    wanted = stored(shared.groupBy("_doc", "_hash").agg(F.collect_set("chunk").alias("wanted")), "first-holders")

    def encoded(batches):
        pieces, schema = codec(path), pa.schema([("chunk", pa.binary()), *((name, pa.string()) for name in Chunk._fields)])
        for batch in small_batches(batches):
            found = []
            for (_, own), wanted in zip(chunk_texts(batch["text"]), batch["wanted"].to_pylist()):
                own = {_digest(c): c for c in own}
                found += [{"chunk": d, **encode_chunk(pieces, own[d])._asdict()} for d in wanted]
            yield pa.RecordBatch.from_pylist(found, schema)

    keys = ["_doc", "_hash"]
    results = stored(texts.join(broadcast_if_small(wanted.select(keys)), keys, "left_semi").dropDuplicates(keys).join(wanted, keys)
                     .select("text", "wanted").mapInArrow(encoded, "chunk binary, head string, ids string, decoded string, tail string"), "encoded-chunks")
    return stored(chunks.distinct().join(results, "chunk").groupBy(keys)
                  .agg(F.collect_list(F.struct("chunk", *Chunk._fields)).alias("chunks")), "known-chunks")


def _strings(data: bytearray, ends: list[int]) -> pa.Array:
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(data))


def _int_lists(data: bytearray, ends: list[int]) -> pa.Array:
    values = pa.Array.from_buffers(pa.int32(), len(data) // 4, [None, pa.py_buffer(data)])
    return pa.ListArray.from_arrays(pa.array([end // 4 for end in ends], pa.int32()), values)


def encode_documents(docs: DataFrame, path: str, digests: bool = False) -> DataFrame:
    """Adds ``tokens`` to every row of ``docs`` (doc_id, text): a struct of n_tokens, ids (array)
    and decoded (text), exactly as the tokenizer of the file ``path`` gives them for the whole
    text, without special tokens added. With ``digests``, ids_sha256 and decoded_sha256 take the
    place of ids and decoded (the ids in decimal, joined by one space).

    A null text counts as empty and has no ids. A column named tokens is replaced.
    """
    keys = {"_doc": F.col("doc_id").cast("bigint"), "_hash": F.hash("text")}
    known = shared_chunks(docs.where("doc_id is not null").select("text", *(c.alias(k) for k, c in keys.items())), path)
    second, third = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")

    @F.arrow_udf(f"struct<n_tokens: bigint, {second}: {'string' if digests else 'array<int>'}, {third}: string>")
    def tokens(texts: pa.Array, known: pa.Array) -> pa.Array:
        pieces, counts = codec(path), []
        # Arrow takes these two as they are, so that a batch's results are in memory once.
        ids, decoded, id_ends, decoded_ends = bytearray(), bytearray(), [0], [0]
        for row, chunks in chunk_texts(texts):
            ready = {c.pop("chunk"): Chunk(**c) for c in known[row].as_py() or ()}
            x, text = encode_chunks(pieces, chunks, ready)
            counts.append(x.count(" ") + 1 if x else 0)
            ids += sha256(x.encode()).hexdigest().encode() if digests else np.array(x.split(), np.int32).tobytes()
            decoded += sha256(text.encode()).hexdigest().encode() if digests else text.encode()
            id_ends.append(len(ids))
            decoded_ends.append(len(decoded))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), _strings(ids, id_ends) if digests else _int_lists(ids, id_ends), _strings(decoded, decoded_ends)],
            ["n_tokens", second, third])

    # Documents without shared chunks stay where they are.
    known = known.withColumnRenamed("chunks", "_chunks")
    holders, docs = broadcast_if_small(known.select(*keys)), docs.withColumns(keys)
    sharing = docs.join(holders, [*keys], "left_semi").join(known, [*keys])
    alone = docs.join(holders, [*keys], "left_anti").withColumn("_chunks", F.lit(None).cast(known.schema["_chunks"].dataType))
    return sharing.unionByName(alone).withColumn("tokens", tokens("text", "_chunks")).drop(*keys, "_chunks")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, path, digests=True).select("doc_id", "tokens.*")
