"""Removes passages that an earlier document already has, by sorting suffixes.

A passage is repeated if ``LENGTH`` bytes of it start in a document with a smaller id, too. All
suffixes of all documents would have to be sorted to find them. Instead, every window of ``LENGTH``
bytes names its anchor, the least of its ``ANCHOR``-byte strings by a hash. Equal windows have equal
anchors at equal places, so the suffixes that start at anchors are enough to begin with:

1. Spark sorts these sampled suffixes, each with the bytes before it. Its shuffle and sort are the
   queue on disk: they spill and merge sorted runs, so the suffixes may be far larger than memory.
2. Neighbours in that order have a common prefix, found by comparing them once.
3. The order of the suffixes that start one byte earlier follows from the order of the present
   ones: sort by the new byte, keep the order within it. A new common prefix is one byte longer
   than the shortest between the two before. Repeating this step reaches every window, and windows
   with a common prefix of ``LENGTH`` bytes are equal.

Each task works on whole anchors. Copies are combined before the shuffle, and anchors that very
many documents share are split into single windows, which again combine. Anchors are handled in
``PASSES`` passes over the texts, so that the queue on disk stays small beside the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.llm.components import finished_shuffles_removed, stored
from harvestar.llm.words import Slice, mixed, slices
from harvestar.sources.tables import read_table

LENGTH, ANCHOR = 50, 16
PASSES = 4
BEFORE = LENGTH - ANCHOR  # an anchor's window starts at most this many bytes before it
# An anchor is split when more rows share it, and more than its part of all rows.
CROWDED, MOST_CROWDED = 4096, 4_000_000
_SAMPLED = 16  # one document in so many is used to estimate which anchors are crowded
_ROWS = 100_000  # suffixes that a task sorts at once, unless one anchor has more
_PLACE_BITS = 31
_SLICE = 1 << 18  # bytes of text at a time, so that the numbers for them stay in a core's cache
_SUFFIXES = "anchor bigint, suffix binary, before binary, doc_id bigint, text_hash int, place int, windows bigint"
_COLUMNS = [column.split()[0] for column in _SUFFIXES.split(", ")]


def _eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position as one number."""
    return np.lib.stride_tricks.sliding_window_view(data, 8).view(np.uint64)[:, 0].copy()


def _hashes(eights: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from every position."""
    found = eights[:-8] * np.uint64(0x9E3779B97F4A7C15)
    found += eights[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found


def _keys(eights: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the strings from start to end, of ``LENGTH`` to ``LENGTH + BEFORE`` bytes."""
    found = (end - start).astype(np.uint64)
    for at in range(0, LENGTH + BEFORE, 8):
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + eights[np.minimum(start + at, end - 8)]
    return mixed(found)


def _windows(part: Slice, eights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the first and last window's start, the anchor's place and hash."""
    hashes = _hashes(eights)
    # The least hash wins, then the leftmost: the place fills the low bits.
    least = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    width, want = 1, BEFORE + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    # Windows that reach into the next text have none.
    across = (part.offsets[1:-1, None] - np.arange(1, LENGTH)).ravel()
    anchor[across[(across >= 0) & (across < len(anchor))]] = -1
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], len(anchor)) - 1
    kept = anchor[first] >= 0
    first, last = first[kept], last[kept]
    return first, last, anchor[first], hashes[anchor[first]]


def _binary(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte strings data[start:end]."""
    offsets = np.append(0, np.cumsum(end - start))
    at = np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def _copies(eights: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of the strings from start to end also stand in an earlier document of these."""
    length, key = end - start, _keys(eights, start, end)
    order = np.lexsort((doc, key))
    key = key[order]
    new = np.append(True, key[1:] != key[:-1])
    model = order[np.flatnonzero(new)[np.cumsum(new) - 1]]  # the string's first document
    later = np.flatnonzero(doc[order] > doc[model])
    a, b = order[later], model[later]
    size = length[a] == length[b]
    a, b = a[size], b[size]
    equal = np.ones(len(a), bool)
    for at in range(0, LENGTH + BEFORE, 8):
        equal &= eights[np.minimum(start[a] + at, end[a] - 8)] == eights[np.minimum(start[b] + at, end[b] - 8)]
    copied = np.zeros(len(start), bool)
    copied[a[equal]] = True
    return copied


def _suffixes(crowded: np.ndarray, turn: int, turns: int):
    """Task function: sampled suffixes of this turn's anchors. Strings that an earlier document of the same
    slice has are settled at once; they carry their repeated windows and no text."""
    def suffixes(batches):
        for batch in batches:
            docs, hashes = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "text_hash"))
            for part in slices(batch["text"], _SLICE):
                if len(part.data) < LENGTH:
                    continue
                eights = _eights(part.data)
                first, last, place, anchor = _windows(part, eights)
                mine = anchor % np.uint64(turns) == turn
                first, last, place, anchor = first[mine], last[mine], place[mine], anchor[mine].astype(np.int64)
                run = place  # the windows of an anchor, also when they are split
                split = np.isin(anchor, crowded)
                if split.any():
                    counts = (last - first + 1)[split]
                    single = np.repeat(first[split] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
                    window = _keys(eights, single, single + LENGTH).astype(np.int64)
                    first, last, place, anchor, run = (np.append(x[~split], y) for x, y in (
                        (first, single), (last, single), (place, single), (anchor, window), (run, np.repeat(run[split], counts))))
                if not len(first):
                    continue
                row = np.searchsorted(part.offsets, place, "right") - 1
                doc = docs[part.first + row]
                copied = _copies(eights, first, last + LENGTH, doc)
                live = ~copied
                f, l, p, r = first[live], last[live], place[live], row[live]
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor[live]), _binary(part.data, p, l + LENGTH), _binary(part.data, f, p), pa.array(doc[live]),
                    pa.array(hashes[part.first + r]), pa.array((p - part.offsets[r]).astype(np.int32)), pa.array(np.zeros(len(f), np.int64)),
                ], _COLUMNS)
                if not copied.any():
                    continue
                # Settled windows of one anchor make one row. Bit i stands for the window that starts i bytes before it.
                f, l, p, r = first[copied], last[copied], run[copied], row[copied]
                new = np.flatnonzero(np.append(True, p[1:] != p[:-1]))
                windows = np.add.reduceat((np.int64(2) << (p - f)) - (np.int64(1) << (p - l)), new)
                p, r, none = p[new], r[new], pa.nulls(len(new), pa.binary())
                yield pa.RecordBatch.from_arrays([
                    pa.array(mixed(p.astype(np.uint64)).astype(np.int64)), none, none, pa.array(docs[part.first + r]),
                    pa.array(hashes[part.first + r]), pa.array((p - part.offsets[r]).astype(np.int32)), pa.array(windows),
                ], _COLUMNS)
    return suffixes


def _matrix(strings: pa.Array, width: int, from_end: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of numbers, -1 beyond their end (or, read backwards, their start), and their lengths."""
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int32, len(strings) + 1, strings.offset * 4).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    length = np.diff(ends)
    pieces = np.lib.stride_tricks.sliding_window_view(np.pad(data, width), width)
    found = (pieces[ends[1:]][:, ::-1] if from_end else pieces[ends[:-1] + width]).astype(np.int16)
    found[np.arange(width) >= length[:, None]] = -1
    return found, length


def repeated_windows(anchor: np.ndarray, suffix: pa.Array, before: pa.Array, doc: np.ndarray) -> np.ndarray:
    """For suffixes sorted by anchor and text: bits of the windows that an earlier document has, where bit i
    stands for the window that starts i bytes before the suffix."""
    text, length = _matrix(suffix, LENGTH)
    same = np.append(False, anchor[1:] == anchor[:-1])
    unequal = np.column_stack([text[1:] != text[:-1], np.ones(len(text) - 1, bool)])
    common = np.append(0, np.minimum(unequal.argmax(1), np.minimum(length[1:], length[:-1]))) * same
    earlier, reach = _matrix(before, BEFORE, from_end=True)
    group = np.cumsum(~same)
    order, found = np.arange(len(doc)), np.zeros(len(doc), np.int64)
    for step in range(BEFORE + 1):
        if step:
            # Suffixes that have no more bytes before them, or can't reach a common LENGTH, are done.
            best = np.maximum(common, np.append(common[1:], 0))
            old = np.flatnonzero((reach[order] >= step) & (best + reach[order] - step + 1 >= LENGTH))
            if not len(old):
                break
            byte = earlier[order[old], step - 1]
            old = old[np.argsort(group[order[old]] * 256 + byte, kind="stable")]
            rows = order[old]
            key = group[rows] * 256 + earlier[rows, step - 1]
            # Least common prefix between the two former places of neighbours, a range each.
            ranges = np.column_stack([old[:-1] + 1, old[1:] + 1]).ravel()
            between = np.minimum.reduceat(np.append(common, 0), ranges)[::2] if len(ranges) else np.zeros(0, np.int64)
            common = np.append(0, np.where(key[1:] == key[:-1], between + 1, 0))
            order = rows
        starts = np.flatnonzero(common < LENGTH)
        least = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.append(starts, len(order))))
        found[order[doc[order] > least]] |= np.int64(1) << np.int64(step)
    return found


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``_ROWS`` rows or more that don't cut an anchor's rows apart."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= _ROWS:
            table = pa.Table.from_batches(held).combine_chunks()
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            count = table.num_rows - cut if cut else 0  # one anchor only: read on before trying again
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches):
    for table in _whole_anchors(batches):
        table = table.combine_chunks()
        settled = table.filter(pc.is_null(table["suffix"]))
        # An anchor that only one row has is in no other document.
        anchor = table["anchor"].to_numpy()
        same = anchor[1:] == anchor[:-1]
        shared = pa.array(np.append(False, same) | np.append(same, False))
        table = table.filter(pc.and_(pc.is_valid(table["suffix"]), shared)).combine_chunks()
        if table.num_rows:
            column = lambda name: table[name].chunk(0)
            windows = repeated_windows(column("anchor").to_numpy(), column("suffix"), column("before"), column("doc_id").to_numpy())
            table = table.set_column(table.schema.get_field_index("windows"), "windows", pa.array(windows))
            table = table.filter(pc.not_equal(table["windows"], 0))
        for found in (settled, table):
            yield from found.select(["doc_id", "text_hash", "place", "windows"]).to_batches()


def _crowded_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors that very many rows share, estimated on a part of the documents. It decides how the work is
    dealt out, not what is found. At most ``MOST_CROWDED`` numbers."""
    def anchors(batches):
        for batch in batches:
            for part in slices(batch["text"], _SLICE):
                if len(part.data) < LENGTH:
                    continue
                value, count = np.unique(_windows(part, _eights(part.data))[3].astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(count)], ["anchor", "rows"])

    counts = stored(texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLED)) == 0).select("text")
                    .mapInArrow(anchors, "anchor bigint, rows bigint").groupBy("anchor").agg(F.sum("rows").alias("rows"))
                    .where(F.col("rows") > 1), "anchors")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    least = max(CROWDED / _SAMPLED, total / MOST_CROWDED)
    return np.sort(counts.where(F.col("rows") > least).toPandas()["anchor"].to_numpy(np.int64))


def _covered(windows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that the given windows cover."""
    place, bits = (windows.field(c).to_numpy().astype(np.int64) for c in ("place", "windows"))
    row, before = np.nonzero(bits[:, None] >> np.arange(BEFORE + 1) & 1)
    starts = np.unique(place[row] - before)
    new = np.append(True, starts[1:] > starts[:-1] + LENGTH)
    return starts[new], np.append(starts[:-1][new[1:]], starts[-1]) + LENGTH


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Adds ``passages`` to every row of ``docs`` (doc_id, text): a struct of n_bytes, removed (start and end of
    each run of removed bytes) and kept (the other bytes in UTF-8, where a cut may fall inside a character).

    Every byte goes that is covered by ``LENGTH`` bytes which also start in a document with a smaller doc_id;
    the first document keeps its passages. Matches are found in the given texts, not in what is left,
    and never cross documents. A null text counts as empty. Rows that repeat an id aren't earlier than
    each other. Rows without an id stay whole and are compared with nothing. A column named passages is replaced.
    """
    texts = docs.where("doc_id is not null and octet_length(text) >= " + str(LENGTH)).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("text_hash"), "text")
    crowded = _crowded_anchors(texts)
    found = None
    for turn in range(PASSES):
        compared = (texts.mapInArrow(_suffixes(crowded, turn, PASSES), _SUFFIXES)
                    .repartition("anchor").sortWithinPartitions("anchor", "suffix")
                    .mapInArrow(_compare, "doc_id bigint, text_hash int, place int, windows bigint"))
        with finished_shuffles_removed(docs.sparkSession):
            windows = stored(compared, "windows")
        found = windows if found is None else found.unionByName(windows)
    by_text = found.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("place", "windows")).alias("_windows"))

    @F.arrow_udf("struct<n_bytes: bigint, removed: array<struct<start: int, end: int>>, kept: binary>")
    def passages(texts: pa.Array, windows: pa.Array) -> pa.Array:
        sizes, removed, kept = [], [], []
        for text, marks in zip(texts, windows):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            runs = []
            if marks.is_valid:
                runs = [(int(a), int(b)) for a, b in zip(*_covered(marks.values))]
            ends = [0, *(x for run in runs for x in run), len(data)]
            sizes.append(len(data))
            removed.append([{"start": a, "end": b} for a, b in runs])
            kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(kept, pa.binary())], ["n_bytes", "removed", "kept"])

    joined = docs.join(by_text, (docs["doc_id"] == F.col("_doc")) & (F.hash(docs["text"]) == F.col("_hash")), "left")
    return joined.withColumn("passages", passages("text", "_windows")).drop("_doc", "_hash", "_windows")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("passages.removed")
    length = F.aggregate(found, F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    return remove_repeated_passages(docs).select(
        "doc_id", "passages.n_bytes", length.alias("n_removed"), F.size(found).cast("bigint").alias("n_spans"),
        F.sha2("passages.kept", 256).alias("kept_sha256"))
