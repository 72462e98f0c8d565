"""Words of whole texts as numpy arrays, taken straight from Arrow's UTF-8 buffers.

A batch of texts is cut into slices of about a megabyte, so that memory follows the slice
and not the batch; a longer text makes a slice of its own. Word hashes are 64-bit sums of
byte values times powers of an odd base, read off one running sum per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
ROWS_AT_ONCE = 500
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


class Slice(NamedTuple):
    """Consecutive texts: the first one's row in the batch, their bytes, and each text's
    start (one more entry than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: their text's row in the slice, byte positions, and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes, fold_case: bool) -> np.ndarray:
    """A random value for each byte, 0 for separators; with ``fold_case`` A-Z count as a-z."""
    values = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Everything in ASCII but letters and digits; other scripts' bytes belong to words.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Slices of a string array; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    count = len(texts)
    if not count:
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, count + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < count:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield Slice(at, data[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
        at = to


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches of a task in parts of at most ``rows`` rows. A task that returns much for each
    text then holds the results of one part, and so does Spark when it reads them."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < count:
        grown = max(count, SLICE_BYTES + 1)
        _POWERS[:] = [np.cumprod(np.append(np.uint64(1), np.full(grown - 1, base % 2**64, np.uint64)))
                      for base in (_BASE, pow(_BASE, -1, 2**64))]
    return _POWERS[0][:count], _POWERS[1][:count]


def words(part: Slice, values: np.ndarray) -> Words:
    """Maximal runs of non-separators within each text. Equal words have equal hashes."""
    size = len(part.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    of_byte = values[part.data]
    inside = of_byte != 0
    cuts = part.offsets[part.offsets < size]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = cuts[cuts > 0] - 1
    ends[cuts] = inside[cuts]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverses = _powers(size)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(of_byte * powers, out=total[1:])
    hashes = mixed((total[end] - total[start]) * inverses[start] + (end - start).astype(np.uint64))
    return Words(np.searchsorted(part.offsets, start, "right") - 1, start, end, hashes)
