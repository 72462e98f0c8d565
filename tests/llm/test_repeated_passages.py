"""Removed passages against a plain search for repeated byte strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from llm_data import by_id, words

from harvestar.llm import repeated_passages
from harvestar.llm.repeated_passages import LENGTH, remove_repeated_passages


def _plain(rows):
    first = {}
    data = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in data:
        for i in range(len(text) - LENGTH + 1) if doc_id is not None else ():
            first[text[i:i + LENGTH]] = min(doc_id, first.get(text[i:i + LENGTH], doc_id))
    for doc_id, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1) if doc_id is not None else ():
            if first[text[i:i + LENGTH]] < doc_id:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        edges = [i for i in range(len(text) + 1) if (i > 0 and gone[i - 1]) != (i < len(text) and gone[i])]
        yield doc_id, len(text), tuple(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)


def _assert_removed(docs):
    got = [(r.doc_id, r.passages.n_bytes, tuple(map(tuple, r.passages.removed)), bytes(r.passages.kept))
           for r in remove_repeated_passages(docs).select("doc_id", "passages").collect()]
    assert by_id(got) == by_id(_plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]))


def test_odd_documents(odd_documents):
    _assert_removed(odd_documents.withColumnRenamed("tokens", "passages"))
    assert remove_repeated_passages(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [16, 1 << 20])
def test_shared_passages(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "_SAMPLED", 1)
    monkeypatch.setattr(repeated_passages, "_ROWS", 300)
    draw = random.Random(4)
    passages = [" ".join(words(i, n)) for i, n in enumerate((8, 9, 12, 30, 60))] + ["x" * 300, "ab" * 100, "é你" * 40]
    texts = []
    for i in range(150):
        pieces = [" ".join(words(1000 + i, draw.randrange(12)))]
        for _ in range(draw.randrange(5)):
            passage = draw.choice(passages)
            start = draw.randrange(len(passage) // 2)
            pieces += [passage[start:draw.randrange(start + 1, len(passage) + 1)], draw.choice(["", " ", "a", "and so on"])]
        texts.append("".join(pieces))
    ids = draw.sample(range(1000), len(texts))
    _assert_removed(spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string").repartition(6))


def test_windows_of_a_small_alphabet():
    # Long common prefixes everywhere: all windows around one anchor text.
    draw = np.random.default_rng(1)
    anchor = bytes(draw.integers(97, 99, 16, dtype=np.uint8))
    rows = sorted((anchor + bytes(draw.choice([97, 98], 34, p=[0.95, 0.05]).astype(np.uint8)),
                   bytes(draw.choice([97, 98], 34, p=[0.95, 0.05]).astype(np.uint8)), int(draw.integers(60))) for _ in range(400))
    found = repeated_passages.repeated_windows(np.zeros(len(rows), np.int64), pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]),
                                               np.array([r[2] for r in rows]))
    for step in range(35):
        windows = [(before[34 - step:] + suffix)[:LENGTH] for suffix, before, _ in rows]
        first = {}
        for window, (_, _, doc) in zip(windows, rows):
            first[window] = min(doc, first.get(window, doc))
        assert [int(x) >> step & 1 for x in found] == [int(first[w] < r[2]) for w, r in zip(windows, rows)]


def test_settled_windows_of_a_split_anchor_make_one_row():
    text = "".join(words(7, 40))
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text_hash": pa.array([0, 0, 0], pa.int32()), "text": [text] * 3})
    part = next(repeated_passages.slices(texts["text"]))
    crowded = np.unique(repeated_passages._windows(part, repeated_passages._eights(part.data))[3].astype(np.int64))
    rows = pa.Table.from_batches(repeated_passages._suffixes(crowded, 0, 1)([texts])).to_pylist()
    settled = [r for r in rows if r["suffix"] is None]
    assert sorted(r["doc_id"] for r in settled) == sorted([2, 3] * len(crowded))
    starts = [(r["doc_id"], r["place"] - i) for r in settled for i in range(35) if r["windows"] >> i & 1]
    assert sorted(starts) == [(doc, i) for doc in (2, 3) for i in range(len(text) - LENGTH + 1)]
