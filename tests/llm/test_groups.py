"""Near-duplicate documents and vectors, and components, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from llm_data import by_id

from harvestar.llm import near_duplicates
from harvestar.llm.components import connected_components
from harvestar.llm.embeddings import link_vectors
from harvestar.llm.near_duplicates import _sets, group_near_duplicates
from harvestar.llm.words import ROWS_AT_ONCE


def _roots(count, links):
    root = list(range(count))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


def test_components(spark):
    draw = random.Random(3)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    roots = _roots(400, links)
    got = dict(map(tuple, connected_components(spark.createDataFrame([*links, (None, 1)], "a bigint, b bigint")).collect()))
    assert got == {x: roots[x] for a, b in links if a != b for x in (a, b)}


def _assert_groups(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    known = [i for i, row in enumerate(rows) if row.doc_id is not None]
    links = [(a, b) for a in known for b in known
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    roots = _roots(len(rows), links)
    want = [(row.doc_id, len(sets[i]), None if row.doc_id is None else min(rows[j].doc_id for j in known if roots[j] == roots[i]))
            for i, row in enumerate(rows)]
    assert by_id(group_near_duplicates(docs).collect()) == by_id(want)


def test_document_groups(odd_documents):
    _assert_groups(odd_documents)
    assert group_near_duplicates(odd_documents.limit(0)).count() == 0


def test_groups_of_many_copies_near_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 64)
    draw = random.Random(5)
    texts = []
    for base in range(2):
        for _ in range(150):
            words = [f"w{base}-{i}" for i in range(60)]
            # Few places and words to choose from, so that copies share their changes, too.
            for place in draw.sample(range(0, 60, 6), draw.randrange(1, 6)):
                words[place] = draw.choice(["x", "y"])
            texts.append(" ".join(words))
    _assert_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4))


def test_vector_groups(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(8, 16))
    vectors = [(centres[i % 8] + draw.normal(size=16) * 0.1 * (i % 4)).tolist() for i in range(120)]
    rows = [(i, v, i % 2 if i % 11 else None) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, [], 1), rows[1]]
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v) and label is not None
              for _, v, label in rows]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if usable[a] and usable[b] and rows[a][2] == rows[b][2]
             and cosine(rows[a][1], rows[b][1]) >= 0.93]
    roots = _roots(len(rows), links)
    want = []
    for i, (vec_id, _, _) in enumerate(rows):
        first = min(rows[j][0] for j in range(len(rows)) if roots[j] == roots[i])
        want.append((vec_id, sum(i in link for link in links), first, vec_id == first))
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    assert by_id(link_vectors(frame).collect()) == by_id(want)
    assert link_vectors(frame.limit(0)).count() == 0


def test_tasks_return_shingles_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text that many hold"] * 3000})
    parts = list(_sets([batch]))
    assert sum(p.num_rows for p in parts) == 3000
    assert max(p.num_rows for p in parts) <= ROWS_AT_ONCE
