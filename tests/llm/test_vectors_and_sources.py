"""Vector codes and source differences against plain versions in whole numbers."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from llm_data import by_id, words

from harvestar.llm import source_divergence
from harvestar.llm.source_divergence import source_differences
from harvestar.llm.vector_codes import build_tree, compress_vectors, nearest_entries


def _plain_codes(vectors, parts, entries, rounds):
    """``vectors`` are (id, whole numbers), by id. Codes, errors and codebooks."""
    width = len(vectors[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v in vectors] for p in range(parts)]
    books = [[list(x) for x in c[:entries]] for c in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for c, book in zip(cut, books):
            members = {}
            for x in c:
                members.setdefault(nearest(x, book)[1], []).append(x)
            for i, xs in members.items():
                book[i] = [sum(column) // len(xs) for column in zip(*xs)]
    found = [[nearest(x, b) for x in c] for c, b in zip(cut, books)]
    return {vec_id: ([f[i][1] for f in found], sum(f[i][0] for f in found)) for i, (vec_id, _) in enumerate(vectors)}, books


def test_vector_codes(spark):
    draw = np.random.default_rng(2)
    # Few different values, so that many distances tie.
    vectors = [(i, (draw.integers(-3, 4, 8) / 4).tolist()) for i in range(300)] + [(i, draw.normal(size=8).tolist()) for i in range(300, 500)]
    rows = [(i, v, i % 3 if i % 7 else None, "own") for i, v in vectors]
    rows += [(900, None, 1, ""), (901, [None] * 8, 1, ""), (902, [math.nan] * 8, 1, ""), (903, [math.inf] * 8, 1, ""), (904, [], 1, "")]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, codes string").repartition(5)
    found, books = compress_vectors(frame, parts=4, entries=60, rounds=3)
    want, want_books = _plain_codes([(i, [math.floor(1024 * x) for x in v]) for i, v in vectors], 4, 60, 3)
    assert {r.vec_id: (r.codes, r.error) for r in found.collect()} == want
    assert [b.tolist() for b in books] == want_books
    assert compress_vectors(frame.limit(0))[0].count() == 0


def test_nearest_entries_of_any_size():
    draw = np.random.default_rng(3)
    for spread in (1, 40, 2**22):
        book, parts = (draw.integers(-spread, spread + 1, (n, 5)) for n in (200, 400))
        distances = ((parts[:, None] - book[None]) ** 2).sum(2)
        index, best = nearest_entries(parts, book, build_tree(book))
        assert (best == distances.min(1)).all() and (index == distances.argmin(1)).all()


def _plain_differences(rows, least, top):
    def share(n, total, terms):
        return 1 + 1_000_000_000 * (n + 5) // (total + 5 * terms)

    rows = [[x or "" for x in r] for r in rows]
    counts, documents = {}, {}
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts.setdefault((lang, source), Counter()).update(found)
        documents.setdefault(lang, Counter()).update(set(found))
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (other, s), c in counts.items() if other == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {s: {t: share(c[t], sum(c[k] for k in kept), len(kept)) for t in kept} for s, c in groups.items()}
        pairs = [(-sum(abs(p[source][t] - p[s][t]) for t in kept), s) for s in groups if s not in (source, None)]
        terms = [(p[None][t] - p[source][t], t) for t in kept if own[t] and p[source][t] > p[None][t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return out


def test_source_differences(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "ROWS", 5)
    monkeypatch.setattr(source_divergence, "COLUMNS", 16)
    monkeypatch.setattr(source_divergence, "_HELD", 500)
    lexicon = [*words(1, 60), "Été", "don't", "X1y", "ÉTÉ"]
    rows = [(" ".join(lexicon[(i * k + k * k) % (20 + i % 45)] for k in range(i % 30)), f"l{i % 2}" if i % 9 else None, f"s{i % 13}" if i % 5 else None)
            for i in range(400)]
    rows += [("only here", "l9", "s1"), (None, "l9", "s2"), ("", None, "alone"), rows[1], rows[1]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, rank int").repartition(4)
    assert by_id(source_differences(docs, 8, 5).collect()) == by_id(_plain_differences(rows, 8, 5))
    assert source_differences(docs.limit(0)).count() == 0


def test_source_differences_of_odd_documents(odd_documents):
    rows = odd_documents.select("text", "lang", "source").collect()
    assert by_id(source_differences(odd_documents, 2, 50).collect()) == by_id(_plain_differences(rows, 2, 50))
