"""Licence notices inside documents.

Each notice is a short template of words, cut into overlapping shingles. All shingles of a text
are looked up in the templates' shingles, so no copy is overlooked. A passage counts as a notice
if it holds ``CONTAINMENT`` of a template's shingles and all phrases that tell this licence from
its relatives, such as its version. Of the templates that fit a passage, the one with the most
words in it names the licence. ``SPDX-License-Identifier`` tags are read as they are.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.llm.words import NOT_ALPHANUMERIC, Words, byte_values, mixed, slices, words
from harvestar.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.75

# Titles by SPDX identifier, as in "Licensed under the <title>".
_TITLES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("OFL-1.1", "SIL Open Font License, Version 1.1"),
    ("EUPL-1.2", "EUPL, Version 1.2"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("Unlicense", "Unlicense"),
    ("CC0-1.0", "CC0 1.0 Universal"),
]
_GNU = [
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
]
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_PORTED = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met")
_BSD_2 = (f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
          "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_4 = ("3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
          "This product includes software developed by")
_ENDORSE = "to endorse or promote products derived from this software without specific prior written permission"


def _templates() -> list[tuple[str, ...]]:
    found = [
        ("MIT", _MIT, "to deal in the Software without restriction"),
        ("MIT-0", f"{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                  "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so. "
                  "THE SOFTWARE IS PROVIDED", "to do so the software is provided"),
        ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies",
         "with or without fee is hereby granted provided that"),
        ("0BSD", f"{_ISC}. THE SOFTWARE IS PROVIDED", "hereby granted the software is provided"),
        # The first sentence alone fits all BSD licences.
        ("LicenseRef-BSD", _BSD),
        ("BSD-2-Clause", f"{_BSD_2} THIS SOFTWARE IS PROVIDED", "with the distribution this software is provided"),
        ("BSD-3-Clause", f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used {_ENDORSE}.",
         "endorse or promote products"),
        ("BSD-3-Clause", f"{_BSD_2} 3. The name of the author may not be used {_ENDORSE}.", "endorse or promote products"),
        ("BSD-4-Clause", f"{_BSD_2} {_BSD_4}", "all advertising materials"),
        ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", "license version 1 1"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "license v 2 0"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
        ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
                    "this software to the public domain worldwide."),
        ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                    "accompanying documentation covered by this license", "person or organization"),
        ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
                 "liable for any damages arising from the use of this software."),
        ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0", "license v1 0"),
        ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0", "license 2 0"),
        ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0", "license v2 0"),
    ]
    titles = list(_TITLES)
    for short, title, versions in _GNU:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            only, later = f"{short}-{full}-only", f"{short}-{full}-or-later"
            published = f"{title} as published by the Free Software Foundation"
            found += [
                (later, f"{published}, either version {version} of the License, or (at your option) any later version.",
                 title, f"either version {version} of the license", "any later version"),
                (only, f"{published}, version {version} of the License.", title, f"foundation version {version} of the license"),
                (only, f"under the terms of the {title} version {version} as published by the Free Software Foundation",
                 f"{title} version {version} as"),
                (only, f"This work is licensed under the {title}, version {version}.", f"{title} version {version}"),
            ]
            titles += [(only, f"{title}, version {version}"), (only, f"{title} v{version}"), (only, f"{title} v{full}"),
                       (later, f"{title}, version {version} or later"), (later, f"{title}, version {version} or any later version"),
                       (later, f"{title} v{version} or later"), (later, f"{title} v{full} or later")]
    for short, title in _CREATIVE_COMMONS.items():
        for version, ported in _PORTED.items():
            name = f"CC-{short}-{version}"
            found += [(name, f"This work is licensed under a Creative Commons {title} {version} {ported} License.",
                       f"Creative Commons {title} {version}"),
                      (name, f"Licensed under CC {short} {version}.", f"CC {short} {version}")]
    found += [(name, f"{verb} under {article}{title}", title) for name, title in titles
              for verb in ("Licensed", "Released", "Distributed") for article in ("the ", "")]
    return list(dict.fromkeys(found))


# Common licence notices: SPDX identifier, notice, and phrases that must be in the passage.
TEMPLATES = _templates()
_TAG = re.compile(rb"(?i:SPDX-License-Identifier:)[ \t(]*(NAME(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+NAME)*)"
                  .replace(b"NAME", rb"[A-Za-z0-9][A-Za-z0-9.+:-]*"))
_TAGGED = 1 << 30  # a tag outweighs any notice
_NAMES = {name.lower(): name for name, *_ in TEMPLATES}
_FACTORS = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_VALUES = byte_values(NOT_ALPHANUMERIC, fold_case=True)


class _Template(NamedTuple):
    """Name, number of different shingles, and the word hashes of each telling phrase."""

    name: str
    count: int
    phrases: list[bytes]


class _Index(NamedTuple):
    """Shingles of all templates with the same shingle size: sorted, and for each the
    (template, place in it) pairs; ``marks`` is True at the low bits of every shingle."""

    size: int
    shingles: np.ndarray
    places: list[list[tuple[int, int]]]
    marks: np.ndarray


class _Passage(NamedTuple):
    """A candidate: its row, bytes, matched shingles, their share, and the licence."""

    row: int
    start: int
    end: int
    hits: int
    share: float
    name: str


def _words(text: str) -> Words:
    return words(next(slices(pa.array([text]))), _VALUES)


def _shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of ``size`` words in text order, and their first word."""
    count = max(0, len(found.hash) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out += found.hash[k:k + count] * _FACTORS[k]
    whole = np.flatnonzero(found.row[:count] == found.row[size - 1:size - 1 + count])
    return mixed(out[whole]), whole


@lru_cache(maxsize=8)
def _indexed(templates: tuple[tuple[str, ...], ...]) -> tuple[list[_Template], list[_Index]]:
    known, by_size = [], {}
    for name, text, *phrases in templates:
        found = _words(text)
        size = min(SHINGLE_WORDS, len(found.hash))
        if not size:
            raise ValueError(f"the notice of {name} has no words")
        at = {}
        for place, shingle in enumerate(_shingles(found, size)[0].tolist()):
            at.setdefault(shingle, place)
        for shingle, place in at.items():
            by_size.setdefault(size, {}).setdefault(shingle, []).append((len(known), place))
        known.append(_Template(name, len(at), [_words(phrase).hash.tobytes() for phrase in phrases]))
    indexes = []
    for size, places in by_size.items():
        shingles = np.array(sorted(places), np.uint64)
        marks = np.zeros(1 << 16, bool)
        marks[shingles & np.uint64(0xFFFF)] = True
        indexes.append(_Index(size, shingles, [places[x] for x in shingles.tolist()], marks))
    return known, indexes


def _copies(hits: list[tuple[int, int]], count: int) -> list[tuple[int, int, int]]:
    """First word, last shingle's word and number of shingles of each copy of a template.

    ``hits`` are (word, place in the template) within one text. Places rise within a copy, so
    a copy right behind another is one of its own. Runs that are too short by themselves, as
    after clauses changed places, are taken together within twice the template's length."""
    runs: list[list[tuple[int, int]]] = []
    for word, place in hits:
        if not runs or place <= runs[-1][-1][1] or word - runs[-1][-1][0] > count + SHINGLE_WORDS:
            runs.append([])
        runs[-1].append((word, place))
    enough, found, pending = CONTAINMENT * count, [], []
    for run in runs:
        if len(run) >= enough:
            found.append((run[0][0], run[-1][0], len(run)))
            pending = []
            continue
        pending = [hit for hit in pending if run[-1][0] - hit[0] < 2 * count] + run
        places = {place for _, place in pending}
        if len(places) >= enough:
            found.append((pending[0][0], pending[-1][0], len(places)))
            pending = []
    return found


def _tags(data: bytes, found: Words, first_word: np.uint64) -> list[_Passage]:
    """A passage for each licence that an SPDX tag names; exceptions after WITH aren't licences."""
    out = []
    for word in np.flatnonzero(found.hash == first_word):
        row = int(found.row[word])
        stop = int(found.end[np.searchsorted(found.row, row, "right") - 1])
        if tag := _TAG.match(data, int(found.start[word]), stop):
            parts = re.split(r"[ \t()]+", tag[1].decode())
            names = [name for link, name in zip(["OR", *parts[1::2]], parts[::2]) if link != "WITH"]
            out += [_Passage(row, tag.start(), tag.end(), _TAGGED, 1.0, name) for name in dict.fromkeys(map(_spdx, names))]
    return out


def _spdx(name: str) -> str:
    """The identifier in its usual spelling; GNU licences say whether later versions count."""
    name = name.rstrip(".:")
    if gnu := re.fullmatch(r"([AL]?GPL-\d\.\d)(\+?)", name, re.IGNORECASE):
        name = gnu[1] + ("-or-later" if gnu[2] else "-only")
    return _NAMES.get(name.lower(), name)


def scan(texts: pa.Array, templates: list[tuple[str, ...]]) -> list[list[dict]]:
    """Notices found in each text, in text order."""
    known, indexes = _indexed(tuple(map(tuple, templates)))
    spdx = _words("spdx").hash[0]
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for part in slices(texts):
        found = words(part, _VALUES)
        if not len(found.hash):
            continue
        passages = _tags(part.data.tobytes(), found, spdx) if (found.hash == spdx).any() else []
        for index in indexes:
            shingles, first = _shingles(found, index.size)
            likely = np.flatnonzero(index.marks[shingles & np.uint64(0xFFFF)])
            at = np.minimum(np.searchsorted(index.shingles, shingles[likely]), len(index.shingles) - 1)
            same = index.shingles[at] == shingles[likely]
            hits: dict[tuple[int, int], list[tuple[int, int]]] = {}
            for word, entry in zip(first[likely[same]].tolist(), at[same].tolist()):
                for template, place in index.places[entry]:
                    hits.setdefault((template, int(found.row[word])), []).append((word, place))
            for (template, row), places in hits.items():
                name, count, phrases = known[template]
                if len(places) < CONTAINMENT * count:
                    continue
                for a, b, matched in _copies(places, count):
                    b += index.size
                    if all(_holds(found.hash[a:b], phrase) for phrase in phrases):
                        passages.append(_Passage(row, int(found.start[a]), int(found.end[b - 1]), matched, matched / count, name))
        for passage in _best(passages):
            text = part.data[passage.start:passage.end].tobytes().decode("utf-8", "replace")
            out[part.first + passage.row].append({"license": passage.name, "containment": passage.share, "text": text})
    return out


def _holds(hashes: np.ndarray, phrase: bytes) -> bool:
    """Whether the words of ``phrase`` follow each other in ``hashes``."""
    data, at = hashes.tobytes(), -1
    while (at := data.find(phrase, at + 1)) >= 0:
        if at % 8 == 0:
            return True
    return False


def _best(passages: list[_Passage]) -> list[_Passage]:
    """Of passages that overlap, the one with the most matched shingles; all names of one tag."""
    kept: list[_Passage] = []
    group: list[_Passage] = []
    end = -1
    for passage in [*sorted(passages, key=lambda p: (p.start, p.end)), None]:
        if passage is None or passage.start >= end:
            taken: list[_Passage] = []
            for p in sorted(group, key=lambda p: (-p.hits, -p.share, p.start)):
                if all(p.start >= q.end or p.end <= q.start or p.hits == q.hits == _TAGGED for q in taken):
                    taken.append(p)
            kept += sorted(taken, key=lambda p: (p.start, p.end))
            group = []
        if passage is not None:
            group.append(passage)
            end = max(end, passage.end)
    return kept


def find_licenses(docs: DataFrame, templates: list[tuple[str, ...]] | None = None) -> DataFrame:
    """Adds ``notices`` to every row of ``docs`` (text): an array of license, containment (share of
    the template's shingles found) and text, empty where there is none or the text is null. A
    column of this name is replaced. ``templates`` holds tuples of name, notice and
    any phrases that a passage must hold, too."""
    templates = templates or TEMPLATES
    kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()), ("text", pa.string())]))

    @F.arrow_udf("array<struct<license: string, containment: double, text: string>>")
    def notices(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts, templates), kind)

    return docs.withColumn("notices", notices("text"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, with their number and the names found."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("notices").cast("bigint").alias("n_notices"),
        F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
