"""Misspelt texts against comparing every text with every other."""

from __future__ import annotations

import random

from harvestar.operators.spelling import closest_texts
from harvestar.plans.places import resolve_places


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_closest_texts_equal_all_compared(spark):
    draw = random.Random(5)
    text = lambda: "".join(draw.choice("abé😀 ") for _ in range(draw.randint(0, 7)))
    known = {text() for _ in range(40)} | {"Cook, IL"}
    requests = {text() for _ in range(150)} | {"", "Cook, IL", "oCok, IL", "Cok,IL", "cook, il"}
    frame = lambda texts, name: spark.createDataFrame([(t,) for t in [*texts, *texts, None]], f"{name} string")
    for limit in (1, 2):
        want = set()
        for r in requests:
            distances = {k: _edits(r, k) for k in known}
            least = min(distances.values())
            best = [k for k, d in distances.items() if d == least <= limit]
            want.add((r, least if best else None, len(best), best[0] if len(best) == 1 else None))
        got = closest_texts(frame(requests, "request"), frame(known, "text"), limit).collect()
        assert len(got) == len(requests) and set(map(tuple, got)) == want
    assert closest_texts(frame(requests, "request").limit(0), frame(known, "text")).count() == 0


def test_misspelt_places(spark):
    counties = spark.createDataFrame([(1, 1, "Lee"), (1, 2, "Lea"), (2, 1, "Washington")], "state_fips_code int, county_code int, county_description string")
    states = spark.createDataFrame([(1, "AL"), (2, "OR")], "state_fips_code int, state_alpha string")
    requests = spark.createDataFrame([("Wahsington, OR",), ("Le, AL",), ("Lee, AL",), ("Paris",)], "request string")
    got = {r.request: (r.distance, r.candidates, r.place) for r in resolve_places(requests, counties, states).collect()}
    assert got == {"Wahsington, OR": (2, 1, "Washington, OR"), "Le, AL": (1, 2, None), "Lee, AL": (0, 1, "Lee, AL"), "Paris": (None, 0, None)}
