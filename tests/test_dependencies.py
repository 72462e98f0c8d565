"""Dependent columns against a direct check of all rows."""

from __future__ import annotations

from itertools import combinations

import pytest

from harvestar.plans import dependencies
from harvestar.plans.dependencies import dependent_columns


def _plain(rows, columns):
    def size(*chosen):
        return len({tuple(r[c] for c in chosen) for r in rows})

    found, single = set(), set()
    for n in (1, 2):
        for chosen in combinations(sorted(columns), n):
            for c in columns:
                if c not in chosen and not any((one, c) in single for one in chosen) and size(*chosen) == size(*chosen, c):
                    found.add((c, chosen[0], chosen[1] if n == 2 else None, size(*chosen)))
        single = {(first, c) for c, first, second, _ in found if second is None}
    return found


@pytest.mark.parametrize("sample", [10, 10_000])
def test_planted_dependencies(spark, sample):
    rows = [(str(i % 7), str(i % 7 % 3) if i % 7 else None, str(i % 5), f"{i % 7}-{i % 5}", str(i % 11 % 4), "" if i % 7 else None) for i in range(2000)]
    rows[1500] = (*rows[1500][:4], "contrary", rows[1500][5])
    names = ["code", "name", "other", "both", "near", "blank"]
    frame = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    got = dependent_columns(frame, sample).collect()
    assert {tuple(r) for r in got} == _plain([dict(zip(names, r)) for r in rows], names) and len(got) == len(set(got))
    assert ("name", "code", None, 7) in {tuple(r) for r in got}
    assert dependent_columns(frame.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_census_dump(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in dependencies.census_lookup_candidates(spark, folder).collect()}
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/census_dump.parquet").drop(*dependencies.MEASURES).collect()]
    assert got == _plain(rows, [c for c in rows[0] if len({r[c] for r in rows}) > 1])
