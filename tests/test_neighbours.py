"""Places within a distance, and receipts around counties, against comparing all with all."""

from __future__ import annotations

import math
import random

import pytest

from harvestar.operators.distance import within_distance
from harvestar.plans import geocode, neighbours
from harvestar.plans.census_reports import county_receipts
from harvestar.sources.tables import read_table


def _km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in y] for y in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


@pytest.mark.parametrize("radius", [0, 100, 3000, 30000])
def test_pairs_equal_all_compared(spark, radius):
    draw = random.Random(2)
    points = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    points += [(90.0, 0.0), (90.0, 77.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.9), (10.0, -179.9), (45.0, 7.0), (45.0, 7.0)]
    # Near pairs, also across 180 degrees and at the pole.
    points += [(min(90.0, max(-90.0, a + draw.uniform(-1, 1))), (b + draw.uniform(-1, 1) + 540) % 360 - 180) for a, b in points]
    rows = [(i, *p) for i, p in enumerate(points)] + [(900, None, 1.0), (901, 1.0, None)]
    frame = spark.createDataFrame(rows, "id int, latitude double, longitude double")
    got = {(r.place.id, r.partner.id) for r in within_distance(frame, frame, radius).collect()}
    assert got == {(i, j) for i, a in enumerate(points) for j, b in enumerate(points) if _km(a, b) <= radius}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_receipts_around_counties(spark, request, which):
    folder = request.getfixturevalue(which)
    located = {(r.state_fips_code, r.county_code): (r.latitude, r.longitude) for r in geocode.backfill_county_coordinates(spark, folder).collect()
               if r.latitude is not None and r.longitude is not None}
    receipts = county_receipts(read_table(spark, folder, "census_dump"), read_table(spark, folder, "county_codes")).collect()
    want = {}
    for county, place in located.items():
        for r in receipts:
            other = located.get((r.state_fips_code, r.county_code))
            if other and _km(place, other) <= 250:
                count, total = want.get((*county, r.year), (0, 0))
                want[(*county, r.year)] = count + 1, total + r.receipts
    got = {(r.state_fips_code, r.county_code, r.year): (r.counties, r.receipts) for r in neighbours.receipts_around_counties(spark, folder, 250).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k] == pytest.approx(v) for k, v in want.items())
