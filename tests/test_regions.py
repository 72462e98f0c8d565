"""Growing regions against joining up all near counties by hand."""

from __future__ import annotations

import pytest

from harvestar.operators.distance import within_distance
from harvestar.plans import geocode, regions
from harvestar.plans.census import load_industry_codes
from harvestar.sources.tables import read_table


def test_chains_connect_and_gaps_separate(spark):
    # One degree of latitude is about 111 km.
    places = {(1, 1): 0.0, (1, 2): 0.8, (2, 1): 1.6, (2, 2): 5.0, (3, 1): None}
    counties = spark.createDataFrame([(*c, y, None if y is None else 20.0) for c, y in places.items()],
                                     "state_fips_code int, county_code int, latitude double, longitude double")
    rows = [(1111, 2012, *c, 10.0 * i) for i, c in enumerate(places, 1)] + [(1111, 2017, 1, 1, 1.0), (1111, 2017, 2, 1, 2.0), (1112, 2012, 1, 2, 5.0)]
    receipts = spark.createDataFrame(rows, "naics_code int, year int, state_fips_code int, county_code int, receipts double")
    assert set(map(tuple, regions.find_regions(receipts, counties).collect())) == {
        (1111, 2012, 1, 1, 3, 60.0), (1111, 2012, 2, 2, 1, 40.0),
        # Without the county between them, the two are apart.
        (1111, 2017, 1, 1, 1, 1.0), (1111, 2017, 2, 1, 1, 2.0), (1112, 2012, 1, 2, 1, 5.0)}
    assert regions.find_regions(receipts.limit(0), counties).count() == 0


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_regions_of_the_census(spark, request, which):
    folder = request.getfixturevalue(which)
    located = geocode.backfill_county_coordinates(spark, folder).where("latitude is not null and longitude is not null").select(
        "state_fips_code", "county_code", "latitude", "longitude")
    pairs = [((p[0], p[1]), (q[0], q[1])) for p, q, _ in within_distance(located, located, 100).collect()]
    dump, counties, sheet = (read_table(spark, folder, t) for t in ("census_dump", "county_codes", "industry_sheet"))
    groups = {}
    for r in regions.county_industry_receipts(dump, counties, load_industry_codes(sheet)).collect():
        groups.setdefault((r.naics_code, r.year), {})[r.state_fips_code, r.county_code] = r.receipts
    places = {p for p, _ in pairs}
    want = {}
    for group, receipts in groups.items():
        first = {c: c for c in receipts if c in places}
        links = [(a, b) for a, b in pairs if a in first and b in first]
        while any(first[a] != first[b] for a, b in links):
            for a, b in links:
                first[a] = first[b] = min(first[a], first[b])
        for county, region in first.items():
            count, total = want.get((*group, *region), (0, 0.0))
            want[*group, *region] = count + 1, total + receipts[county]
    got = {tuple(r[:4]): (r.counties, r.receipts) for r in regions.growing_regions(spark, folder).collect()}
    assert got.keys() == want.keys() and any(count > 1 for count, _ in got.values())
    assert all(got[k] == pytest.approx(v) for k, v in want.items())
