"""Places as people write them: misspelt 'county, state' texts resolved to known places."""

from __future__ import annotations

from pyspark.sql import DataFrame

from harvestar.operators.spelling import closest_texts
from harvestar.plans.geocode import county_locations


def resolve_places(requests: DataFrame, counties: DataFrame, states: DataFrame) -> DataFrame:
    """The known place that each distinct text of ``requests`` (column request) most resembles, so that
    it can be geocoded. Up to two characters may be wrong; a text as close to several places stays
    unresolved, with a NULL place. Returns request, distance, candidates and place."""
    known = county_locations(counties, states).withColumnRenamed("place", "text")
    return closest_texts(requests, known).withColumnRenamed("text", "place")
