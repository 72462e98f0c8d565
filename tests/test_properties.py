"""Property tests: parsing expressions against plain-Python definitions, and keyed
operators that must be idempotent and independent of partitioning."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestar.functions import first_integer, parse_decimal, parse_int, strip_ws
from harvestar.operators.keys import get_or_create_keys, upsert_by_key
from harvestar.operators.reshape import unpivot_years

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

# Text mixing digits, signs, points, separators, letters and assorted white space.
TEXT = st.text(alphabet=st.sampled_from(list("0123456789+-.,dDeE ()\t 　x")), max_size=12)
TEXTS = st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40)

DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")
INTEGER = re.compile(r"[+-]?[0-9]+")


def _values(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    return [r.v for r in df.select("i", expr.alias("v")).orderBy("i").collect()]


@SETTINGS
@given(texts=TEXTS)
def test_parse_decimal(spark, texts):
    want = [float(t) if t is not None and DECIMAL.fullmatch(t) else None for t in texts]
    assert _values(spark, texts, parse_decimal(F.col("t"))) == want


@SETTINGS
@given(texts=TEXTS)
def test_parse_int(spark, texts):
    def py(t):
        if t is None or not INTEGER.fullmatch(t):
            return None
        v = int(t)
        return v if -2**31 <= v < 2**31 else None
    assert _values(spark, texts, parse_int(F.col("t"))) == [py(t) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_strip_ws(spark, texts):
    want = [None if t is None else t.strip(" \t\n\r\x0b\x0c 　") for t in texts]
    assert _values(spark, texts, strip_ws(F.col("t"))) == want


@SETTINGS
@given(texts=TEXTS)
def test_first_integer(spark, texts):
    def py(t):
        m = re.search(r"[0-9]+", t or "")
        if not m:
            return None
        v = int(m.group(0))
        return v if v < 2**31 else None
    assert _values(spark, texts, first_integer(F.col("t"))) == [py(t) for t in texts]


ROWS = st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 3), st.integers(0, 5), st.floats(-5, 5)),
                max_size=30)


@SETTINGS
@given(target=st.dictionaries(st.tuples(st.sampled_from("abc"), st.integers(0, 3)), st.floats(-5, 5), max_size=8),
       incoming=ROWS, partitions=st.integers(1, 5))
def test_upsert_matches_dict_and_is_idempotent(spark, target, incoming, partitions):
    schema_t = "series STRING, day INT, price DOUBLE"
    tdf = spark.createDataFrame([(s, d, p) for (s, d), p in target.items()], schema_t)
    # Rows with one order value per key, so the last row is well defined.
    seen, rows = set(), []
    for s, d, o, p in incoming:
        if (s, d, o) not in seen:
            seen.add((s, d, o))
            rows.append((s, d, p, o))
    idf = spark.createDataFrame(rows, "series STRING, day INT, price DOUBLE, seq INT").repartition(partitions)
    want = dict(target)
    for s, d, p, o in sorted(rows, key=lambda r: r[3]):
        want[(s, d)] = p
    once = upsert_by_key(tdf, idf, ["series", "day"], ["seq"])
    got = {(r.series, r.day): r.price for r in once.collect()}
    assert got == want
    twice = upsert_by_key(once, idf, ["series", "day"], ["seq"])
    assert {(r.series, r.day): r.price for r in twice.collect()} == want


@SETTINGS
@given(existing=st.lists(st.text(alphabet="abcAB ", min_size=1, max_size=4), unique=True, max_size=6),
       incoming=st.lists(st.text(alphabet="abcAB ", min_size=1, max_size=4), max_size=12),
       partitions=st.integers(1, 4))
def test_get_or_create_keeps_codes(spark, existing, incoming, partitions):
    dim = spark.createDataFrame([(i * 3 + 1, v) for i, v in enumerate(existing)], "code INT, label STRING")
    inc = spark.createDataFrame([(v,) for v in incoming], "label STRING").repartition(partitions)
    out = {r.label: r.code for r in get_or_create_keys(dim, inc, ["label"], "code").collect()}
    assert all(out[v] == i * 3 + 1 for i, v in enumerate(existing))
    assert set(out) == set(existing) | set(incoming)
    assert len(set(out.values())) == len(out)
    top = max([i * 3 + 1 for i in range(len(existing))], default=0)
    assert all(c > top for v, c in out.items() if v not in existing)


@SETTINGS
@given(items=st.integers(1, 4), years=st.integers(1, 5))
def test_unpivot_gives_items_times_years(spark, items, years):
    cols = [f"y{2000 + y}" for y in range(years)]
    rows = [(f"item{i}",) + tuple(None if (i + y) % 3 == 0 else str(i + y) for y in range(years)) for i in range(items)]
    df = spark.createDataFrame(rows, "label STRING, " + ", ".join(f"{c} STRING" for c in cols))
    long = unpivot_years(df, ["label"])
    assert long.count() == items * years
    assert sorted({r.year for r in long.collect()}) == [2000 + y for y in range(years)]


@SETTINGS
@given(labels=st.lists(st.text(alphabet="abcdef", min_size=1, max_size=5), unique=True, max_size=40),
       partitions=st.integers(1, 6))
def test_assign_ids_large_set_path(spark, labels, partitions):
    from harvestar.operators import keys
    small = keys.SMALL_ID_SET
    keys.SMALL_ID_SET = -1
    try:
        df = spark.createDataFrame([(v,) for v in labels], "label STRING").repartition(partitions)
        got = {r.label: r.id for r in keys.assign_ids(df, ["label"], start=10, partitions=3).collect()}
    finally:
        keys.SMALL_ID_SET = small
    assert got == {v: 10 + i for i, v in enumerate(sorted(labels))}
