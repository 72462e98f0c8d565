"""Forecasts, word-based industry matching, imputation and raking of withheld cells."""

from __future__ import annotations

import datetime
import math
import random
import re

from pyspark.sql import functions as F

from harvestar.plans import forecast, imputation, industry_match
from harvestar.sources.tables import read_table


def _weekdays(start: datetime.date, n: int):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += datetime.timedelta(days=1)
    return out


def test_forecast_follows_an_exact_trend(spark):
    # A made-up series on an exact straight line.
    days = _weekdays(datetime.date(2016, 1, 4), 80)
    rows = [("s", d, 50.0 + 0.5 * i) for i, d in enumerate(days)]
    series = spark.createDataFrame(rows, "series STRING, day DATE, price DOUBLE")
    got = forecast.forecast(series, horizon=3).orderBy("horizon").collect()
    assert [r.horizon for r in got] == [1, 2, 3]
    assert [r.forecast_day for r in got] == _weekdays(days[-1] + datetime.timedelta(days=1), 3)
    for r in got:
        assert math.isclose(r.forecast_price, 50.0 + 0.5 * (79 + r.horizon))
        assert math.isclose(r.lower, r.upper, abs_tol=1e-6)


def test_forecast_beats_last_value_on_held_out_trending_days(spark):
    # A made-up noisy trending series.
    rng = random.Random(7)
    days = _weekdays(datetime.date(2010, 1, 4), 400)
    rows = [("s", d, 20.0 + 0.3 * i + rng.gauss(0, 0.5)) for i, d in enumerate(days)]
    train, held = rows[:-5], rows[-5:]
    series = spark.createDataFrame(train, "series STRING, day DATE, price DOUBLE")
    got = {r.forecast_day: r for r in forecast.forecast(series, horizon=5).collect()}
    model_err = sum(abs(got[d].forecast_price - p) for _, d, p in held) / 5
    naive_err = sum(abs(train[-1][2] - p) for _, d, p in held) / 5
    assert model_err < naive_err
    inside = sum(got[d].lower <= p <= got[d].upper for _, d, p in held)
    assert inside >= 4


def test_backtest_scores_held_out_days(spark):
    # A made-up noisy trending series.
    rng = random.Random(11)
    days = _weekdays(datetime.date(2011, 1, 3), 300)
    rows = [("s", d, 30.0 + 0.2 * i + rng.gauss(0, 0.3)) for i, d in enumerate(days)]
    series = spark.createDataFrame(rows, "series STRING, day DATE, price DOUBLE")
    got = forecast.backtest(series, horizon=5).collect()
    assert len(got) == 1 and got[0].held_out_days == 5
    assert got[0].mae < got[0].last_value_mae
    held = rows[-5:]
    train = spark.createDataFrame(rows[:-5], "series STRING, day DATE, price DOUBLE")
    fc = {r.horizon: r.forecast_price for r in forecast.forecast(train, horizon=5).collect()}
    want = sum(abs(fc[h + 1] - p) for h, (_, _, p) in enumerate(held)) / 5
    assert math.isclose(got[0].mae, want, rel_tol=1e-9)


def _brute_force_match(categories, industries):
    stop = set(industry_match.STOP_WORDS)

    def words(t):
        kept = {w for w in re.sub(r"[^A-Za-z]+", " ", t).lower().split() if len(w) >= 2 and w not in stop}
        return {re.sub("(?<=..[^su])s$", "", re.sub("(?<=..)ies$", "y", w)) for w in kept}

    titles = {c: words(d) for c, d in industries}
    n = len(industries)
    df = {}
    for ws in titles.values():
        for w in ws:
            df[w] = df.get(w, 0) + 1
    weight = {w: math.log(1 + n / k) for w, k in df.items()}
    out = {}
    for cat in categories:
        cw = words(cat)
        cmass = sum(weight.get(w, math.log(1 + n)) for w in cw)
        best = None
        for code, tw in sorted(titles.items()):
            shared = sum(weight[w] for w in cw & tw)
            if not shared:
                continue
            score = shared / (cmass + sum(weight[w] for w in tw) - shared)
            if best is None or score > best[1]:
                best = (code, score)
        out[cat] = best
    return out


def test_industry_match_equals_brute_force(spark):
    # Industry titles and categories made up for the test.
    industries = [(111110, "Soybean Farming"), (111120, "Oilseed (except Soybean) Farming"),
                  (111211, "Potato Farming"), (111219, "Other Vegetable (except Potato) and Melon Farming"),
                  (111310, "Orange Groves"), (111335, "Tree Nut Farming"), (111421, "Nursery and Tree Production")]
    categories = ["PRODUCTS: (VEGETABLES & MELONS)", "PRODUCTS: (TREE NUTS)", "PRODUCTS: (ORANGES)",
                  "SIZE: (LESS THAN 1,000 $)", "CROPS: (POTATO, OTHER)", "NURSERY: (TREES)"]
    ind = spark.createDataFrame(industries, "naics_code INT, naics_description STRING")
    cats = spark.createDataFrame([(c,) for c in categories], "domaincat_desc STRING")
    got = {r.domaincat_desc: (r.naics_code, r.score) for r in industry_match.match(cats, ind).collect()}
    want = _brute_force_match(categories, industries)
    assert set(got) == set(categories)
    for cat in categories:
        if want[cat] is None:
            assert got[cat] == (None, None)
        else:
            assert got[cat][0] == want[cat][0] and math.isclose(got[cat][1], want[cat][1])


def test_imputed_cells_fill_the_state_remainder(spark, medium):
    dump = read_table(spark, medium, "census_dump")
    counties = read_table(spark, medium, "county_codes")
    est = imputation.impute(dump, counties).where(F.col("method") == "state_remainder")
    sums = est.groupBy(*imputation.CELL).agg(F.sum("imputed_value").alias("s"), F.first("remainder").alias("r"))
    bad = sums.where(F.abs(F.col("s") - F.col("r")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("r"))).count()
    assert sums.count() > 0 and bad == 0


def test_raking_meets_consistent_margins(spark):
    # A made-up state with two counties and three withheld size classes.
    truth = {(1, "A"): 10.0, (1, "B"): 30.0, (3, "A"): 20.0, (3, "B"): 5.0, (3, "C"): 15.0, (1, "C"): 40.0}
    rows = []
    for county in (1, 3, 5):
        for cat in ("A", "B", "C"):
            value = truth.get((county, cat), 7.0)
            shown = " (D)" if (county, cat) in truth else f"{value:,.0f}"
            rows.append(("COUNTY", "2012", "01", f"{county:03d}", "SALES", "SIZE", f"SIZE: ({cat})", shown))
        total = sum(truth.get((county, c), 7.0) for c in ("A", "B", "C"))
        rows.append(("COUNTY", "2012", "01", f"{county:03d}", "SALES", "TOTAL", "NOT SPECIFIED", f"{total:,.0f}"))
    for cat in ("A", "B", "C"):
        state = sum(truth.get((c, cat), 7.0) for c in (1, 3, 5))
        rows.append(("STATE", "2012", "01", " ", "SALES", "SIZE", f"SIZE: ({cat})", f"{state:,.0f}"))
    dump = spark.createDataFrame(rows, "agg_level_desc STRING, year STRING, state_fips_code STRING, "
                                       "county_code STRING, short_desc STRING, domain_desc STRING, "
                                       "domaincat_desc STRING, value STRING") \
        .withColumn("prodn_practice_desc", F.lit("ALL PRACTICES"))
    counties = spark.createDataFrame([(1, c, f"C{c}", None, None) for c in (1, 3, 5)],
                                     "state_fips_code INT, county_code INT, county_description STRING, "
                                     "latitude DOUBLE, longitude DOUBLE")
    got = imputation.rake(dump, counties).collect()
    assert len(got) == len(truth)
    by_county, by_cat = {}, {}
    for r in got:
        by_county[r.county_code] = by_county.get(r.county_code, 0.0) + r.raked_value
        by_cat[r.domaincat_desc] = by_cat.get(r.domaincat_desc, 0.0) + r.raked_value
    for county in (1, 3):
        assert math.isclose(by_county[county], sum(v for (c, _), v in truth.items() if c == county), rel_tol=1e-6)
    for cat in ("A", "B", "C"):
        assert math.isclose(by_cat[f"SIZE: ({cat})"], sum(v for (_, k), v in truth.items() if k == cat), rel_tol=1e-6)


def test_blocks_regroup_across_batches_and_fit_independently():
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(3)
    # Made-up withheld cells of three blocks, sorted by block as the job sorts them.
    rows = []
    for state in (1, 2, 3):
        for county in (1, 3, 5):
            for cat in ("A", "B"):
                rows.append((state, 2012, "S", "D", f"D: ({cat})", "ALL", county, float(rng.uniform(1, 5)),
                             float(10 * county), float(20 + state)))
    cells = pd.DataFrame(rows, columns=imputation.BLOCK[:1] + ["year", "short_desc", "domain_desc",
                                                                "domaincat_desc", "prodn_practice_desc",
                                                                "county_code", "seed_value", "row_target",
                                                                "column_target"])
    cells = cells.sort_values(imputation.BLOCK, kind="stable").reset_index(drop=True)
    batches = [cells.iloc[i:i + 4] for i in range(0, len(cells), 4)]
    regrouped = list(imputation.whole_blocks(iter(batches), imputation.BLOCK))
    assert sum(len(b) for b in regrouped) == len(cells)
    sizes = cells.groupby(imputation.BLOCK).size()
    seen = set()
    for frame in regrouped:
        for key, size in frame.groupby(imputation.BLOCK).size().items():
            assert key not in seen and size == sizes[key]
            seen.add(key)
    assert seen == set(sizes.index)
    together = imputation.rake_blocks(cells).sort_index()
    alone = pd.concat([imputation.rake_blocks(g) for _, g in cells.groupby("state_fips_code")]).sort_index()
    assert np.allclose(together["raked_value"], alone["raked_value"], rtol=1e-6)


def test_withheld_cells_without_a_state_value_get_values_of_their_unit(spark):
    # Made-up cells: (level, state, county, year, statistic, value).
    rows = [("STATE", "1", "", "2007", "corn", "1,000"), ("COUNTY", "1", "1", "2007", "corn", "100"), ("COUNTY", "1", "1", "2012", "corn", "(D)"),
            ("COUNTY", "1", "1", "2007", "oats", "40"), ("COUNTY", "1", "1", "2012", "oats", "(D)"),
            ("COUNTY", "1", "1", "2012", "wheat", "50"), ("COUNTY", "1", "2", "2012", "wheat", "70"), ("COUNTY", "1", "3", "2012", "wheat", "(D)"),
            ("COUNTY", "2", "1", "2012", "wheat", "(D)"), ("COUNTY", "2", "1", "2012", "rye", "(D)")]
    dump = spark.createDataFrame(rows, "agg_level_desc string, state_fips_code string, county_code string, year string, short_desc string, value string")
    dump = dump.withColumns({c: F.lit("any") for c in ("domain_desc", "domaincat_desc", "prodn_practice_desc")})
    counties = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1)], "state_fips_code int, county_code int")
    got = {(r.state_fips_code, r.short_desc): (r.method, r.imputed_value) for r in imputation.impute(dump, counties).collect()}
    assert got == {(1, "corn"): ("county_history", 100.0), (1, "oats"): ("county_years", 40.0), (1, "wheat"): ("state_mean", 60.0),
                   (2, "wheat"): ("national_mean", 60.0), (2, "rye"): ("none", None)}


def test_imputation_on_hidden_cells_is_no_worse_than_an_equal_split(spark, medium):
    dump = read_table(spark, medium, "census_dump")
    counties = read_table(spark, medium, "county_codes")
    # Test input made from the tables: one in eight disclosed county values is hidden as withheld.
    digits = F.translate("value", ",", "")
    hide = ((F.col("agg_level_desc") == "COUNTY") & digits.rlike(r"^[0-9]+(\.[0-9]*)?$")
            & (F.abs(F.xxhash64(*imputation.CELL, "county_code")) % 8 == 0))
    masked = dump.withColumn("_true", F.when(hide, digits.try_cast("double"))) \
        .withColumn("value", F.when(hide, F.lit("(D)")).otherwise(F.col("value")))
    truth = (masked.where(F.col("_true").isNotNull())
             .select(F.col("state_fips_code").try_cast("int").alias("state_fips_code"),
                     F.col("county_code").try_cast("int").alias("county_code"),
                     F.col("year").try_cast("int").alias("year"), "short_desc", "domain_desc", "domaincat_desc",
                     "prodn_practice_desc", F.col("_true").alias("truth")).distinct())
    est = imputation.impute(masked.drop("_true"), counties).where(F.col("method") == "state_remainder")
    sizes = est.groupBy(*imputation.CELL).agg(F.count(F.lit(1)).alias("n"))
    scored = (est.join(truth, imputation.CELL + ["county_code"]).join(sizes, imputation.CELL)
              .agg(F.count(F.lit(1)).alias("cells"),
                   F.avg(F.abs(F.col("imputed_value") - F.col("truth"))).alias("model"),
                   F.avg(F.abs(F.col("remainder") / F.col("n") - F.col("truth"))).alias("equal"))).collect()[0]
    assert scored.cells > 100
    assert scored.model <= scored.equal * (1 + 1e-9)


def test_labels_that_spell_an_industry_out_are_matched(spark, medium):
    labels = spark.read.parquet(f"{medium}/category_labels.parquet").select("domaincat_desc").distinct()
    found = industry_match.match_categories_to_industries(spark, medium).join(labels, "domaincat_desc")
    assert found.count() == labels.count()
    assert found.where("naics_code is not null").count() > 0.8 * labels.count()


def test_contradicting_county_totals_force_nothing_to_zero(spark, medium):
    rows = imputation.rake_withheld_county_values(spark, medium).where("row_inconsistent")
    assert rows.where("row_target is not null").count() == 0
    assert rows.where("seed_value > 1 and column_target is null and raked_value < 1").count() == 0


def test_plural_and_singular_match_and_codes_are_left_alone(spark):
    # Titles and categories made up for the test.
    ind = spark.createDataFrame([(111334, "Berry (except Strawberry) Farming"), (111335, "Tree Nut Farming")],
                                "naics_code INT, naics_description STRING")
    cats = spark.createDataFrame([("INDUSTRY: (BERRIES)",), ("INDUSTRY: (NUTS)",), ("NAICS: (999999)",)], "domaincat_desc STRING")
    open_ones = industry_match.unmatched_categories(cats, ind)
    got = {r.domaincat_desc: r.naics_code for r in industry_match.match(open_ones, ind).collect()}
    assert got == {"INDUSTRY: (BERRIES)": 111334, "INDUSTRY: (NUTS)": 111335}


def test_raking_a_block_does_not_depend_on_its_neighbours():
    import pandas as pd
    # Cells made up for the test; the second block's targets contradict each other.
    def block(state, rows, columns):
        return pd.DataFrame([{"state_fips_code": state, "year": 2012, "short_desc": "s", "domain_desc": "d", "prodn_practice_desc": "p",
                              "county_code": i, "domaincat_desc": str(j), "seed_value": 10.0 + 7 * i + 3 * j * i,
                              "row_target": rows[i], "column_target": columns[j]} for i in range(2) for j in range(2)])
    good, bad = block(1, [100.0, 50.0], [90.0, 60.0]), block(2, [10.0, 500.0], [1.0, 2.0])
    alone = imputation.rake_blocks(good)["raked_value"].tolist()
    beside = imputation.rake_blocks(pd.concat([bad, good]))
    assert beside[beside.state_fips_code == 1]["raked_value"].tolist() == alone


def test_estimates_read_the_dump_once(spark, small):
    found = imputation.impute_withheld_values(spark, small)
    assert found.count() > 0
    assert not any("census_dump" in path for path in found.inputFiles())


def test_blocks_take_their_passes_together(monkeypatch):
    import numpy as np
    import pandas as pd

    # Cells made up for the test.
    def cells(count):
        return pd.DataFrame([{"state_fips_code": state, "year": 2012, "short_desc": "s", "domain_desc": "d", "prodn_practice_desc": "p",
                              "county_code": i, "domaincat_desc": str(j), "seed_value": 10.0 + 7 * i + 3 * j * i,
                              "row_target": [100.0, 50.0][i], "column_target": [90.0, 60.0][j]}
                             for state in range(count) for i in range(2) for j in range(2)])

    sums, calls = np.bincount, []
    monkeypatch.setattr(np, "bincount", lambda *args, **more: calls.append(1) or sums(*args, **more))
    alone = imputation.rake_blocks(cells(1))["raked_value"].tolist()
    passes = len(calls)
    assert imputation.rake_blocks(cells(40))["raked_value"].tolist() == alone * 40
    assert len(calls) == 2 * passes
