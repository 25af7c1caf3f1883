"""Descriptive and data-quality reports on small panels, against figures worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.operators import distributions
from panelforge.operators.regression import FixedEffectsFit, ModelSpec
from panelforge.plans import analysis, describe
from panelforge.plans.panel import PANEL_COLUMNS, PANEL_SCHEMA, panel_source_gaps, single_state_panel


@pytest.fixture(scope="module")
def panel(spark):
    def row(state, county, year, **measures):
        values = dict.fromkeys(PANEL_COLUMNS, 0.0) | {"state": state, "county": county, "year": year, "tariff": 0} | measures
        return tuple(values[c] for c in PANEL_COLUMNS)

    rows = [
        row("QA", "Ash", 2010, emissions=10.0, capacity=1.0, tariff=0, gdp=2.0),
        row("QA", "Ash", 2011, emissions=30.0, capacity=2.0, tariff=1, gdp=None),
        row("QA", "Birch", 2010, emissions=20.0, capacity=4.0, tariff=0, gdp=4.0),
        row("QA", "Birch", 2011, emissions=0.0, capacity=8.0, tariff=0, gdp=6.0),
    ]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def table(df, *keys):
    """Rows by their key columns, floats rounded."""
    rounded = lambda v: round(v, 9) if isinstance(v, float) else v
    out = {}
    for r in df.collect():
        key = tuple(r[k] for k in keys)
        assert key not in out
        out[key[0] if len(key) == 1 else key] = tuple(rounded(r[c]) for c in df.columns if c not in keys)
    return out


def test_yearly_totals(panel, spark):
    assert table(describe.yearly_totals(panel), "year") == {2010: (30.0, 5.0, 2), 2011: (30.0, 10.0, 2)}
    gap = panel.withColumn("emissions", F.when(F.col("county") == "Ash", F.col("emissions")))
    assert table(describe.yearly_totals(gap), "year") == {2010: (None, 5.0, 2), 2011: (None, 10.0, 2)}


def test_treated_and_untreated_means(panel):
    found = table(describe.treated_untreated_means(panel), "year", "tariff")
    assert found == {(2010, 0): (2, 15.0, 2.5), (2011, 0): (1, 0.0, 8.0), (2011, 1): (1, 30.0, 2.0)}


def test_event_time_means(panel):
    assert table(describe.tariff_event_time_means(panel), "event_time") == {-1: (1, 10.0, 1.0), 0: (1, 30.0, 2.0)}


def test_growth_rates(panel):
    found = table(describe.county_growth_rates(panel), "state", "county", "year")
    assert found["QA", "Ash", 2011] == (20.0, 1.0, 2.0) and found["QA", "Birch", 2011] == (-20.0, 4.0, -1.0)
    assert found["QA", "Ash", 2010] == (None, None, None)
    later = panel.withColumn("year", F.when(F.col("year") == 2011, 2012).otherwise(F.col("year")))
    assert set(table(describe.county_growth_rates(later), "state", "county", "year").values()) == {(None, None, None)}


def test_balance_check(panel):
    repeated = panel.unionByName(panel.where("county = 'Birch' and year = 2010"))
    found = table(describe.panel_balance_check(repeated), "state", "county")
    assert found == {("QA", "Ash"): (2, 1, 0, False), ("QA", "Birch"): (3, 2, 1, False)}
    assert table(describe.panel_balance_check(panel, years=2), "state", "county")["QA", "Birch"] == (2, 2, 0, True)


def test_correlation_matrix(panel):
    found = table(describe.panel_correlation_matrix(panel), "term_a", "term_b")
    r = np.corrcoef([10, 30, 20, 0], [1, 2, 4, 8])[0, 1]
    assert len(found) == 64 and found["emissions", "capacity"] == found["capacity", "emissions"]
    n, got, p = found["emissions", "capacity"]
    t = r * math.sqrt(2 / (1 - r * r))
    # With two degrees of freedom the tail of Student's t has a closed form.
    assert n == 4 and abs(got - r) < 1e-9 and abs(p - (1 - abs(t) / math.sqrt(2 + t * t))) < 1e-9
    assert found["gdp", "gdp"] == (3, 1.0, 0.0) and found["emissions", "white"] == (4, None, None)


def test_summary_and_profile(panel):
    assert table(describe.panel_summary_stats(panel), "column_name")["gdp"] == (3, 6.0, 2.0, 4.0, 4.0, 2.0)
    profile = table(describe.panel_column_profile(panel), "column_name")
    assert profile["emissions"] == (0.0, 7.5, 15.0, 15.0, 22.5, 30.0, 0) and profile["gdp"] == (2.0, 3.0, 4.0, 4.0, 5.0, 6.0, 1)
    assert list(profile) == ["year", *PANEL_COLUMNS[3:]]


def test_single_state(panel, spark):
    other = panel.withColumn("state", F.lit("QB"))
    found = single_state_panel(panel.unionByName(other))
    assert found.columns == [c for c in PANEL_COLUMNS if c != "state"] and found.count() == 4


def test_source_gaps(panel):
    attached = panel.withColumns({"pop": F.lit(1.0), "real_gdp": F.col("gdp")})
    found = table(panel_source_gaps(attached), "measure", "year")
    assert found["real_gdp", 2011] == (2, 1) and found["real_gdp", 2010] == (2, 0) and found["pop", 2011] == (2, 0)


def test_emissions_per_capita(spark):
    rollup = spark.createDataFrame([("QA", "Ash", 2010, 8.0), ("QA", "Ash", 2011, None), ("QA", "Elm", 2010, 1.0), ("QA", "Oak", 2010, 1.0)], "state string, county string, year int, emissions double")
    people = spark.createDataFrame([("QA", "Ash", 2010, 4.0), ("QA", "Ash", 2011, 4.0), ("QA", "Elm", 2010, 0.0)], "state string, county string, year int, pop double")
    found = table(describe.emissions_per_capita(rollup, people), "state", "county", "year")
    assert found == {("QA", "Ash", 2010): (8.0, 4.0, 2.0), ("QA", "Ash", 2011): (None, 4.0, None), ("QA", "Elm", 2010): (1.0, 0.0, None), ("QA", "Oak", 2010): (1.0, None, None)}


def test_model_comparison_keeps_terms_by_pattern(uneven):
    frame, rows = uneven
    fits = analysis.ModelFits(frame, [ModelSpec("m", "y", ("x", "fixed"))])
    _, inverse, b, e, _ = dense_fit(rows)
    y = np.array([r[3] for r in rows])
    found = table(analysis.model_comparison(fits, "^x$|absent"), "model", "term")
    estimate, error, robust, n, r2 = found["m", "x"]
    assert set(found) == {("m", "x")} and abs(estimate - b[0]) < 1e-8 and n == len(rows) and robust > 0
    assert abs(error - math.sqrt(inverse[0, 0] * (e @ e) / (n - len(b)))) < 1e-8 and abs(r2 - 1 + e @ e / ((y - y.mean()) @ (y - y.mean()))) < 1e-8


def test_leaving_one_county_out_equals_refitting(uneven):
    frame, rows = uneven
    flagged = frame.withColumn("tariff", F.col("county").isin("c01", "c05").cast("int"))
    found = table(analysis.leave_one_county_out(flagged, ModelSpec("m", "y", ("x",)), "x"), "state", "county")
    assert set(found) == {("QA", "c01"), ("QA", "c05")}
    for (_, county), (n, estimate, robust) in found.items():
        kept = [r for r in rows if r[1] != county]
        design, inverse, b, e, _ = dense_fit(kept)
        meat = design.T @ (design * (e**2)[:, None])
        assert n == len(kept) and abs(estimate - b[0]) < 1e-8
        assert abs(robust - math.sqrt((inverse @ meat @ inverse)[0, 0] * n / (n - len(b)))) < 1e-8


def test_two_way_demean_equals_projection(spark):
    cells = [(p, y, float(3 * p + y % 7 + (p * y) % 5)) for p in range(6) for y in range(2010, 2016) if (p + y) % 4]
    rows = describe.plant_two_way_demean(spark.createDataFrame(cells, "plant_code long, report_year int, emissions double")).collect()
    design = np.array([[p == q for q in range(6)] + [y == z for z in range(2011, 2016)] for p, y, _ in cells], float)
    value = np.array([v for *_, v in cells])
    left = value - design @ np.linalg.lstsq(design, value, rcond=None)[0]
    found = {(r.plant_code, r.report_year): r.demeaned for r in rows}
    assert np.allclose([found[p, y] for p, y, _ in cells], left, atol=1e-9)


def test_tails_converge_at_large_parameters():
    assert abs(distributions.chi2_upper(1e9, 1e9) - 0.5) < 1e-4
    assert abs(distributions.chi2_upper(1e8 + math.sqrt(2e8), 1e8) - 0.1587) < 1e-3


@pytest.fixture(scope="module")
def uneven(spark):
    random, rows = np.random.default_rng(3), []
    for i in range(14):
        level = random.normal(0, 1e6)
        for year in range(2010, 2018):
            if random.random() < 0.8:
                x = random.normal()
                rows.append(("QA" if i < 13 else "QB", f"c{i:02d}", year, 2 * x + i + random.normal(), x, level / 3))
    return spark.createDataFrame(rows, "state string, county string, year int, y double, x double, fixed double"), rows


def dense_fit(rows):
    counties, years = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    design = np.array([[r[4]] + [r[1] == c for c in counties] + [r[2] == t for t in years[1:]] for r in rows], float)
    y = np.array([r[3] for r in rows])
    inverse = np.linalg.inv(design.T @ design)
    b = inverse @ design.T @ y
    return design, inverse, b, y - design @ b, counties


def test_regressor_constant_within_counties_gets_null_and_clustered_errors_are_right(uneven):
    frame, rows = uneven
    fit = FixedEffectsFit(frame, ModelSpec("m", "y", ("x", "fixed")))
    design, inverse, b, e, counties = dense_fit(rows)
    x, fixed = fit.slope_table()
    assert fixed.estimate is None and fixed.std_error is None and fit.k == design.shape[1] and abs(x.estimate - b[0]) < 1e-9
    scores = np.array([sum(design[i] * e[i] for i, r in enumerate(rows) if r[1] == c) for c in counties])
    g, n, k = len(counties), len(rows), design.shape[1]
    error = math.sqrt((inverse @ scores.T @ scores @ inverse)[0, 0] * g / (g - 1) * (n - 1) / (n - k))
    (term, clusters, estimate, found, t, p), other = fit.clustered_slopes()
    assert (term, clusters) == ("x", g) and abs(found - error) < 1e-9 and abs(t - estimate / error) < 1e-6 and 0 <= p <= 1
    assert other[2:] == (None, None, None, None)
    consecutive = {(r[1], r[2]): v for r, v in zip(rows, e, strict=True)}
    within = sum((v - consecutive[c, t - 1]) ** 2 for (c, t), v in consecutive.items() if (c, t - 1) in consecutive) / (e @ e)
    assert abs(fit.durbin_watson()["within"] - within) < 1e-9


def test_states_without_complete_rows_keep_a_row(uneven, spark):
    frame, _ = uneven
    empty = spark.createDataFrame([("QC", "lone", 2010, None, 1.0, 0.0)], frame.schema)
    rows = {r.state: r for r in analysis.state_tariff_effects(frame.unionByName(empty), ModelSpec("m", "y", ("x",)), "x").collect()}
    assert set(rows) == {"QA", "QB", "QC"} and (rows["QC"].n, rows["QC"].estimate) == (0, None)


def test_trend_residuals(panel, spark):
    more = spark.createDataFrame([("QA", "Cedar", y, float(v) if v is not None else None) for y, v in [(2010, 1), (2011, 5), (2013, 3), (2014, None)]] + [("QA", "Elm", 2010, 7.0), ("QA", "Fir", 2010, None)], "state string, county string, year int, emissions double")
    found = table(describe.county_trend_residuals(more), "state", "county", "year")
    slope, start = np.polyfit([2010 - 2010, 1, 3], [1, 5, 3], 1)
    for year, value in [(2010, 1), (2011, 5), (2013, 3)]:
        trend = start + slope * (year - 2010)
        assert np.allclose(found["QA", "Cedar", year], (value, slope, trend, value - trend))
    assert found["QA", "Cedar", 2014][3] is None and found["QA", "Elm", 2010] == (7.0, 0.0, 7.0, 0.0) and found["QA", "Fir", 2010] == (None, None, None, None)


def dense_rss(rows):
    if not rows:
        return 0, 0.0
    design, y = dense_design(rows), np.array([r[3] for r in rows])
    left = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
    return int(np.linalg.matrix_rank(design)), float(left @ left)


def dense_design(rows):
    counties, years = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    return np.array([[r[4]] + [r[1] == c for c in counties] + [r[2] == t for t in years[1:]] for r in rows], float)


def test_structural_breaks_and_periods_equal_separate_fits(uneven):
    frame, rows = uneven
    fits = analysis.ModelFits(frame, [ModelSpec("m", "y", ("x",))])
    found = {year: (statistic, df1, df2, p) for _, year, statistic, df1, df2, p in analysis.structural_break_test(fits, range(2010, 2019))}
    k, rss = dense_rss(rows)
    for year, (statistic, df1, df2, p) in found.items():
        (k1, rss1), (k2, rss2) = dense_rss([r for r in rows if r[2] < year]), dense_rss([r for r in rows if r[2] >= year])
        assert (df1, df2) == (k1 + k2 - k, len(rows) - k1 - k2)
        if df1 > 0 and df2 > 0:
            assert abs(statistic - (rss - rss1 - rss2) / df1 / ((rss1 + rss2) / df2)) < 1e-6 * abs(statistic) and 0 <= p <= 1
        else:
            assert statistic is None
    periods = table(analysis.panel_model_by_period(frame, [(2010, 2013), (2030, 2031)], ModelSpec("m", "y", ("x",))), "first_year", "term")
    part = [r for r in rows if r[2] <= 2013]
    assert periods[2030, "x"] == (2031, 0, 0, None, None, None, None) and periods[2010, "x"][1:3] == (len(part), dense_rss(part)[0])


def test_event_study(uneven):
    frame, rows = uneven
    starts = {"c01": 2012, "c04": 2014}
    flagged = frame.withColumn("tariff", ((F.col("county") == "c01") & (F.col("year") >= 2012) | (F.col("county") == "c04") & (F.col("year") >= 2014)).cast("int"))
    found = table(analysis.tariff_event_study(flagged, [ModelSpec("m", "y", ("tariff", "x"))]), "model", "event_time")
    first = {c: min(r[2] for r in rows if r[1] == c and r[2] >= t) for c, t in starts.items()}
    times = sorted({r[2] - first[r[1]] for r in rows if r[1] in first})
    assert [t for _, t in sorted(found)] == times and found["m", -1][1:] == (0.0, None, None)
    events = [t for t in times if t != -1]
    design = np.hstack([np.array([[r[1] in first and r[2] - first[r[1]] == t for t in events] for r in rows], float), dense_design(rows)])
    if np.linalg.matrix_rank(design) == design.shape[1]:
        b = np.linalg.lstsq(design, np.array([r[3] for r in rows]), rcond=None)[0]
        assert np.allclose([found["m", t][1] for t in events], b[: len(events)], atol=1e-6)
