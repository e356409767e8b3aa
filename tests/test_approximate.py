"""Approximate and fitted reports against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ecolake.plans import index, schools


def test_quantiles_are_actual_values_within_rank_tolerance(spark, sf001):
    got = index.ips_quantiles_by_academy(spark, sf001).toPandas()
    rows = index.school_year_index(spark, sf001).select("academy", "school_level", "ips").toPandas()
    for _, g in got.iterrows():
        values = np.sort(rows[(rows.academy == g.academy) & (rows.school_level == g.school_level)].ips.to_numpy())
        n = len(values)
        assert g.n_rows == n
        prev = -math.inf
        for f, col in zip(index.QUANTILES, ["q10", "q25", "q50", "q75", "q90"]):
            q = g[col]
            assert q in values
            assert q >= prev
            prev = q
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            # Some rank the value takes lies within 1% of n of the target rank.
            assert lo - 0.01 * n - 1 <= f * n <= hi + 0.01 * n + 1


def test_approximate_school_counts_within_five_percent(spark, sf001):
    got = {r["dept_code"]: r["approx_schools"] for r in index.approx_schools_by_department(spark, sf001).collect()}
    exact = (
        index.raw_index_rows(spark, sf001).groupBy("dept_code").agg(F.count_distinct("uai").alias("n")).collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r["dept_code"]] - r["n"]) <= 0.05 * r["n"]


def test_line_fit_edge_cases(spark):
    rows = [("const_x", 1.0, 5), ("const_x", 1.0, 7), ("const_y", 1.0, 5), ("const_y", 2.0, 5), ("line", 1.0, 3), ("line", 2.0, 5), ("line", 4.0, 9)]
    df = spark.createDataFrame(rows, "academy string, ips double, headcount long")
    out = {r["academy"]: r for r in schools.line_fit_by_group(df, ["academy"], "headcount", "ips").collect()}
    assert out["const_x"]["slope"] is None and out["const_x"]["intercept"] is None and out["const_x"]["r2"] is None
    assert out["const_y"]["slope"] == 0.0 and out["const_y"]["r2"] == 1.0
    assert math.isclose(out["line"]["slope"], 2.0) and math.isclose(out["line"]["intercept"], 1.0)
    assert math.isclose(out["line"]["r2"], 1.0) and out["line"]["n_rows"] == 3


def test_weighted_fits_equal_fits_over_repeated_rows(spark):
    from ecolake.operators.joins import expand_rows

    rows = [
        ("const_x", 1.0, 5, 3), ("const_x", 1.0, 7, 1),
        ("const_y", 1.0, 5, 2), ("const_y", 2.0, 5, 4),
        ("mixed", 1.0, 3, 1), ("mixed", 2.0, 6, 3), ("mixed", 4.0, 8, 2), ("mixed", 5.0, 9, 1),
    ]
    weighted = spark.createDataFrame(rows, "academy string, ips double, headcount long, _n long")
    expanded = expand_rows(weighted, "_n", chunk=2)
    got = {r["academy"]: r for r in schools.weighted_line_fit(weighted, ["academy"], "headcount", "ips").collect()}
    want = {r["academy"]: r for r in schools.line_fit_by_group(expanded, ["academy"], "headcount", "ips").collect()}
    for academy, w in want.items():
        g = got[academy]
        assert g["n_rows"] == w["n_rows"]
        for col in ("slope", "intercept", "r2"):
            if w[col] is None:
                assert g[col] is None
            else:
                assert math.isclose(g[col], w[col], rel_tol=1e-9, abs_tol=1e-12)
    stats = {r["academy"]: r for r in schools.weighted_index_stats(weighted).collect()}
    plain = {r["academy"]: r for r in schools.index_stats_by_group(expanded).collect()}
    for academy, p in plain.items():
        assert math.isclose(stats[academy]["ips_avg"], p["ips_avg"]) and stats[academy]["n_rows"] == p["n_rows"]


def test_schools_by_span_come_from_summaries(spark, sf001, duck_sf001, scratch):
    from ecolake.plans import spans
    from ecolake.sources.tables import table_scan

    got = {tuple(r)[:3]: r.approx_schools for r in spans.distinct_schools_by_span(spark, sf001).collect()}
    exact = {tuple(r[:3]): r[3] for r in duck_sf001.execute(spans.EXACT_SCHOOLS_BY_SPAN_SQL).fetchall()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.02 * n for k, n in exact.items())
    # A new year leaves the files of the others alone.
    rows = spark.createDataFrame([("A", "2020-2021", "x"), ("A", "2021-2022", "x"), ("A", "2021-2022", "y")], "academy string, school_year string, uai string")
    files = lambda: {r[0] for r in table_scan(spark, scratch).select(F.input_file_name()).collect()}
    spans.store_summaries(rows.where("school_year = '2020-2021'"), scratch)
    before = files()
    spans.store_summaries(rows.where("school_year = '2021-2022'"), scratch)
    assert before < files()
    assert {tuple(r)[1:]: 0 for r in spans.schools_by_span(table_scan(spark, scratch)).collect()}.keys() == {("2020-2021", "2020-2021", 1.0), ("2020-2021", "2021-2022", 2.0), ("2021-2022", "2021-2022", 2.0)}
