"""Models checked against a brute-force fit and against held-out years."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecolake.plans import models


def test_class_size_model_matches_least_squares(spark, sf001):
    fitted = {r["term"]: (r["coefficient"], r["n_rows"]) for r in models.class_size_model(spark, sf001).collect()}
    rows = models.class_size_rows(spark, sf001).toPandas()
    design = np.column_stack([np.ones(len(rows)), rows["ips"], rows["private"], rows["college"]])
    expected = np.linalg.lstsq(design, rows["y"].to_numpy(), rcond=None)[0]
    for term, value in zip(["intercept", "ips", "private", "college"], expected):
        assert fitted[term][0] == pytest.approx(value, rel=1e-6, abs=1e-9)
        assert fitted[term][1] == len(rows)


def test_forecast_beats_or_matches_persistence_on_a_held_out_year(spark, sf001):
    history = models.pupil_history(spark, sf001)
    last = history.agg(F.max("y0")).first()[0]
    train = history.where(F.col("y0") < last)
    coef, mean_ips = models.fit_forecast(train)
    fc = models.forecast_next(train, coef, mean_ips).where(F.col("last_year").startswith(str(last - 1)))
    actual = history.where(F.col("y0") == last).select("school_level", "uai", F.col("pupils").alias("actual"))
    pdf = fc.join(actual, ["school_level", "uai"]).toPandas()
    assert len(pdf) > 100
    model_err = (pdf["forecast_pupils"] - pdf["actual"]).abs().mean()
    naive_err = (pdf["last_pupils"] - pdf["actual"]).abs().mean()
    assert model_err <= naive_err


def test_forecast_one_row_per_school(spark, sf001):
    fc = models.enrolment_forecast(spark, sf001)
    assert fc.count() == fc.select("school_level", "uai").distinct().count()
    assert fc.where(F.col("forecast_pupils") < 0).count() == 0
    assert [r[0] for r in fc.select("forecast_year").distinct().collect()] == ["2025-2026"]


def test_forecast_is_for_one_year_and_learns_from_the_earlier_index(spark):
    # Made-up schools: B closed a year before the newest one.
    rows = [
        ("ecole", "A", "2022-2023", 2022, 100, 90.0, None, None, None),
        ("ecole", "A", "2023-2024", 2023, 110, 95.0, 90.0, 100, None),
        ("ecole", "B", "2022-2023", 2022, 50, 80.0, None, None, None),
    ]
    names = "school_level string, uai string, school_year string, y0 int, pupils long, ips double, prev_ips double, prev_pupils long, prev2_pupils long"
    history = spark.createDataFrame(rows, names)
    # Ten pupils more for an index of 90, as only A's second year can show.
    coef, mean_ips = models.fit_forecast(history)
    assert coef[0] + coef[2] * 90.0 == pytest.approx(10)
    got = models.forecast_next(history, [0.0, 1.0, 0.0, 0.0], mean_ips).collect()
    assert [(r["uai"], r["forecast_year"], r["forecast_pupils"]) for r in got] == [("A", "2024-2025", 120)]
