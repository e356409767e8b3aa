"""Ordinary least squares from sufficient statistics.

The normal equations need only ``X'X`` and ``X'y``: sums of products, which
Spark aggregates in one pass with partial (map-side) combining.  The driver
receives one row of ``(p + 1)^2 + (p + 1)`` numbers and solves a system of
``p + 1`` equations, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ols_fit(df: DataFrame, y: str | Column, features: Sequence[tuple[str, Column]]) -> tuple[list[float], int]:
    """Fit ``y = b0 + sum(b_i * x_i)``; returns ``([b0, b1, ...], n_rows)``.

    Rows with a null in ``y`` or any feature are left out.  A singular system
    (e.g. a constant feature) gets the minimum-norm solution.
    """
    yc = F.col(y) if isinstance(y, str) else y
    xs = [F.lit(1.0)] + [c.cast("double") for _, c in features]
    rows = df.select(yc.cast("double").alias("_y"), *[x.alias(f"_x{i}") for i, x in enumerate(xs)]).dropna()
    p = len(xs)
    sums = [F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_a{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(F.col(f"_x{i}") * F.col("_y")).alias(f"_b{i}") for i in range(p)]
    stats = rows.agg(F.count(F.lit(1)).alias("_n"), *sums).first()
    n = int(stats["_n"])
    if n == 0:
        return [float("nan")] * p, 0
    a = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            a[i, j] = a[j, i] = stats[f"_a{i}_{j}"]
    b = np.array([stats[f"_b{i}"] for i in range(p)], dtype=float)
    coef = np.linalg.lstsq(a, b, rcond=None)[0]
    return [float(c) for c in coef], n


def predict(coefficients: Sequence[float], features: Sequence[Column]) -> Column:
    """The fitted value ``b0 + sum(b_i * x_i)`` as a column expression."""
    out = F.lit(float(coefficients[0]))
    for b, x in zip(coefficients[1:], features):
        out = out + F.lit(float(b)) * x.cast("double")
    return out
