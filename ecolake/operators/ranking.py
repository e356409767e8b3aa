"""Ranking within groups without sorting a whole group in one task.

A window partitioned by a coarse key (an academy, a school level) sends the
whole group to one task; with a skewed key that task gets a large share of
the data.  The functions here first aggregate to a summary whose size is
bounded by the number of distinct ordering values, run the window over that
summary, and join the result back, which Spark can broadcast or split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percent_rank_by_value(df: DataFrame, groups: Sequence[str], value: str, out: str = "pct_rank") -> DataFrame:
    """``(r - 1) / (n - 1)`` per row (0 when ``n = 1``), ``r`` being 1 plus the
    number of rows of its group with a smaller ``value`` (ties share ``r``).

    Equal to ``percent_rank()`` over ``partition by groups order by value``.
    Rows with a null ``value`` rank first, as in that window.
    """
    summary = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    g = Window.partitionBy(*groups)
    below = g.orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *groups,
        value,
        F.coalesce(F.sum("_c").over(below), F.lit(0)).alias("_below"),
        F.sum("_c").over(g).alias("_n"),
    )
    ranked = summary.select(
        *groups,
        value,
        F.when(F.col("_n") <= 1, F.lit(0.0))
        .otherwise(F.col("_below") / (F.col("_n") - 1))
        .alias(out),
    )
    return _join_null_safe(df, ranked, [*groups, value])


def _join_null_safe(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null matches null; ``other`` is one row per key."""
    left, right = df.alias("_l"), other.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    extra = [c for c in other.columns if c not in keys]
    return left.join(right, cond, "inner").select(
        *[F.col(f"_l.{c}").alias(c) for c in df.columns], *[F.col(f"_r.{c}").alias(c) for c in extra]
    )


def ntile_position(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    tiles: int,
    out: str = "tile",
) -> DataFrame:
    """``ntile(tiles)`` over ``partition by partition order by order``.

    ``bucket`` must be an order-preserving coarsening of ``order`` (rows in a
    lower bucket come first), e.g. the leading order column plus a prefix of
    the next one.  Rows are counted per bucket, the buckets' starting
    positions come from a window over that bounded summary, and each row's
    position is its bucket's start plus its rank inside the bucket.  Tiles
    then follow ``ntile``: sizes differ by at most one, lower tiles larger.
    """
    with_bucket = df.withColumn("_b", bucket)
    summary = with_bucket.groupBy(*partition, "_b").agg(F.count(F.lit(1)).alias("_c"))
    p = Window.partitionBy(*partition)
    before = p.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *partition,
        "_b",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_start"),
        F.sum("_c").over(p).alias("_n"),
    )
    inner = Window.partitionBy(*partition, "_b").orderBy(*order)
    positioned = with_bucket.withColumn("_r", F.row_number().over(inner)).join(
        summary, [*partition, "_b"], "inner"
    )
    pos = F.col("_start") + F.col("_r")
    q = (F.col("_n") / tiles).cast("long")
    r = F.col("_n") % tiles
    big = r * (q + 1)
    tile = F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big - 1) / F.greatest(q, F.lit(1))) + 1
    )
    return positioned.withColumn(out, tile.cast("int")).drop("_b", "_r", "_start", "_n")
