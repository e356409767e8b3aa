"""Profiling tables: per-column counts and repeated rows or keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``n_rows``, ``n_nulls``, ``n_distinct`` (non-null).

    The table is unpivoted to (column, value-as-text) pairs and counted per
    distinct pair, so every column's distinct count comes from one
    aggregation with a map-side partial step; a value repeated many times
    collapses before the shuffle.  Text of a number is distinct exactly
    when the number is.  A table without rows has its columns listed with
    zeros.
    """
    names = F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name")
    listed = df.sparkSession.range(1).select(names, F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("_c"))
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                    for c in df.columns
                ]
            )
        ).alias("_p")
    ).select("_p.column_name", "_p.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    return per_value.union(listed).groupBy("column_name").agg(
        F.sum("_c").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_c"))), F.lit(0)).alias("n_nulls"),
        F.count("value").alias("n_distinct"),
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Single row: the number of key values that occur in more than one row."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(F.count_if(F.col("_c") > 1).alias("n_repeated_keys"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Single row: rows, distinct rows, repeats and rows that occur more than once."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    out = per_row.agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("_c") > 1).alias("n_repeated_groups"),
    )
    return out.select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "n_distinct",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).alias("n_repeats"),
        "n_repeated_groups",
    )


def validate_table(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Column profile of one table plus, on every row, the number of repeated keys.

    The single key-count row is spread to the column rows with a window over
    the small combined result, so no join (and no cross product) is planned.
    """
    combined = column_profile(df).unionByName(repeated_keys(df, keys), allowMissingColumns=True)
    spread = F.max("n_repeated_keys").over(Window.partitionBy(F.lit(0)))
    return combined.withColumn("n_repeated_keys", spread).where(F.col("column_name").isNotNull())
