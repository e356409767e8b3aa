"""Reproducible shuffles into shards, by a permutation of row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolake.llm.numbering import numbered
from ecolake.llm.permutation import permuted, seeded


def shuffled_shards(df: DataFrame, n_shards: int, *order: str, seed: int = 0) -> DataFrame:
    """Deal all rows into shards in a shuffled but computable order.

    Rows are numbered in ascending ``order`` (nulls first; rows equal in it
    are interchangeable), the number is permuted under ``seed``, and shard and
    slot are its remainder and quotient by ``n_shards``.  Shard sizes differ by
    one row at most, and slots run from 0 without gaps.  Adds ``shard`` and
    ``slot``, replacing columns of these names.
    """
    rows = numbered(df.drop("shard", "slot"), *order, name="shuffled_place")
    # Every stored row counts; the files' row counts answer this.
    place = permuted(F.col("shuffled_place"), rows.count(), seeded(seed))
    rows = rows.withColumn("shuffled_place", place)
    return rows.select(
        *[c for c in rows.columns if c != "shuffled_place"],
        F.pmod("shuffled_place", F.lit(n_shards)).cast("int").alias("shard"),
        F.floor(F.col("shuffled_place") / n_shards).cast("long").alias("slot"),
    )
