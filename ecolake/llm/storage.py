"""Intermediate tables in the shared folder of ``spark.checkpoint.dir``.

A stored table cuts the plan: if an executor is lost, later stages read the
files again instead of computing them anew.  Each call writes a folder of its
own, and nothing is deleted, since results may still read from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecolake.settings import work_root


def stored(df: DataFrame, name: str, hashes: bool = False) -> DataFrame:
    """Write ``df`` to a new folder as Parquet and return it as read back.

    ``hashes``: most values are different hashes, so no dictionary is tried.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/ecolake/llm/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP, "false")
    # Nothing reads the shuffled rows again once the table is written.
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("parquet.enable.dictionary", str(not hashes).lower()).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


# Removes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# What a table sent to every executor may take there.
BROADCAST_BYTES = 64 << 20
# A row's header and its entry in the join's hash table.
ROW_BYTES = 48


def _bytes(value: Column, kind: T.DataType) -> Column:
    """Bytes that a value takes in memory."""
    if isinstance(kind, T.StructType):
        return sum((_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.aggregate(value, F.lit(16).cast("long"), lambda total, x: total + _bytes(x, kind.elementType)), F.lit(8))
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.lit(16) + F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(8)


def memory_bytes(df: DataFrame) -> int:
    """Bytes that all rows take in memory, measured over every row."""
    row = sum((_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(ROW_BYTES))
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def join_keys(df: DataFrame, keys: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join wide rows to a stored table of narrow ones.

    The narrow side is sent to all executors if its measured size allows, which
    saves the shuffle of the texts; beyond that both sides are shuffled.
    """
    return df.join(F.broadcast(keys) if memory_bytes(keys) <= BROADCAST_BYTES else keys, on, how)
