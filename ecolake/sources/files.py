"""Listing a landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """Every file under ``root`` (all subfolders) whose base name matches ``glob``.

    Uses the ``binaryFile`` source; only ``path`` and ``length`` are selected,
    so no file contents are read.  Returns ``path``, ``file_name`` (base name)
    and ``size_bytes``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length")
    )
    return files.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
    )
