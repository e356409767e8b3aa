"""JSON files whose fields change over time, landed without a list of fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def land_json(spark: SparkSession, path: str, table: str, mode: str = "append") -> DataFrame:
    """Land JSON objects, one per line, in a raw table; return the table.

    Every object is kept whole in the variant column ``record``, with whatever
    fields it has, beside the ``file_name`` it came from.  Later files may bring
    fields that earlier ones lack.
    """
    rows = spark.read.option("singleVariantColumn", "record").json(path)
    rows.select("record", F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name")).write.mode(mode).parquet(table)
    return spark.read.parquet(table)


def fields_of(raw: DataFrame, *kept: str, prefix: str = "") -> DataFrame:
    """One row per landed object and field whose name begins with ``prefix``.

    Returns the fields ``kept`` of the object as text, then ``field``, the name
    after the prefix, and ``value``, a variant.
    """
    spark = raw.sparkSession
    rows = raw.select("record", *[F.try_variant_get("record", f"$['{name}']", "string").alias(name) for name in kept])
    found = rows.lateralJoin(spark.tvf.variant_explode(F.col("record").outer())).where(F.startswith("key", F.lit(prefix)))
    return found.select(*kept, F.substr("key", F.lit(len(prefix) + 1)).alias("field"), "value")
