"""Delimited text: semicolon-separated files with a header line.

Published files use ``;`` between fields and ``"`` around fields that hold a
separator, a quote or a line break.  ``csv_scan`` reads them with a declared
schema (the production path); ``csv_infer_scan`` lets Spark infer types, which
costs an extra pass over the data and turns codes such as ``01`` into
numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

_TEXT_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    # Fields keep their leading and trailing spaces both ways.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ";", multiline: bool = False
) -> DataFrame:
    """Read delimited text with a header.

    With a schema nothing is inferred and an empty field reads as null.
    Without one, types are inferred from the contents.  Set ``multiline`` only
    for files whose quoted fields span lines: each file is then read by one
    task, otherwise large files are split.
    """
    reader = spark.read.options(**_TEXT_OPTIONS).option("sep", sep)
    reader = reader.option("multiLine", str(multiline).lower()).option("nullValue", "")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def csv_infer_scan(spark: SparkSession, path: str, sep: str = ";", multiline: bool = False) -> DataFrame:
    """Read delimited text with a header, inferring column types."""
    return csv_scan(spark, path, schema=None, sep=sep, multiline=multiline)


def holds_line_breaks(df: DataFrame) -> bool:
    """Whether any text of ``df`` has a line break, so that ``csv_scan`` needs ``multiline``."""
    breaks = [F.col(f"`{name}`").rlike("[\\r\\n]") for name, kind in df.dtypes if kind == "string"]
    return bool(breaks) and not df.where(reduce(lambda a, b: a | b, breaks)).isEmpty()


def inferred_types(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of a read with inferred types: its name, the type
    inference chose and the rows read (a distributed count)."""
    cols = F.array(
        *[F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("inferred_type")) for name, dtype in df.dtypes]
    )
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        F.lit(table_name).alias("table_name"), F.explode(cols).alias("_c"), "n_rows"
    ).select("table_name", "_c.column_name", "_c.inferred_type", "n_rows")


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> str:
    """Write ``df`` as delimited text with a header; nulls and '' as empty fields.

    Each task writes its own part file, so the write is as parallel as the
    DataFrame.
    """
    (
        df.write.mode("overwrite")
        .options(**_TEXT_OPTIONS)
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quoteAll", "false")
        .csv(path)
    )
    return path


def csv_scan_all(spark: SparkSession, path: str, schema: StructType, sep: str = ";", multiline: bool = False, raw: str = "raw_record") -> DataFrame:
    """``csv_scan`` that marks records it cannot read instead of blanking their fields.

    Adds ``raw``: null for a readable record; else the record as it stands in
    the file, its other columns null.  Unreadable are records with too few or
    too many fields and those with a value that is not of its column's type.
    """
    reader = spark.read.options(**_TEXT_OPTIONS).option("sep", sep).option("nullValue", "").option("multiLine", str(multiline).lower())
    # All fields are looked at, even if a later step needs a few of them.
    reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", raw).option("columnPruning", "false").option("enforceSchema", "false")
    rows = reader.schema(StructType([*schema.fields, StructField(raw, StringType())])).csv(path)
    return rows.select(*[F.when(F.col(raw).isNull(), F.col(f"`{c}`")).alias(c) for c in schema.names], raw)


def csv_load(spark: SparkSession, path: str, schema: StructType, table: str, quarantine: str, **options) -> tuple[DataFrame, DataFrame]:
    """Read delimited text into two stored tables: readable rows, and unreadable records.

    Together they have as many rows as the file has records.  The file is
    parsed once, into ``table``, whose folders tell the two kinds apart;
    ``quarantine`` then gets the unreadable ones as raw text.
    """
    rows = csv_scan_all(spark, path, schema, **options)
    rows.withColumn("readable", F.col("raw_record").isNull()).write.mode("overwrite").partitionBy("readable").parquet(table)
    kept = StructType([*schema.fields, StructField("raw_record", StringType()), StructField("readable", BooleanType())])
    stored = spark.read.schema(kept).parquet(table)
    stored.where("not readable").select("raw_record").write.mode("overwrite").parquet(quarantine)
    return stored.where("readable").select(*[f"`{c}`" for c in schema.names]), spark.read.schema("raw_record string").parquet(quarantine)
