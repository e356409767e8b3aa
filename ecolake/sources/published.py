"""The four source files as their publishers offer them: CSV with French headers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ecolake.sources import landed
from ecolake.sources.delimited import csv_scan

# Published source headers and the clean names they map to.  The middle-school
# file spells the school-name header without the second "e"; both spellings
# are accepted.
PUBLISHED_HEADERS = {
    "Rentrée scolaire": "school_year",
    "Académie": "academy",
    "Code du département": "dept_code",
    "Département": "department",
    "UAI": "uai",
    "Nom de l'établissement": "school_name",
    "Nom de l'établissment": "school_name",
    "Code INSEE de la commune": "commune_code",
    "Nom de la commune": "commune_name",
    "Secteur": "sector",
    "Effectifs": "headcount",
    "IPS": "ips",
    "Dénomination principale": "denomination",
    "Patronyme": "patronym",
}


def rename_published(df: DataFrame) -> DataFrame:
    """Give published French headers their clean names; other columns stay."""
    return df.toDF(*[PUBLISHED_HEADERS.get(c, c) for c in df.columns])


def published_schema(headers: list[str], name: str) -> T.StructType:
    """Declared types for the headers of source ``name``, in the file's order.

    Headers may be published or clean names; unknown ones are read as text.
    """
    types = {f.name: f.dataType for f in landed.SCHEMAS[name].fields}
    return T.StructType([T.StructField(h, types.get(PUBLISHED_HEADERS.get(h, h), T.StringType())) for h in headers])


def read_published(spark: SparkSession, path: str, name: str, sep: str = ";", multiline: bool = False) -> DataFrame:
    """Read the published file of source ``name`` under its own headers.

    Only the header line is looked at to find the columns; their types are
    declared, so codes such as ``01`` stay text.  An empty field is null.
    """
    headers = spark.read.options(header="true", sep=sep, encoding="UTF-8").csv(path).columns
    return csv_scan(spark, path, published_schema(headers, name), sep, multiline)


def read_published_sources(spark: SparkSession, paths: Mapping[str, str], multiline: bool = False) -> dict[str, DataFrame]:
    """The four school sources from their published files, by source name."""
    return {name: read_published(spark, paths[name], name, multiline=multiline) for name in landed.SOURCE_TABLES}
