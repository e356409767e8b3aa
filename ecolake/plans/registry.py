"""Schools over time and across sources: their versions, and links by name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecolake.operators.conform import tag, union_by_name
from ecolake.sources import landed

SCHOOL = ("school_level", "uai")


def _rows(spark: SparkSession, root: str, tables: dict[str, str]) -> DataFrame:
    """Both levels' rows of the enrolment or the index tables, with their level."""
    rows = [tag(landed.load(spark, root, tables[level]), school_level=level) for level in landed.LEVELS]
    common = [c for c in rows[0].columns if c in rows[1].columns]
    return union_by_name(*[r.select(*common) for r in rows])


def dim_school_history(spark: SparkSession, root: str) -> DataFrame:
    """School dimension with one row per version: years of the same name and sector."""
    single = lambda c: F.trim(F.regexp_replace(c, " +", " "))
    years = _rows(spark, root, landed.ENROLMENT_TABLE).groupBy(*SCHOOL, "school_year").agg(
        F.min(single("denomination")).alias("denomination"), F.min(single("sector")).alias("sector")
    )
    school = Window.partitionBy(*SCHOOL)
    by_year = school.orderBy("school_year")
    values = F.struct("denomination", "sector")
    changed = F.when(F.lag(values).over(by_year).eqNullSafe(values), 0).otherwise(1)
    years = years.withColumn("changed", changed).withColumn("version", F.sum("changed").over(by_year).cast("int"))
    versions = years.groupBy(*SCHOOL, "version").agg(
        F.min("denomination").alias("denomination"),
        F.min("sector").alias("sector"),
        F.min("school_year").alias("valid_from"),
        F.max("school_year").alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("version") == F.max("version").over(school))


@F.pandas_udf(T.StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Text without accents, in upper case, each run of other signs one space; null if none is left."""

    def plain(text: str | None) -> str | None:
        if text is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
        kept = "".join(c if c.isascii() and c.isalnum() else " " for c in letters.upper())
        return " ".join(kept.split()) or None

    return texts.map(plain, na_action="ignore")


def school_link_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment schools linked to index schools by name, county and municipality.

    A school is linked if exactly one index school of its level agrees in all
    three plain texts (see ``plain_text``) in any of their years; ``is_right``
    tells whether the school ids agree too.
    """
    keys = ["school_level", "name", "county", "commune"]

    def named(tables: dict[str, str], name: str, uai: str) -> DataFrame:
        # Distinct first: most schools keep their texts from year to year.
        rows = _rows(spark, root, tables).select(*SCHOOL, name, "department", "commune_name").distinct()
        texts = [plain_text(c).alias(k) for c, k in zip([name, "department", "commune_name"], keys[1:])]
        return rows.select("school_level", F.col("uai").alias(uai), *texts).dropna(subset=keys[1:]).distinct()

    pairs = named(landed.ENROLMENT_TABLE, "denomination", "uai").join(named(landed.INDEX_TABLE, "school_name", "candidate"), keys)
    pairs = pairs.select(*SCHOOL, "candidate").distinct()
    schools = _rows(spark, root, landed.ENROLMENT_TABLE).select(*SCHOOL).distinct()
    out = pairs.unionByName(schools, allowMissingColumns=True).groupBy(*SCHOOL).agg(
        F.count("candidate").alias("n_candidates"), F.min("candidate").alias("linked_uai")
    )
    out = out.withColumn("linked_uai", F.when(F.col("n_candidates") == 1, F.col("linked_uai")))
    return out.withColumn("is_right", F.col("linked_uai") == F.col("uai"))


# --------------------------------------------------------------------------
# SQL stating each result (DuckDB dialect), used by the tests
# --------------------------------------------------------------------------

_ENROLLED_SQL = """
enrolled AS (
  SELECT 'ecole' AS school_level, uai, school_year, denomination, sector, department, commune_name FROM effectifs_ecole
  UNION ALL
  SELECT 'college', uai, school_year, denomination, sector, department, commune_name FROM effectifs_college)"""

DIM_SCHOOL_HISTORY_SQL = f"""WITH {_ENROLLED_SQL},
y AS (
  SELECT school_level, uai, school_year, min(trim(regexp_replace(denomination, ' +', ' ', 'g'))) AS denomination,
         min(trim(regexp_replace(sector, ' +', ' ', 'g'))) AS sector
  FROM enrolled GROUP BY ALL),
c AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(denomination) OVER w IS NOT DISTINCT FROM denomination
                  AND lag(sector) OVER w IS NOT DISTINCT FROM sector THEN 0 ELSE 1 END AS changed
  FROM y WINDOW w AS (PARTITION BY school_level, uai ORDER BY school_year)),
v AS (SELECT *, CAST(sum(changed) OVER (PARTITION BY school_level, uai ORDER BY school_year) AS INTEGER) AS version FROM c)
SELECT school_level, uai, version, denomination, sector, min(school_year) AS valid_from, max(school_year) AS valid_to,
       version = max(version) OVER (PARTITION BY school_level, uai) AS is_current
FROM v GROUP BY school_level, uai, version, denomination, sector"""


def _plain_sql(column: str) -> str:
    return f"nullif(trim(regexp_replace(upper(strip_accents({column})), '[^A-Z0-9]+', ' ', 'g')), '')"


SCHOOL_LINK_BY_NAME_SQL = f"""WITH {_ENROLLED_SQL},
indexed AS (
  SELECT 'ecole' AS school_level, uai, school_name, department, commune_name FROM ips_ecole
  UNION ALL SELECT 'college', uai, school_name, department, commune_name FROM ips_college),
e AS (SELECT DISTINCT school_level, uai, {_plain_sql('denomination')} AS a, {_plain_sql('department')} AS b,
             {_plain_sql('commune_name')} AS c FROM enrolled),
i AS (SELECT DISTINCT school_level, uai, {_plain_sql('school_name')} AS a, {_plain_sql('department')} AS b,
             {_plain_sql('commune_name')} AS c FROM indexed),
n AS (SELECT e.school_level, e.uai, count(DISTINCT i.uai) AS n_candidates, min(i.uai) AS one
      FROM e LEFT JOIN i ON i.school_level = e.school_level AND i.a = e.a AND i.b = e.b AND i.c = e.c GROUP BY ALL)
SELECT school_level, uai, n_candidates, CASE WHEN n_candidates = 1 THEN one END AS linked_uai,
       CASE WHEN n_candidates = 1 THEN one = uai END AS is_right FROM n"""
