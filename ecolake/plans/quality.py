"""Data-quality reports on the landed tables and on the clean stage's joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolake.operators.conform import tag, union_by_name
from ecolake.operators.joins import matches_per_row, unmatched_rows
from ecolake.operators.profile import repeated_rows, validate_table
from ecolake.operators.conform import drop_incomplete
from ecolake.plans.schools import LEVEL_KEYS, SILVER_CTES_SQL, conform_index
from ecolake.sources import landed
from ecolake.sources.files import file_inventory as list_files


def validate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per source table and column: rows, nulls, distinct values, repeated school-year keys."""
    parts = [
        tag(validate_table(landed.load(spark, root, name), ["uai", "school_year"]), table_name=name)
        for name in landed.SOURCE_TABLES
    ]
    return union_by_name(*parts).select(
        "table_name", "column_name", "n_rows", "n_nulls", "n_distinct", "n_repeated_keys"
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file of the landing area, subfolders included, with its size."""
    return list_files(spark, root, "*.parquet").select("file_name", "size_bytes")


DUPLICATE_CHECK_TABLES = ("ips_ecole", "ips_college", "effectifs_ecole", "effectifs_college", "enrolment_feed")


def duplicate_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in every landed table."""
    parts = [tag(repeated_rows(landed.load(spark, root, n)), table_name=n) for n in DUPLICATE_CHECK_TABLES]
    return union_by_name(*parts).select(
        "table_name", "n_rows", "n_distinct", "n_repeats", "n_repeated_groups"
    )


def unmatched_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment rows no index row matches under the clean stage's keys (so lost there)."""
    parts = []
    for level in landed.LEVELS:
        enrol = landed.load(spark, root, landed.ENROLMENT_TABLE[level])
        index = landed.load(spark, root, landed.INDEX_TABLE[level])
        keys = [(r, l, b) for l, r, b in LEVEL_KEYS[level]]
        lost = unmatched_rows(enrol, index, keys)
        denomination = F.col("denomination") if level == "ecole" else F.lit(None).cast("string")
        parts.append(
            lost.select(
                F.lit(level).alias("school_level"),
                "school_year",
                "uai",
                denomination.alias("denomination"),
                "department",
                "patronym",
            )
        )
    return union_by_name(*parts)


def join_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """How the clean stage's joins multiply index rows, per level."""
    parts = []
    for level in landed.LEVELS:
        index = landed.load(spark, root, landed.INDEX_TABLE[level])
        enrol = landed.load(spark, root, landed.ENROLMENT_TABLE[level])
        m = matches_per_row(index, enrol, LEVEL_KEYS[level])
        stats = m.agg(
            F.count(F.lit(1)).alias("index_rows"),
            F.sum(F.greatest(F.col("m"), F.lit(1))).alias("joined_rows"),
            F.count_if(F.col("m") >= 2).alias("n_multi"),
            F.coalesce(F.max("m"), F.lit(0)).alias("max_matches"),
        )
        kept = (
            matches_per_row(drop_incomplete(conform_index(index)), enrol, LEVEL_KEYS[level])
            .agg(F.sum(F.greatest(F.col("m"), F.lit(1))).alias("kept_rows"))
        )
        parts.append(tag(stats, school_level=level))
        parts.append(tag(kept, school_level=level))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = ["index_rows", "joined_rows", "n_multi", "max_matches", "kept_rows"]
    return stacked.groupBy("school_level").agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in cols])


# --------------------------------------------------------------------------
# SQL stating each result (DuckDB dialect), used by the tests
# --------------------------------------------------------------------------


def _validate_sql() -> str:
    parts = []
    for name in landed.SOURCE_TABLES:
        for field in landed.SCHEMAS[name].fields:
            c = field.name
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"count(*) - count({c}) AS n_nulls, count(DISTINCT {c}) AS n_distinct, "
                f"(SELECT count(*) FROM (SELECT uai, school_year FROM {name} GROUP BY ALL HAVING count(*) > 1)) "
                f"AS n_repeated_keys FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


VALIDATE_TABLES_SQL = _validate_sql()

DUPLICATE_SOURCE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS n_repeats,
       count(*) FILTER (WHERE c > 1) AS n_repeated_groups
FROM (SELECT count(*) AS c FROM {n} GROUP BY ALL)"""
    .replace("GROUP BY ALL", "GROUP BY " + ", ".join(f.name for f in landed.SCHEMAS[n].fields))
    for n in DUPLICATE_CHECK_TABLES
)

UNMATCHED_ENROLMENT_SQL = """
SELECT 'ecole' AS school_level, e.school_year, e.uai, e.denomination, e.department, e.patronym
FROM effectifs_ecole e
WHERE NOT EXISTS (SELECT 1 FROM ips_ecole i WHERE i.school_name = e.denomination
  AND i.department = e.department AND coalesce(i.commune_name, '') = coalesce(e.patronym, ''))
UNION ALL
SELECT 'college', e.school_year, e.uai, CAST(NULL AS VARCHAR), e.department, e.patronym
FROM effectifs_college e
WHERE NOT EXISTS (SELECT 1 FROM ips_college i WHERE i.department = e.department
  AND coalesce(i.commune_name, '') = coalesce(e.patronym, ''))"""

JOIN_FANOUT_REPORT_SQL = f"""WITH {SILVER_CTES_SQL},
me AS (
  SELECT i.*, (SELECT count(*) FROM effectifs_ecole e WHERE i.school_name = e.denomination
     AND i.department = e.department AND coalesce(i.commune_name, '') = coalesce(e.patronym, '')) AS m
  FROM ips_ecole i),
mc AS (
  SELECT i.*, (SELECT count(*) FROM effectifs_college e WHERE i.department = e.department
     AND coalesce(i.commune_name, '') = coalesce(e.patronym, '')) AS m
  FROM ips_college i),
s AS (
  SELECT 'ecole' AS school_level, count(*) AS index_rows, CAST(sum(greatest(m, 1)) AS BIGINT) AS joined_rows,
         count(*) FILTER (WHERE m >= 2) AS n_multi, coalesce(max(m), 0) AS max_matches FROM me
  UNION ALL
  SELECT 'college', count(*), CAST(sum(greatest(m, 1)) AS BIGINT), count(*) FILTER (WHERE m >= 2),
         coalesce(max(m), 0) FROM mc),
k AS (SELECT school_level, count(*) AS kept_rows FROM silver_level GROUP BY school_level)
SELECT s.school_level, s.index_rows, s.joined_rows, s.n_multi, s.max_matches, k.kept_rows
FROM s JOIN k ON s.school_level = k.school_level"""
