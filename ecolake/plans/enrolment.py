"""Enrolment reports and the links between enrolment and the social index.

``enrolment_school_year`` gives one record per school, level and year from
both enrolment tables; joined with ``school_year_index`` on that key it
answers the project's question: how class sizes relate to the index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolake.functions import index_band, ratio, year_start
from ecolake.operators.conform import deduplicate, tag, union_by_name
from ecolake.operators.ranking import ntile_position
from ecolake.plans.index import INDEX_CTES_SQL, KEY, raw_index_rows, syi
from ecolake.plans.schools import SILVER_CTES_SQL, weighted_silver
from ecolake.settings import job_folder
from ecolake.sources import landed
from ecolake.sources.tables import table_overwrite, table_scan


def distinct_enrolment(spark: SparkSession, root: str, level: str) -> DataFrame:
    """Distinct rows of one level's enrolment table, tagged with the level."""
    return tag(deduplicate(landed.load(spark, root, landed.ENROLMENT_TABLE[level])), school_level=level)


def enrolment_school_year_of(parts: list[DataFrame]) -> DataFrame:
    cols = ["school_level", "uai", "school_year", "academy", "dept_code", "sector", "pupils", "n_classes"]
    stacked = union_by_name(*[p.select(*cols) for p in parts])
    return stacked.groupBy(*KEY).agg(
        F.min("academy").alias("academy"),
        F.min("dept_code").alias("dept_code"),
        F.min("sector").alias("sector"),
        F.max("pupils").alias("pupils"),
        F.max("n_classes").alias("n_classes"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def esy(spark: SparkSession, root: str) -> DataFrame:
    return enrolment_school_year_of([distinct_enrolment(spark, root, lv) for lv in landed.LEVELS])


def enrolment_values(spark: SparkSession, root: str) -> DataFrame:
    """``enrolment_school_year`` without ``n_rows``.

    Its values are minima and maxima, which repeated rows do not change, so
    the full-row de-duplication (the widest shuffle of the report) is
    skipped; partial aggregation absorbs the repeats instead.
    """
    parts = [
        tag(landed.load(spark, root, landed.ENROLMENT_TABLE[lv]), school_level=lv) for lv in landed.LEVELS
    ]
    return enrolment_school_year_of(parts).drop("n_rows")


def index_with_enrolment(spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    """School-year index rows joined to enrolment records on (level, uai, year).

    Both sides are unique on the key, so the join cannot fan out.
    """
    i = syi(spark, root).select(*KEY, "ips", "headcount", "sector", "academy")
    e = enrolment_values(spark, root).select(*KEY, "pupils", "n_classes")
    return i.join(e, list(KEY), how)


def _counted() -> Column:
    """Both pupils and classes are reported."""
    return F.col("pupils").isNotNull() & F.col("n_classes").isNotNull()


def _class_sums():
    both = _counted()
    pupils = F.sum(F.when(both, F.col("pupils"))).alias("pupils")
    classes = F.sum(F.when(both, F.col("n_classes"))).alias("classes")
    return pupils, classes


# --------------------------------------------------------------------------
# Queries
# --------------------------------------------------------------------------


def enrolment_school_year(spark: SparkSession, root: str) -> DataFrame:
    """One enrolment record per school, level and school year."""
    return esy(spark, root).select(
        *KEY, "academy", "dept_code", "sector", "pupils", "n_classes", "n_rows"
    )


def enrolment_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Pupils per grade, academy, school year and level."""
    parts = []
    for level in landed.LEVELS:
        rows = distinct_enrolment(spark, root, level)
        grades = [*landed.GRADES[level], "ulis"]
        long = rows.unpivot(
            ["academy", "school_year", "school_level"],
            [f"pupils_{g}" for g in grades],
            "grade",
            "count",
        )
        parts.append(long.withColumn("grade", F.regexp_replace("grade", "^pupils_", "")))
    return union_by_name(*parts).groupBy("academy", "school_year", "school_level", "grade").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("pupils"),
        F.count("count").alias("n_reported"),
    )


def enrolment_totals_by_year(spark: SparkSession, root: str) -> DataFrame:
    """National pupils, classes and pupils per class per year and level."""
    out = enrolment_values(spark, root).groupBy("school_year", "school_level").agg(
        F.count(F.lit(1)).alias("n_schools"), *_class_sums()
    )
    return out.withColumn("pupils_per_class", ratio("pupils", "classes"))


def class_size_by_school(spark: SparkSession, root: str) -> DataFrame:
    """Average class size of each school and school year."""
    return enrolment_values(spark, root).select(
        *KEY, "pupils", "n_classes", ratio("pupils", "n_classes").alias("pupils_per_class")
    )


def class_size_by_band_year(spark: SparkSession, root: str) -> DataFrame:
    """Pupils per class by index band, year and level."""
    joined = index_with_enrolment(spark, root).withColumn("ips_band", index_band("ips"))
    out = joined.groupBy("school_year", "school_level", "ips_band").agg(
        F.count(F.lit(1)).alias("n_schools"), *_class_sums()
    )
    return out.withColumn("pupils_per_class", ratio("pupils", "classes"))


DECILES = 10


def class_size_by_ips_decile(spark: SparkSession, root: str) -> DataFrame:
    """Pupils per class in each tenth of school-years ranked by index, per level.

    Rows are ordered by (ips, uai, school_year) within a level.  Positions
    come from counts per (level, ips, county prefix of uai) - a summary whose
    size does not grow with the data - so no task sorts a whole level.
    """
    # Stored once, as both the counts and the rows are read from it.
    path = table_overwrite(index_with_enrolment(spark, root).where(_counted()), f"{job_folder(spark, 'class_size_by_ips_decile', root)}/counted_rows")
    joined = table_scan(spark, path)
    bucket = F.struct(F.col("ips"), F.substring("uai", 1, 3))
    tiled = ntile_position(joined, ["school_level"], ["ips", "uai", "school_year"], bucket, DECILES, "decile")
    out = tiled.groupBy("school_level", "decile").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ips").alias("ips_min"),
        F.max("ips").alias("ips_max"),
        ratio(F.sum("pupils"), F.sum("n_classes")).alias("pupils_per_class"),
    )
    return out


def index_coverage_by_academy(spark: SparkSession, root: str) -> DataFrame:
    """Share of enrolled school-years with a usable index, per academy, year and level."""
    keys = syi(spark, root).select(*KEY).withColumn("_has", F.lit(1))
    e = enrolment_values(spark, root).select(*KEY, "academy")
    out = e.join(keys, list(KEY), "left").groupBy("academy", "school_year", "school_level").agg(
        F.count(F.lit(1)).alias("n_enrolled"), F.count("_has").alias("n_with_index")
    )
    return out.withColumn("coverage", F.col("n_with_index") / F.col("n_enrolled"))


def headcount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Headcount given with the index against reported pupils, per school-year."""
    joined = index_with_enrolment(spark, root).where(
        F.col("headcount").isNotNull() & F.col("pupils").isNotNull()
    )
    diff = F.col("pupils") - F.col("headcount")
    return joined.select(
        *KEY, "headcount", "pupils", diff.alias("diff"), ratio(diff, "headcount").alias("rel_diff")
    )


def enrolment_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct enrolment rows whose total differs from the sum of their grades."""
    parts = []
    for level in landed.LEVELS:
        rows = distinct_enrolment(spark, root, level)
        cols = [f"pupils_{g}" for g in landed.GRADES[level]] + ["pupils_ulis"]
        grade_sum = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in cols])
        parts.append(
            rows.select(*KEY, "pupils", grade_sum.alias("grade_sum")).where(
                F.col("pupils").isNotNull() & (F.col("pupils") != F.col("grade_sum"))
            )
        )
    return union_by_name(*parts).withColumn("diff", F.col("pupils") - F.col("grade_sum"))


def school_registry(spark: SparkSession, root: str) -> DataFrame:
    """One record per school and level: name and years seen in index and enrolment.

    Rows are first reduced to one per (level, uai, source kind, year) with the
    smallest name of that year, then to one per school; the name comes from
    the latest index year, else from the latest enrolment year.
    """
    idx = raw_index_rows(spark, root).select(
        "school_level", "uai", "school_year", F.col("school_name").alias("name"), F.lit("index").alias("kind")
    )
    enr = union_by_name(
        *[
            tag(landed.load(spark, root, landed.ENROLMENT_TABLE[lv]), school_level=lv).select(
                "school_level", "uai", "school_year", F.col("denomination").alias("name"), F.lit("enrolment").alias("kind")
            )
            for lv in landed.LEVELS
        ]
    )
    per_year = union_by_name(idx, enr).groupBy("school_level", "uai", "kind", "school_year").agg(
        F.count(F.lit(1)).alias("n"), F.min("name").alias("name")
    )
    is_index = F.col("kind") == "index"
    out = per_year.groupBy("school_level", "uai").agg(
        F.max_by(F.when(is_index, F.col("name")), F.when(is_index, F.col("school_year"))).alias("_index_name"),
        F.max_by(F.when(~is_index, F.col("name")), F.when(~is_index, F.col("school_year"))).alias("_enrol_name"),
        F.min("school_year").alias("first_year"),
        F.max("school_year").alias("last_year"),
        F.coalesce(F.sum(F.when(is_index, F.col("n"))), F.lit(0)).alias("n_index_rows"),
        F.coalesce(F.sum(F.when(~is_index, F.col("n"))), F.lit(0)).alias("n_enrolment_rows"),
    )
    return out.select(
        "school_level",
        "uai",
        F.coalesce("_index_name", "_enrol_name").alias("school_name"),
        "first_year",
        "last_year",
        "n_index_rows",
        "n_enrolment_rows",
    )


def class_size_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Pupils, classes and pupils per class per index band and level.

    Bands come from the clean table (its distinct school-year bands); each
    distinct enrolment row with pupils and classes joins the bands of its
    school-year, counting in every band it has.
    """
    sources = landed.load_sources(spark, root)
    bands = (
        weighted_silver(sources, with_level=True)
        .select("uai", "school_year", "school_level", index_band("ips").alias("ips_band"))
        .distinct()
    )
    enrol = union_by_name(
        *[distinct_enrolment(spark, root, lv).select(*KEY, "pupils", "n_classes") for lv in landed.LEVELS]
    ).where(_counted())
    joined = enrol.join(bands, ["uai", "school_year", "school_level"], "inner")
    per_school_year = joined.groupBy("ips_band", "school_level", "uai", "school_year").agg(
        F.sum("pupils").alias("pupils"), F.sum("n_classes").alias("classes")
    )
    out = per_school_year.groupBy("ips_band", "school_level").agg(
        F.count(F.lit(1)).alias("n_school_years"),
        F.sum("pupils").alias("pupils"),
        F.sum("classes").alias("classes"),
    )
    return out.withColumn("pupils_per_class", ratio("pupils", "classes"))


def grade_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pupils per school, level, year and grade, with the grade that follows it.

    Repeated rows of a school-year are resolved like the enrolment record:
    the largest count reported for each grade.
    """
    parts = []
    for level in landed.LEVELS:
        grades = landed.GRADES[level]
        rows = tag(landed.load(spark, root, landed.ENROLMENT_TABLE[level]), school_level=level)
        per_year = rows.groupBy(*KEY).agg(
            F.min("academy").alias("academy"), *[F.max(f"pupils_{g}").alias(g) for g in grades]
        )
        pairs = F.array(
            *[
                F.struct(
                    F.lit(g).alias("grade"),
                    F.lit(grades[i + 1] if i + 1 < len(grades) else None).cast("string").alias("next_grade"),
                    F.col(g).alias("pupils"),
                )
                for i, g in enumerate(grades)
            ]
        )
        parts.append(per_year.select(*KEY, "academy", F.explode(pairs).alias("_g")).select(*KEY, "academy", "_g.*"))
    return union_by_name(*parts)


def grade_cohort_flow(spark: SparkSession, root: str) -> DataFrame:
    """Pupils of each grade against the next grade one year later, per academy.

    A school counts for a transition when both counts are reported; the
    ratio compares the cohort's size before and after the move (below 1:
    pupils left or repeated the grade; above 1: pupils arrived).
    """
    g = grade_counts(spark, root)
    start = year_start("school_year")
    cur = g.where(F.col("next_grade").isNotNull() & F.col("pupils").isNotNull()).select(
        "school_level", "uai", "academy", "school_year", start.alias("_y"), "grade", "next_grade",
        F.col("pupils").alias("pupils_from"),
    )
    nxt = g.where(F.col("pupils").isNotNull()).select(
        "school_level", "uai", (start - 1).alias("_y"), F.col("grade").alias("next_grade"),
        F.col("pupils").alias("pupils_next"),
    )
    joined = cur.join(nxt, ["school_level", "uai", "_y", "next_grade"], "inner")
    out = joined.groupBy("academy", "school_level", "school_year", "grade", "next_grade").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.sum("pupils_from").alias("pupils_from"),
        F.sum("pupils_next").alias("pupils_next"),
    )
    return out.withColumn("flow_ratio", ratio("pupils_next", "pupils_from"))


# --------------------------------------------------------------------------
# SQL stating each result (DuckDB dialect), used by the tests
# --------------------------------------------------------------------------

ENROLMENT_CTES_SQL = """
enrol_rows AS (
  SELECT 'ecole' AS school_level, uai, school_year, academy, dept_code, sector, pupils, n_classes
  FROM (SELECT DISTINCT * FROM effectifs_ecole)
  UNION ALL
  SELECT 'college', uai, school_year, academy, dept_code, sector, pupils, n_classes
  FROM (SELECT DISTINCT * FROM effectifs_college)
),
esy AS (
  SELECT school_level, uai, school_year, min(academy) AS academy, min(dept_code) AS dept_code,
         min(sector) AS sector, max(pupils) AS pupils, max(n_classes) AS n_classes,
         count(*) AS n_rows
  FROM enrol_rows GROUP BY school_level, uai, school_year
)
"""

ENROLMENT_SCHOOL_YEAR_SQL = f"WITH {ENROLMENT_CTES_SQL} SELECT * FROM esy"


def _grade_union_sql() -> str:
    parts = []
    for level, table in (("ecole", "effectifs_ecole"), ("college", "effectifs_college")):
        for g in [*landed.GRADES[level], "ulis"]:
            parts.append(
                f"SELECT academy, school_year, '{level}' AS school_level, '{g}' AS grade, pupils_{g} AS n "
                f"FROM (SELECT DISTINCT * FROM {table})"
            )
    return "\nUNION ALL\n".join(parts)


ENROLMENT_BY_GRADE_SQL = f"""WITH g AS ({_grade_union_sql()})
SELECT academy, school_year, school_level, grade, CAST(coalesce(sum(n), 0) AS BIGINT) AS pupils,
       count(n) AS n_reported
FROM g GROUP BY academy, school_year, school_level, grade"""

ENROLMENT_TOTALS_BY_YEAR_SQL = f"""WITH {ENROLMENT_CTES_SQL},
t AS (SELECT school_year, school_level, count(*) AS n_schools,
             CAST(sum(CASE WHEN pupils IS NOT NULL AND n_classes IS NOT NULL THEN pupils END) AS BIGINT) AS pupils,
             CAST(sum(CASE WHEN pupils IS NOT NULL AND n_classes IS NOT NULL THEN n_classes END) AS BIGINT) AS classes
      FROM esy GROUP BY school_year, school_level)
SELECT *, CAST(pupils AS DOUBLE) / nullif(classes, 0) AS pupils_per_class FROM t"""

CLASS_SIZE_BY_SCHOOL_SQL = f"""WITH {ENROLMENT_CTES_SQL}
SELECT school_level, uai, school_year, pupils, n_classes,
       CAST(pupils AS DOUBLE) / nullif(n_classes, 0) AS pupils_per_class
FROM esy"""

_JOINED_SQL = f"""{INDEX_CTES_SQL}, {ENROLMENT_CTES_SQL},
joined AS (
  SELECT s.school_level, s.uai, s.school_year, s.ips, s.headcount, s.sector, s.academy,
         e.pupils, e.n_classes,
         CASE WHEN s.ips < 80 THEN 'Faible' WHEN s.ips < 120 THEN 'Moyen' ELSE 'Élevé' END AS ips_band
  FROM syi s JOIN esy e
    ON s.school_level = e.school_level AND s.uai = e.uai AND s.school_year = e.school_year
)"""

CLASS_SIZE_BY_BAND_YEAR_SQL = f"""WITH {_JOINED_SQL},
t AS (SELECT school_year, school_level, ips_band, count(*) AS n_schools,
             CAST(sum(CASE WHEN pupils IS NOT NULL AND n_classes IS NOT NULL THEN pupils END) AS BIGINT) AS pupils,
             CAST(sum(CASE WHEN pupils IS NOT NULL AND n_classes IS NOT NULL THEN n_classes END) AS BIGINT) AS classes
      FROM joined GROUP BY school_year, school_level, ips_band)
SELECT *, CAST(pupils AS DOUBLE) / nullif(classes, 0) AS pupils_per_class FROM t"""

CLASS_SIZE_BY_IPS_DECILE_SQL = f"""WITH {_JOINED_SQL},
t AS (SELECT *, CAST(ntile(10) OVER (PARTITION BY school_level ORDER BY ips, uai, school_year) AS INTEGER) AS decile
      FROM joined WHERE pupils IS NOT NULL AND n_classes IS NOT NULL)
SELECT school_level, decile, count(*) AS n_rows, min(ips) AS ips_min, max(ips) AS ips_max,
       CAST(sum(pupils) AS DOUBLE) / nullif(sum(n_classes), 0) AS pupils_per_class
FROM t GROUP BY school_level, decile"""

INDEX_COVERAGE_BY_ACADEMY_SQL = f"""WITH {INDEX_CTES_SQL}, {ENROLMENT_CTES_SQL},
c AS (SELECT e.academy, e.school_year, e.school_level, count(*) AS n_enrolled,
             count(s.uai) AS n_with_index
      FROM esy e LEFT JOIN syi s
        ON s.school_level = e.school_level AND s.uai = e.uai AND s.school_year = e.school_year
      GROUP BY e.academy, e.school_year, e.school_level)
SELECT *, n_with_index / n_enrolled AS coverage FROM c"""

HEADCOUNT_RECONCILIATION_SQL = f"""WITH {_JOINED_SQL}
SELECT school_level, uai, school_year, headcount, pupils, pupils - headcount AS diff,
       CAST(pupils - headcount AS DOUBLE) / nullif(headcount, 0) AS rel_diff
FROM joined WHERE headcount IS NOT NULL AND pupils IS NOT NULL"""


def _total_check_sql() -> str:
    parts = []
    for level, table in (("ecole", "effectifs_ecole"), ("college", "effectifs_college")):
        s = " + ".join(f"coalesce(pupils_{g}, 0)" for g in [*landed.GRADES[level], "ulis"])
        parts.append(
            f"SELECT '{level}' AS school_level, uai, school_year, pupils, {s} AS grade_sum "
            f"FROM (SELECT DISTINCT * FROM {table})"
        )
    return "\nUNION ALL\n".join(parts)


ENROLMENT_TOTAL_CHECK_SQL = f"""WITH t AS ({_total_check_sql()})
SELECT school_level, uai, school_year, pupils, CAST(grade_sum AS BIGINT) AS grade_sum,
       CAST(pupils - grade_sum AS BIGINT) AS diff
FROM t WHERE pupils IS NOT NULL AND pupils <> grade_sum"""

SCHOOL_REGISTRY_SQL = """
WITH r AS (
  SELECT 'ecole' AS school_level, uai, school_year, school_name AS name, 'index' AS kind FROM ips_ecole
  UNION ALL SELECT 'college', uai, school_year, school_name, 'index' FROM ips_college
  UNION ALL SELECT 'ecole', uai, school_year, denomination, 'enrolment' FROM effectifs_ecole
  UNION ALL SELECT 'college', uai, school_year, denomination, 'enrolment' FROM effectifs_college
),
latest AS (
  SELECT school_level, uai, kind, max(school_year) AS y FROM r GROUP BY ALL
),
names AS (
  SELECT r.school_level, r.uai, r.kind, min(r.name) AS name
  FROM r JOIN latest l ON r.school_level = l.school_level AND r.uai = l.uai AND r.kind = l.kind
   AND r.school_year = l.y
  GROUP BY ALL
),
agg AS (
  SELECT school_level, uai, min(school_year) AS first_year, max(school_year) AS last_year,
         count(*) FILTER (WHERE kind = 'index') AS n_index_rows,
         count(*) FILTER (WHERE kind = 'enrolment') AS n_enrolment_rows
  FROM r GROUP BY school_level, uai
)
SELECT a.school_level, a.uai, coalesce(ni.name, ne.name) AS school_name, a.first_year, a.last_year,
       a.n_index_rows, a.n_enrolment_rows
FROM agg a
LEFT JOIN names ni ON ni.school_level = a.school_level AND ni.uai = a.uai AND ni.kind = 'index'
LEFT JOIN names ne ON ne.school_level = a.school_level AND ne.uai = a.uai AND ne.kind = 'enrolment'"""

CLASS_SIZE_BY_BAND_SQL = f"""WITH {SILVER_CTES_SQL},
bands AS (
  SELECT DISTINCT uai, school_year, school_level,
         CASE WHEN ips < 80 THEN 'Faible' WHEN ips < 120 THEN 'Moyen' ELSE 'Élevé' END AS ips_band
  FROM silver_level
),
enrol AS (
  SELECT 'ecole' AS school_level, uai, school_year, pupils, n_classes FROM (SELECT DISTINCT * FROM effectifs_ecole)
  UNION ALL
  SELECT 'college', uai, school_year, pupils, n_classes FROM (SELECT DISTINCT * FROM effectifs_college)
),
j AS (
  SELECT b.ips_band, e.school_level, e.uai, e.school_year, e.pupils, e.n_classes
  FROM enrol e JOIN bands b
    ON e.uai = b.uai AND e.school_year = b.school_year AND e.school_level = b.school_level
  WHERE e.pupils IS NOT NULL AND e.n_classes IS NOT NULL
),
t AS (SELECT ips_band, school_level, count(DISTINCT (uai, school_year)) AS n_school_years,
             CAST(sum(pupils) AS BIGINT) AS pupils, CAST(sum(n_classes) AS BIGINT) AS classes
      FROM j GROUP BY ips_band, school_level)
SELECT *, CAST(pupils AS DOUBLE) / nullif(classes, 0) AS pupils_per_class FROM t"""


def _grade_counts_sql() -> str:
    parts = []
    for level, table in (("ecole", "effectifs_ecole"), ("college", "effectifs_college")):
        grades = landed.GRADES[level]
        maxes = ", ".join(f"max(pupils_{g}) AS g_{g}" for g in grades)
        per_year = (
            f"SELECT uai, school_year, min(academy) AS academy, {maxes} FROM {table} GROUP BY uai, school_year"
        )
        for i, g in enumerate(grades):
            nxt = f"'{grades[i + 1]}'" if i + 1 < len(grades) else "NULL"
            parts.append(
                f"SELECT '{level}' AS school_level, uai, school_year, academy, '{g}' AS grade, "
                f"CAST({nxt} AS VARCHAR) AS next_grade, g_{g} AS pupils FROM ({per_year})"
            )
    return "\nUNION ALL\n".join(parts)


GRADE_COHORT_FLOW_SQL = f"""WITH g AS ({_grade_counts_sql()}),
t AS (
  SELECT a.academy, a.school_level, a.school_year, a.grade, a.next_grade, count(*) AS n_schools,
         CAST(sum(a.pupils) AS BIGINT) AS pupils_from, CAST(sum(b.pupils) AS BIGINT) AS pupils_next
  FROM g a JOIN g b
    ON a.school_level = b.school_level AND a.uai = b.uai AND b.grade = a.next_grade
   AND CAST(substr(b.school_year, 1, 4) AS INTEGER) = CAST(substr(a.school_year, 1, 4) AS INTEGER) + 1
  WHERE a.pupils IS NOT NULL AND b.pupils IS NOT NULL
  GROUP BY ALL)
SELECT *, CAST(pupils_next AS DOUBLE) / nullif(pupils_from, 0) AS flow_ratio FROM t"""
