"""Class sizes by grade, and against schools of nearly the same social index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecolake.functions import index_band, ratio
from ecolake.plans.enrolment import ENROLMENT_CTES_SQL, enrolment_values
from ecolake.plans.index import INDEX_CTES_SQL, KEY, parsed_index_rows, raw_index_rows, syi
from ecolake.sources import landed


def class_size_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Pupils per class of each grade, by school year, level and index band.

    A class of several grades counts in full for each of them.  Schools
    without an index that year are in a null band.
    """
    labels = F.array_sort(F.transform("grades", lambda g: F.lower(g)))
    rows = landed.load(spark, root, "classes_par_niveau").withColumn("grades", labels).distinct()
    rows = rows.where("n_classes is not null and pupils is not null").withColumnRenamed("level", "school_level")
    rows = rows.join(syi(spark, root).select(*KEY, "ips"), list(KEY), "left")
    grades = F.array_distinct(F.array_compact("grades"))
    rows = rows.select(
        *KEY,
        F.when(F.col("ips").isNotNull(), index_band("ips")).alias("ips_band"),
        "n_classes",
        F.when(F.size(grades) > 1, F.col("n_classes")).otherwise(0).alias("mixed"),
        "pupils",
        F.explode(grades).alias("grade"),
    )
    keys = ["school_year", "school_level", "grade", "ips_band"]
    # First per school, so that schools are counted without a distinct aggregate.
    schools = rows.groupBy(*keys, "uai").agg(*[F.sum(c).alias(c) for c in ("n_classes", "mixed", "pupils")])
    out = schools.groupBy(*keys).agg(
        F.count("uai").alias("n_schools"),
        F.sum("n_classes").alias("classes"),
        F.sum("mixed").alias("mixed_classes"),
        F.sum("pupils").alias("pupils"),
    )
    return out.withColumn("pupils_per_class", ratio("pupils", "classes"))


# Peers differ by at most this much in the index.
PEER_RANGE = 1
# The published decimals are compared as whole numbers of millionths.
TICKS = 1_000_000


def class_size_vs_peers(spark: SparkSession, root: str) -> DataFrame:
    """Each school's class size against schools within one index point.

    Peers are of the same level and school year, the school itself included.
    Class sizes are first added up per index value, and the window runs over
    those few sums, so no school meets its peers one by one.
    """
    index = parsed_index_rows(raw_index_rows(spark, root)).groupBy(*KEY).agg(F.min("ips").alias("ips"))
    enrolled = enrolment_values(spark, root).where("pupils is not null and n_classes > 0")
    rows = enrolled.join(index, list(KEY)).select(
        *KEY, "ips", (F.col("pupils") / F.col("n_classes")).alias("class_size"), F.rint(F.col("ips") * TICKS).alias("tick")
    )
    group = ["school_level", "school_year"]
    values = rows.groupBy(*group, "tick").agg(F.count("*").alias("n"), F.sum("class_size").alias("total"))
    near = Window.partitionBy(*group).orderBy("tick").rangeBetween(-PEER_RANGE * TICKS, PEER_RANGE * TICKS)
    peers = values.select(*group, "tick", F.sum("n").over(near).alias("n_peers"), F.sum("total").over(near).alias("total"))
    joined = rows.join(peers, [*group, "tick"]).withColumn("peer_class_size", F.col("total") / F.col("n_peers"))
    return joined.select(*KEY, "ips", "class_size", "n_peers", "peer_class_size", ratio("class_size", "peer_class_size").alias("ratio"))


# --------------------------------------------------------------------------
# SQL stating each result (DuckDB dialect), used by the tests
# --------------------------------------------------------------------------

CLASS_SIZE_BY_GRADE_SQL = f"""WITH {INDEX_CTES_SQL},
r AS (
  SELECT DISTINCT school_year, uai, level, list_sort(list_transform(grades, lambda g: lower(g))) AS grades,
         n_classes, pupils
  FROM classes_par_niveau),
b AS (
  SELECT r.*, list_distinct(r.grades) AS gs,
         CASE WHEN s.ips IS NULL THEN NULL WHEN s.ips < 80 THEN 'Faible' WHEN s.ips < 120 THEN 'Moyen'
              ELSE 'Élevé' END AS ips_band
  FROM r LEFT JOIN syi s ON s.school_level = r.level AND s.uai = r.uai AND s.school_year = r.school_year
  WHERE r.n_classes IS NOT NULL AND r.pupils IS NOT NULL),
g AS (SELECT *, unnest(gs) AS grade FROM b)
SELECT school_year, level AS school_level, grade, ips_band, count(DISTINCT uai) AS n_schools,
       CAST(sum(n_classes) AS BIGINT) AS classes,
       CAST(coalesce(sum(n_classes) FILTER (WHERE len(gs) > 1), 0) AS BIGINT) AS mixed_classes,
       CAST(sum(pupils) AS BIGINT) AS pupils,
       CAST(sum(pupils) AS DOUBLE) / nullif(sum(n_classes), 0) AS pupils_per_class
FROM g GROUP BY ALL"""

CLASS_SIZE_VS_PEERS_SQL = f"""WITH {INDEX_CTES_SQL}, {ENROLMENT_CTES_SQL},
i AS (SELECT school_level, uai, school_year, min(ips) AS ips FROM index_rows GROUP BY ALL),
e AS (
  SELECT i.*, CAST(pupils AS DOUBLE) / n_classes AS class_size, CAST(ips AS DECIMAL(18, 6)) AS d
  FROM i JOIN esy USING (school_level, uai, school_year) WHERE pupils IS NOT NULL AND n_classes > 0),
n AS (
  SELECT e.school_level, e.uai, e.school_year, e.ips, e.class_size, count(*) AS n_peers,
         avg(p.class_size) AS peer_class_size
  FROM e JOIN e p ON p.school_level = e.school_level AND p.school_year = e.school_year AND abs(p.d - e.d) <= 1
  GROUP BY ALL)
SELECT *, class_size / nullif(peer_class_size, 0) AS ratio FROM n"""
