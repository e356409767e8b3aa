"""How evenly social background and classes are spread over schools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolake.plans.enrolment import ENROLMENT_CTES_SQL, enrolment_school_year
from ecolake.plans.index import INDEX_CTES_SQL, KEY, index_rows, school_year_index

# Differences too small to be more than rounding.
NOTHING = 1e-9


def social_gap_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Share of the social gap between academies, between their municipalities, and within these.

    The gap is the mean squared difference between a school's index and the
    mean of all, weighted by headcount.  Sums of weights, values and squares
    are added up level by level, so no group of schools is ever gathered.
    """
    towns = index_rows(spark, root).groupBy(*KEY).agg(F.min("commune_code").alias("commune_code"))
    schools = school_year_index(spark, root).where("headcount > 0").join(towns, [*KEY])
    # Counted from 100, the usual mean, which keeps the squares small.
    w, x = F.col("headcount").cast("double"), F.col("ips") - 100
    of = ["school_year", "school_level"]

    def summed(df: DataFrame, keys: list[str], part: str) -> DataFrame:
        """Add up a level; ``part`` is the square of each mean, times its weight."""
        sums = [F.sum(c).alias(c) for c in df.columns if c not in (*of, "academy", "commune_code")]
        return df.groupBy(*keys).agg(*sums).withColumn(part, F.col("s") * F.col("s") / F.col("w"))

    rows = schools.select(*of, "academy", "commune_code", F.lit(1).cast("long").alias("n_schools"), w.alias("w"), (w * x).alias("s"), (w * x * x).alias("squares"))
    towns = summed(rows, [*of, "academy", "commune_code"], "towns")
    every = summed(summed(towns, [*of, "academy"], "academies"), of, "all")

    def part(a: str, b: str) -> Column:
        gap = (F.col(a) - F.col(b)) / F.col("w")
        return F.when(gap < NOTHING, 0.0).otherwise(gap)

    return every.select(
        *of, "n_schools", part("squares", "all").alias("total_gap"), part("academies", "all").alias("between_academies"),
        part("towns", "academies").alias("between_communes"), part("squares", "towns").alias("within_communes"),
    )


def class_size_cap(spark: SparkSession, root: str) -> DataFrame:
    """The lowest class-size limit an academy could keep with the classes it has, and who gains or loses.

    Schools of an academy, year and level share their classes.  The search for
    the limit runs over the different pupil numbers of a group and how many
    schools have each, a list that does not grow with the number of schools.
    """
    group = ["academy", "school_year", "school_level"]
    rows = enrolment_school_year(spark, root).where("pupils > 0 and n_classes > 0").select(*KEY, "academy", "pupils", "n_classes")
    sizes = rows.groupBy(*group, "pupils").agg(F.count("*").alias("n"), F.sum("n_classes").alias("classes"))
    sizes = sizes.groupBy(*group).agg(F.collect_list(F.struct("pupils", "n")).alias("sizes"), F.sum("classes").alias("classes"), F.max("pupils").alias("most"))

    def needed(cap: Column) -> Column:
        return F.aggregate("sizes", F.lit(0).cast("long"), lambda total, s: total + s["n"] * F.ceil(s["pupils"] / cap))

    def halved(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2)
        fits = needed(middle) <= F.col("classes")
        return F.struct(F.when(fits, span["low"]).otherwise(F.least(middle + 1, span["high"])).alias("low"), F.when(fits, middle).otherwise(span["high"]).alias("high"))

    start = F.struct(F.lit(1).cast("long").alias("low"), F.col("most").alias("high"))
    # As many steps as the largest number has binary digits.
    steps = F.sequence(F.lit(0), F.length(F.bin("most")))
    caps = sizes.select(*group, F.aggregate(steps, start, halved, lambda span: span["high"]).alias("size_cap"))
    need = F.ceil(F.col("pupils") / F.col("size_cap"))
    index = school_year_index(spark, root).select(*KEY, "ips")
    found = rows.join(caps, group).join(index, [*KEY], "left")
    return found.select(*KEY, "academy", "ips", "pupils", "n_classes", "size_cap", need.alias("classes_needed"), (need - F.col("n_classes")).alias("change"))


SOCIAL_GAP_BREAKDOWN_SQL = f"""WITH {INDEX_CTES_SQL},
t AS (SELECT school_level, uai, school_year, min(commune_code) AS commune FROM index_rows GROUP BY ALL),
r AS (SELECT s.*, t.commune FROM syi s JOIN t USING (school_level, uai, school_year) WHERE headcount > 0),
m AS (SELECT *, CAST(headcount AS DOUBLE) AS w,
        sum(ips * headcount) OVER g / sum(headcount) OVER g AS m_all,
        sum(ips * headcount) OVER a / sum(headcount) OVER a AS m_academy,
        sum(ips * headcount) OVER c / sum(headcount) OVER c AS m_commune
      FROM r WINDOW g AS (PARTITION BY school_year, school_level), a AS (PARTITION BY school_year, school_level, academy),
        c AS (PARTITION BY school_year, school_level, academy, commune))
SELECT school_year, school_level, count(*) AS n_schools, sum(w * (ips - m_all) ** 2) / sum(w) AS total_gap,
       sum(w * (m_academy - m_all) ** 2) / sum(w) AS between_academies, sum(w * (m_commune - m_academy) ** 2) / sum(w) AS between_communes,
       sum(w * (ips - m_commune) ** 2) / sum(w) AS within_communes
FROM m GROUP BY ALL"""

CLASS_SIZE_CAP_SQL = f"""WITH {INDEX_CTES_SQL}, {ENROLMENT_CTES_SQL},
r AS (SELECT * FROM esy WHERE pupils > 0 AND n_classes > 0),
g AS (SELECT academy, school_year, school_level, max(pupils) AS most, sum(n_classes) AS classes FROM r GROUP BY ALL),
c AS (SELECT * EXCLUDE (most), unnest(range(1, most + 1)) AS size_cap FROM g),
f AS (SELECT academy, school_year, school_level, size_cap FROM c JOIN r USING (academy, school_year, school_level)
      GROUP BY ALL HAVING sum((pupils + size_cap - 1) // size_cap) <= max(classes)),
b AS (SELECT academy, school_year, school_level, min(size_cap) AS size_cap FROM f GROUP BY ALL)
SELECT school_level, uai, school_year, r.academy, s.ips, r.pupils, r.n_classes, size_cap, (r.pupils + size_cap - 1) // size_cap AS classes_needed,
       (r.pupils + size_cap - 1) // size_cap - r.n_classes AS change
FROM r JOIN b USING (academy, school_year, school_level) LEFT JOIN syi s USING (school_level, uai, school_year)"""
