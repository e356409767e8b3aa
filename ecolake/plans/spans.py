"""Distinct schools over any span of school years, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolake.operators.conform import union_by_name
from ecolake.settings import job_folder
from ecolake.sources import landed
from ecolake.sources.tables import replace_groups, table_scan

# 2^16 counters: a standard error of 0.3%, in 64 KB at most for each summary.
SKETCH_BITS = 16


def store_summaries(rows: DataFrame, path: str) -> None:
    """Store one mergeable summary of the schools of each academy and school year in ``rows``.

    Years that ``rows`` does not hold keep the summaries they have.
    """
    summaries = rows.groupBy("academy", "school_year").agg(F.hll_sketch_agg("uai", SKETCH_BITS).alias("schools"))
    replace_groups(summaries, path, "school_year", tasks=8)


def schools_by_span(summaries: DataFrame) -> DataFrame:
    """About how many different schools each academy had in every span of years it was seen in.

    One row per academy and pair of years; a school of several years counts once.
    """
    # One value per school year.
    years = sorted(r[0] for r in summaries.select("school_year").distinct().collect())
    spans = F.array(*[F.struct(F.lit(a).alias("from_year"), F.lit(b).alias("to_year")) for i, a in enumerate(years) for b in years[i:]])
    holds = lambda span: (span["from_year"] <= F.col("school_year")) & (span["to_year"] >= F.col("school_year"))
    if not years:
        spans = F.array().cast("array<struct<from_year: string, to_year: string>>")
    rows = summaries.select("academy", "schools", F.explode(F.filter(spans, holds)).alias("span"))
    merged = rows.groupBy("academy", "span").agg(F.hll_union_agg("schools").alias("schools"))
    return merged.select("academy", "span.from_year", "span.to_year", F.hll_sketch_estimate("schools").cast("double").alias("approx_schools"))


def distinct_schools_by_span(spark: SparkSession, root: str) -> DataFrame:
    """About how many different schools each academy had over any span of school years."""
    path = f"{job_folder(spark, 'distinct_schools_by_span', root)}/schools_by_year"
    rows = union_by_name(*[landed.load(spark, root, landed.ENROLMENT_TABLE[level]).select("academy", "school_year", "uai") for level in landed.LEVELS])
    store_summaries(rows, path)
    return schools_by_span(table_scan(spark, path))


# The exact number that the estimate should come within 2% of.
EXACT_SCHOOLS_BY_SPAN_SQL = """
WITH r AS (SELECT academy, school_year, uai FROM effectifs_ecole UNION SELECT academy, school_year, uai FROM effectifs_college),
y AS (SELECT DISTINCT school_year FROM r)
SELECT r.academy, a.school_year AS from_year, b.school_year AS to_year, count(DISTINCT r.uai) AS n_schools
FROM r JOIN y a ON a.school_year <= r.school_year JOIN y b ON b.school_year >= r.school_year GROUP BY ALL"""
