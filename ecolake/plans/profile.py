"""Index and enrolment side by side, from tables laid out to be joined again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolake.functions import index_band, ratio
from ecolake.plans.enrolment import ENROLMENT_CTES_SQL, enrolment_school_year
from ecolake.plans.index import INDEX_CTES_SQL, school_year_index
from ecolake.settings import job_folder
from ecolake.sources.tables import CatalogStore

KEY = ["school_level", "uai", "school_year"]


def profile_rows(index: DataFrame, enrolment: DataFrame) -> DataFrame:
    """One row per school-year in either table, with the figures of both."""
    both = index.alias("i").join(enrolment.alias("e"), KEY, "full_outer")
    either = [F.when(F.col("i.ips").isNotNull(), F.col(f"i.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in ("academy", "dept_code", "sector")]
    return both.select(
        *KEY, *either, "i.ips", F.when(F.col("i.ips").isNotNull(), index_band("i.ips")).alias("ips_band"), "i.headcount", "e.pupils", "e.n_classes",
        ratio("e.pupils", "e.n_classes").alias("pupils_per_class"),
    )


def school_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Index, band, pupils and classes of every school-year, stored as one wide table."""
    store = CatalogStore(spark, job_folder(spark, "school_year_profile", root), "school_years")
    # Buckets of equal keys and number: their joins need no shuffle.
    store.write_bucketed(school_year_index(spark, root), "index_by_school", KEY)
    store.write_bucketed(enrolment_school_year(spark, root), "enrolment_by_school", KEY)
    store.write(profile_rows(store.read("index_by_school"), store.read("enrolment_by_school")), "profile")
    return store.read("profile")


SCHOOL_YEAR_PROFILE_SQL = f"""WITH {INDEX_CTES_SQL}, {ENROLMENT_CTES_SQL}
SELECT school_level, uai, school_year, CASE WHEN s.ips IS NULL THEN e.academy ELSE s.academy END AS academy,
       CASE WHEN s.ips IS NULL THEN e.dept_code ELSE s.dept_code END AS dept_code, CASE WHEN s.ips IS NULL THEN e.sector ELSE s.sector END AS sector,
       s.ips, CASE WHEN s.ips < 80 THEN 'Faible' WHEN s.ips < 120 THEN 'Moyen' WHEN s.ips IS NOT NULL THEN 'Élevé' END AS ips_band,
       s.headcount, e.pupils, e.n_classes, CAST(e.pupils AS DOUBLE) / nullif(e.n_classes, 0) AS pupils_per_class
FROM syi s FULL JOIN esy e USING (school_level, uai, school_year)"""
