"""The clean and published stages on a hand-sized set of schools.

The rows are made up for the test: rows 1-2 of the primary index each match
two enrolment rows (no year in the key), row 3 is a homonym with no match,
row 4 matches once, row 5 has no index, row 6 matches null to null and is
then dropped.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ecolake.plans import schools
from ecolake.sources.landed import INDEX_SCHEMA

IPS_ECOLE = [
    ("2021-2022", "LYON", "01", "AIN", "0010001A", "ECOLE A", "01001", "ALPHA", "public", 100, "79.9"),
    ("2022-2023", "LYON", "01", "AIN", "0010001A", "ECOLE A", "01001", "ALPHA", "public", 110, "80.0"),
    ("2022-2023", "LYON", "01", "AIN", "0010002B", "ECOLE A", "01002", "BETA", "privé sous contrat", 50, "119.9"),
    ("2022-2023", "CORSE", "2A", "CORSE-DU-SUD", "6200003C", "ECOLE B", "2A001", "GAMMA", "public", 70, "120.0"),
    ("2022-2023", "CORSE", "2A", "CORSE-DU-SUD", "6200004D", "ECOLE C", "2A001", "GAMMA", "public", 40, None),
    ("2022-2023", "LYON", "01", "AIN", "0010005E", "ECOLE D", "01003", None, "public", 30, "95.0"),
]
EFFECTIFS_ECOLE = [
    ("ECOLE A", "AIN", "ALPHA"),
    ("ECOLE A", "AIN", "ALPHA"),
    ("ECOLE B", "CORSE-DU-SUD", "GAMMA"),
    ("ECOLE D", "AIN", None),
    ("ECOLE Z", "AIN", "OMEGA"),
]
IPS_COLLEGE = [
    ("2022-2023", "LYON", "01", "AIN", "0010010K", "COLLEGE E", "01001", "ALPHA", "public", 400, "100.0"),
    ("2022-2023", "CORSE", "2A", "CORSE-DU-SUD", "6200011L", "COLLEGE F", "2A001", "GAMMA", "public", 300, "130.0"),
]
EFFECTIFS_COLLEGE = [("AIN", "ALPHA"), ("AIN", "ALPHA"), ("AIN", "ALPHA"), ("AIN", "OMEGA")]


@pytest.fixture(scope="module")
def sources(spark):
    return {
        "ips_ecole": spark.createDataFrame(IPS_ECOLE, INDEX_SCHEMA),
        "effectifs_ecole": spark.createDataFrame(
            EFFECTIFS_ECOLE, "denomination string, department string, patronym string"
        ),
        "ips_college": spark.createDataFrame(IPS_COLLEGE, INDEX_SCHEMA),
        "effectifs_college": spark.createDataFrame(EFFECTIFS_COLLEGE, "department string, patronym string"),
    }


@pytest.fixture(scope="module")
def silver(sources):
    return schools.silver_rows(sources).cache()


def _complete(df):
    return df.dropna(subset=list(schools.SILVER_COLUMNS))


def test_primary_join_rows(sources):
    joined = schools.level_join(sources["ips_ecole"], sources["effectifs_ecole"], "ecole")
    assert joined.count() == 9
    conformed = joined.withColumn("ips", F.col("ips").cast("double"))
    assert _complete(conformed).count() == 6


def test_middle_join_rows(spark, sources):
    enrol = sources["effectifs_college"]
    joined = schools.level_join(sources["ips_college"], enrol, "college")
    assert joined.count() == 5
    assert _complete(joined.withColumn("ips", F.col("ips").cast("double"))).count() == 4


def test_silver_rows_and_no_nulls(silver):
    assert silver.count() == 10
    assert silver.columns == list(schools.SILVER_COLUMNS)
    assert silver.dropna().count() == 10


def test_index_rows_repeat_max_one_m(silver):
    counts = {r["uai"] + r["school_year"]: r["count"] for r in silver.groupBy("uai", "school_year").count().collect()}
    assert counts["0010001A2021-2022"] == 2
    assert counts["0010001A2022-2023"] == 2
    assert counts["0010002B2022-2023"] == 1
    assert counts["0010010K2022-2023"] == 3
    assert "6200004D2022-2023" not in counts


def test_academy_index_stats(silver):
    rows = {r["academy"]: r for r in schools.index_stats_by_group(silver).collect()}
    assert rows["LYON"]["ips_avg"] == pytest.approx(92.4625)
    assert (rows["LYON"]["ips_min"], rows["LYON"]["ips_max"], rows["LYON"]["n_rows"]) == (79.9, 119.9, 8)
    assert rows["CORSE"]["ips_avg"] == pytest.approx(125.0)
    assert (rows["CORSE"]["ips_min"], rows["CORSE"]["ips_max"], rows["CORSE"]["n_rows"]) == (120.0, 130.0, 2)


def test_academy_headcount(silver):
    rows = {r["academy"]: (r["total_pupils"], r["n_school_names"]) for r in schools.headcount_by_group(silver).collect()}
    assert rows == {"LYON": (1670, 2), "CORSE": (370, 2)}


def test_bands_and_dimensions(silver):
    banded = schools.banded_rows(silver)
    bands = {r["ips_band"]: r["count"] for r in banded.groupBy("ips_band").count().collect()}
    assert bands == {"Faible": 2, "Moyen": 6, "Élevé": 2}
    sizes = [schools.dimension(banded, w).count() for w in ("school", "index", "geo", "date")]
    assert sizes == [5, 6, 3, 2]


def test_fact_and_star_join_keep_rows(silver):
    banded = schools.banded_rows(silver)
    assert schools.fact_rows(banded).count() == 10
    star = schools.star_rows(banded)
    assert star.columns == list(schools.STAR_COLUMNS)
    assert sorted(star.collect()) == sorted(banded.select(*schools.STAR_COLUMNS).collect())


def test_fact_summed_keeps_total_and_joins_one_to_one(silver):
    banded = schools.banded_rows(silver)
    fact = schools.fact_summed(banded)
    assert fact.agg(F.sum("total_headcount")).first()[0] == banded.agg(F.sum("headcount")).first()[0]
    for which, keys in schools.DIMENSION_KEYS.items():
        dim = schools.dimension(banded, which)
        assert fact.join(dim, list(keys)).count() == fact.count()


def test_deduplicated_silver(silver):
    from ecolake.operators.conform import deduplicate

    distinct = deduplicate(silver)
    assert distinct.count() == 6
    lyon = distinct.where("academy = 'LYON'").agg(F.sum("headcount")).first()[0]
    assert lyon == 660


def test_headcount_by_level(spark, sources):
    tagged = schools.silver_rows(sources, with_level=True)
    levels = {r["school_level"]: r["count"] for r in tagged.groupBy("school_level").count().collect()}
    assert levels == {"ecole": 6, "college": 4}
