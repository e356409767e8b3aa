"""The pipeline from small CSV files with the published headers."""

from __future__ import annotations

import os

from ecolake.plans import quality, schools
from ecolake.sources import landed
from ecolake.sources.published import read_published_sources
from ecolake.sources.tables import CatalogStore

INDEX = "Rentrée scolaire;Académie;Code du département;Département;UAI;{name};Code INSEE de la commune;Nom de la commune;Secteur;Effectifs;IPS"
ENROLMENT = "Rentrée scolaire;UAI;Académie;Département;Dénomination principale;Patronyme;pupils"

# Made-up rows: codes with a zero or a letter, an unusable index, a decimal comma.
FILES = {
    "ips_ecole": [
        INDEX.format(name="Nom de l'établissement"),
        "2022-2023;LYON;01;AIN;0010001A;ECOLE DU LAC;01001;LE LAC;public;100;98,5",
        "2022-2023;CORSE;2A;CORSE-DU-SUD;02A0001B;ECOLE DU PORT;2A004;AJACCIO;public;80;NS",
    ],
    "ips_college": [
        INDEX.format(name="Nom de l'établissment"),
        "2022-2023;CORSE;2A;CORSE-DU-SUD;02A0002C;COLLEGE DU PORT;2A004;AJACCIO;public;300;120",
    ],
    "effectifs_ecole": [
        ENROLMENT,
        "2022-2023;0010001A;LYON;AIN;ECOLE DU LAC;LE LAC;100",
        "2023-2024;0010001A;LYON;AIN;ECOLE DU LAC;LE LAC;104",
    ],
    "effectifs_college": [ENROLMENT, "2022-2023;02A0002C;CORSE;CORSE-DU-SUD;COLLEGE;;300"],
}


def test_published_files_fill_thirteen_named_tables(spark, scratch):
    folder = scratch.replace("file:", "")
    os.makedirs(folder)
    for name, lines in FILES.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    store = CatalogStore(spark, f"{scratch}/tables", "schools_from_files")
    for _ in range(2):
        schools.refresh(store, read_published_sources(spark, {name: f"{scratch}/{name}.csv" for name in FILES}))
        assert spark.sql("SHOW TABLES IN schools_from_files").count() == 13
        rows = spark.table("schools_from_files.gold_enriched_schools").collect()
        found = sorted((r["dept_code"], r["commune_code"], r["school_name"], r["headcount"], r["ips"], r["ips_band"]) for r in rows)
        lake = ("01", "01001", "ECOLE DU LAC", 100, 98.5, "Moyen")
        assert found == [lake, lake, ("2A", "2A004", "COLLEGE DU PORT", 300, 120.0, "Élevé")]
    assert dict(spark.table("schools_from_files.bronze_ips_ecole").dtypes)["Code du département"] == "string"


def test_empty_tables_are_profiled(spark, scratch):
    for name in landed.SOURCE_TABLES:
        spark.createDataFrame([], landed.SCHEMAS[name]).write.parquet(landed.landed_path(scratch, name))
    rows = quality.validate_tables(spark, scratch).collect()
    assert len(rows) == sum(len(landed.SCHEMAS[name]) for name in landed.SOURCE_TABLES)
    assert {tuple(r)[2:] for r in rows} == {(0, 0, 0, 0)}
    assert {tuple(r)[1:] for r in quality.join_fanout_report(spark, scratch).collect()} == {(0, 0, 0, 0, 0)}
