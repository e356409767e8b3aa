"""Raw, clean and published stages over a table store: reruns and restarts."""

from __future__ import annotations

from ecolake.plans import schools
from ecolake.sources import landed
from ecolake.sources.tables import TableStore
from ecolake.testing import bag_difference

ALL_TABLES = [*schools.RAW_TABLES.values(), schools.SILVER_TABLE, *schools.GOLD_TABLES]


def _snapshot(store):
    return {t: store.read(t).toPandas() for t in ALL_TABLES}


def test_refresh_twice_and_after_a_stop(spark, sf001, scratch):
    store = TableStore(spark, scratch, "iceberg")
    sources = landed.load_sources(spark, sf001)
    first = schools.refresh(store, sources).toPandas()
    tables = _snapshot(store)
    assert len(tables) == 13
    # A run stopped after the raw stage, then started again from the top.
    schools.land_raw(store, sources)
    again = schools.refresh(store, sources).toPandas()
    assert bag_difference(again, first) is None
    for name, before in tables.items():
        assert bag_difference(store.read(name).toPandas(), before) is None, name


def test_bronze_keeps_every_row_and_column(spark, sf001, scratch):
    store = TableStore(spark, scratch, "iceberg")
    report = {r["table_name"]: (r["n_rows"], r["n_columns"]) for r in schools.land_raw(store, landed.load_sources(spark, sf001)).collect()}
    for name in landed.SOURCE_TABLES:
        src = landed.load(spark, sf001, name)
        assert report[f"bronze_{name}"] == (src.count(), len(src.columns))
        assert bag_difference(store.read(f"bronze_{name}").toPandas(), src.toPandas()) is None


def test_named_run_resumes_in_the_same_folder(spark, sf001):
    import uuid

    from ecolake.settings import RUN_ID_SETTING, job_folder

    run = uuid.uuid4().hex
    spark.conf.set(RUN_ID_SETTING, run)
    try:
        first_folder = job_folder(spark, "full_refresh", sf001)
        first = schools.full_refresh(spark, sf001).toPandas()
        again = schools.full_refresh(spark, sf001).toPandas()
        assert job_folder(spark, "full_refresh", sf001) == first_folder
        assert bag_difference(again, first) is None
    finally:
        spark.conf.unset(RUN_ID_SETTING)
    assert job_folder(spark, "full_refresh", sf001) != job_folder(spark, "full_refresh", sf001)
