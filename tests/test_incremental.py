"""Academy aggregates kept up to date, against a full refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from ecolake.plans import incremental
from ecolake.plans.schools import weighted_headcount, weighted_index_stats, weighted_silver
from ecolake.sources import landed
from ecolake.sources.tables import table_scan
from ecolake.testing import bag_difference


def full(sources):
    rows = weighted_silver(sources)
    return weighted_index_stats(rows).join(weighted_headcount(rows), "academy").select(*incremental.AGGREGATE_COLUMNS)


def test_updates_equal_a_full_refresh(spark, sf001, scratch):
    first = landed.load_sources(spark, sf001)
    some, other = [r[0] for r in first["ips_ecole"].select("academy").distinct().orderBy("academy").limit(2).collect()]
    index = first["ips_ecole"]
    # One academy loses all its rows, another has some corrected and one repeated.
    changed = index.where(F.col("academy") != some).withColumn("ips", F.when((F.col("academy") == other) & (F.crc32(F.col("uai").cast("binary")) % 5 == 0), "77.7").otherwise(F.col("ips")))
    second = {**first, "ips_ecole": changed.union(changed.where(F.col("academy") == other).limit(1)), "ips_college": first["ips_college"].where(F.col("academy") != some)}
    for sources, academies in ((first, None), (second, {some, other}), (second, set()), (first, {some, other})):
        before = {r[0] for r in table_scan(spark, f"{scratch}/clean_rows").select(F.input_file_name()).distinct().collect()} if academies is not None else set()
        changes = incremental.apply_publication(spark, scratch, sources)
        assert academies is None or {r[0] for r in changes.select("academy").distinct().collect()} == academies
        assert bag_difference(incremental.academy_aggregates(spark, scratch).toPandas(), full(sources).toPandas()) is None
        if academies == set():
            assert before == {r[0] for r in table_scan(spark, f"{scratch}/clean_rows").select(F.input_file_name()).distinct().collect()}


def test_a_stopped_run_is_made_good(spark, sf001, scratch, monkeypatch):
    first = landed.load_sources(spark, sf001)
    second = {**first, "ips_college": first["ips_college"].where("headcount > 300")}
    incremental.apply_publication(spark, scratch, first)
    real = incremental.replace_groups

    def stop(df, path, key):
        if path.endswith(incremental.CLEAN):
            raise RuntimeError("stopped")
        real(df, path, key)

    monkeypatch.setattr(incremental, "replace_groups", stop)
    try:
        incremental.apply_publication(spark, scratch, second)
    except RuntimeError:
        monkeypatch.undo()
    incremental.apply_publication(spark, scratch, second)
    assert bag_difference(incremental.academy_aggregates(spark, scratch).toPandas(), full(second).toPandas()) is None


def test_index_rows_are_grouped_once_for_each_publication(spark, sf001, scratch, monkeypatch):
    sources, found = landed.load_sources(spark, sf001), []
    frame = type(sources["ips_ecole"])
    real = frame.groupBy

    def group(df, *columns):
        found.append(list(columns))
        return real(df, *columns)

    monkeypatch.setattr(frame, "groupBy", group)
    for times in (1, 2):
        incremental.apply_publication(spark, scratch, sources)
        assert found.count(incremental.ROW) == times
