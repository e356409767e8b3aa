"""Readers and writers: delimited text, JSON payloads, listings, stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ecolake.sources import landed, tables
from ecolake.sources.delimited import csv_infer_scan, csv_scan, holds_line_breaks, write_delimited
from ecolake.sources.files import file_inventory
from ecolake.sources.json_feed import json_feed_scan, json_scan
from ecolake.sources.tables import TableStore, clustered_scan, clustered_write, file_ranges, interleaved_write, table_overwrite, table_preview, table_scan
from ecolake.testing import bag_difference


def test_delimited_round_trip_keeps_text(spark, scratch):
    # Made-up rows with a separator, a quote, a line break, leading spaces and a code with a zero.
    rows = [
        ("01", "A;B", 'say "hi"', 5, " 106.1"),
        ("2A", "line\nbreak", "", None, "NS"),
        ("02", None, "x", 7, "98,5"),
    ]
    df = spark.createDataFrame(rows, "code string, name string, note string, n long, ips string")
    path = write_delimited(df, f"{scratch}/text")
    assert holds_line_breaks(df) and not holds_line_breaks(df.where("code <> '2A'"))
    back = csv_scan(spark, path, df.schema, multiline=True)
    expected = df.withColumn("note", F.when(F.col("note") != "", F.col("note")))
    assert bag_difference(back.toPandas(), expected.toPandas()) is None


def test_inferred_types_lose_leading_zeros(spark, scratch):
    df = spark.createDataFrame([("01", "1.5"), ("02", "2.5")], "code string, x string")
    back = csv_infer_scan(spark, write_delimited(df, f"{scratch}/text"))
    assert dict(back.dtypes)["code"] == "int"
    assert sorted(r["code"] for r in back.collect()) == [1, 2]


def test_byte_order_mark_is_not_part_of_first_header(spark, scratch):
    import os

    folder = scratch.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/bom.csv", "wb") as fh:
        fh.write("﻿code;name\n01;A\n".encode("utf-8"))
    back = csv_infer_scan(spark, f"{scratch}/bom.csv")
    assert back.columns == ["code", "name"]


def test_large_file_is_read_by_several_tasks(spark, scratch):
    path = write_delimited(spark.range(200_000).coalesce(1), f"{scratch}/text")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        back = csv_scan(spark, path, spark.range(1).schema)
        assert back.rdd.getNumPartitions() > 2
        assert back.agg(F.count("id"), F.sum("id")).first() == (200_000, 199_999 * 100_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_json_payloads_and_quarantine(spark):
    # Made-up payloads: an integer and a quoted class count, unknown and
    # wrongly-cased fields, a truncated payload.
    rows = [
        (1, '{"uai":"A","classes":5,"pupils":{"cp":3},"extra":1}'),
        (2, '{"uai":"B","classes":"12","op":"upsert"}'),
        (3, '{"UAI":"C","classes":5.5}'),
        (4, '{"uai":"D","cla'),
    ]
    feed = spark.createDataFrame(rows, "msg_id long, payload string")
    good, bad = json_feed_scan(feed)
    got = {r["msg_id"]: (r["uai"], r["classes"], r["pupils"]) for r in good.collect()}
    assert got == {1: ("A", 5, {"cp": 3}), 2: ("B", 12, None), 3: (None, None, None)}
    assert [(r["msg_id"], r["raw_payload"]) for r in bad.collect()] == [(4, '{"uai":"D","cla')]


def test_json_scan_lines_and_array(spark, scratch):
    import os

    folder = scratch.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/lines.json", "w") as fh:
        fh.write('{"a": 1}\n{"a": 2}\n')
    with open(f"{folder}/array.json", "w") as fh:
        fh.write('[{"a": 3},\n {"a": 4}]')
    assert sorted(r.a for r in json_scan(spark, f"{scratch}/lines.json", "a long").collect()) == [1, 2]
    assert sorted(r.a for r in json_scan(spark, f"{scratch}/array.json", "a long", multiline=True).collect()) == [3, 4]


def test_file_inventory_reads_only_matching_files(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    df.coalesce(1).write.parquet(f"{scratch}/a/b")
    df.coalesce(1).write.json(f"{scratch}/c")
    inv = file_inventory(spark, scratch, "*.parquet").collect()
    assert len(inv) == 1 and inv[0]["file_name"].endswith(".parquet") and inv[0]["size_bytes"] > 0


def test_overwrite_replaces_rows_and_schema(spark, sf001, scratch):
    path = f"{scratch}/t"
    table_overwrite(landed.load(spark, sf001, "ips_college"), path)
    table_overwrite(spark.createDataFrame([("x",)], "other string"), path)
    assert table_scan(spark, path).columns == ["other"]
    table_overwrite(landed.load(spark, sf001, "ips_ecole"), path)
    back = table_scan(spark, path)
    assert back.schema == landed.INDEX_SCHEMA
    assert back.count() == landed.load(spark, sf001, "ips_ecole").count()


def test_clustered_write_partitions_and_sorts(spark, sf001, scratch):
    src = landed.load(spark, sf001, "ips_ecole")
    path = clustered_write(src, f"{scratch}/by_academy", ["academy"], ["uai", "school_year"])
    back = table_scan(spark, path)
    some = src.select("academy").first()[0]
    one = back.where(F.col("academy") == some)
    assert one.count() == src.where(F.col("academy") == some).count()
    assert "PartitionFilters: [isnotnull(academy" in one._jdf.queryExecution().executedPlan().toString()
    assert bag_difference(back.select(*src.columns).toPandas(), src.toPandas()) is None


def test_clustered_tables_keep_blank_and_numeric_folder_values(spark, scratch):
    rows = [("", 1), (None, 2), ("01", 3), ("1", 4), ("a/b=c", 5)] + [("hot", 6)] * 5000
    src = spark.createDataFrame(rows, "academy string, uai int").repartition(4)
    # As for large tables, whose partitions are not merged.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = clustered_write(src, f"{scratch}/by_academy", ["academy"], ["uai"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = clustered_scan(spark, path, src.schema, ["academy"])
    assert back.schema == src.schema and sorted(map(str, back.collect())) == sorted(map(str, src.collect()))
    for value, n in {"": 1, "01": 1, "hot": 5000}.items():
        assert clustered_scan(spark, path, src.schema, ["academy"], academy=value).count() == n
    # Copies of one key are written by several tasks.
    assert back.where("academy = 'hot'").select(F.input_file_name()).distinct().count() > 1


def test_interleaved_tables_skip_files_for_either_column(spark, scratch):
    # Two unrelated keys, one of them with nulls and a value in a third of all rows.
    n = F.xxhash64("id")
    town = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.format_string("t%03d", F.pmod(n, F.lit(400))))
    src = spark.range(40_000).select("id", town.alias("a.town"), F.pmod(F.xxhash64(n), F.lit(5000)).alias("school"))
    back = table_scan(spark, interleaved_write(src, f"{scratch}/interleaved", ["a.town", "school"], files=64))
    assert back.columns == src.columns and sorted(map(str, back.collect())) == sorted(map(str, src.collect()))
    files = file_ranges(back, ["a.town", "school"]).toPandas()
    assert len(files) > 40 and files["n_rows"].sum() == 40_000 and files["n_rows"].max() < 4_000
    # Of all single values, the mean share of files that a filter reads.
    for column in ("a.town", "school"):
        low, high = files[f"{column}_low"], files[f"{column}_high"]
        values = [r[0] for r in back.select(f"`{column}`").where(f"`{column}` is not null").distinct().collect()]
        read = [((low <= v) & (high >= v)).mean() for v in values]
        assert sum(read) / len(read) < 0.25


def test_interleaved_tables_may_be_empty(spark, scratch):
    src = spark.createDataFrame([], "a string, b int")
    assert table_scan(spark, interleaved_write(src, f"{scratch}/empty", ["a", "b"], files=4)).count() == 0


def test_table_preview_is_a_total_order(spark, sf001):
    src = landed.load(spark, sf001, "ips_ecole")
    a = table_preview(src, 20, ["uai", "school_year"]).collect()
    b = table_preview(src.repartition(7), 20, ["uai", "school_year"]).collect()
    assert a == b and len(a) == 20


def test_table_store_names(spark, scratch):
    store = TableStore(spark, scratch, "iceberg")
    store.write(spark.createDataFrame([(1,)], "x int"), "t")
    assert store.location("t").endswith("/iceberg/t")
    assert store.read("t").count() == 1
    store.register_views(["t"])
    assert spark.sql("SELECT sum(x) FROM t").first()[0] == 1
    spark.catalog.dropTempView("t")


def test_inferred_types_report(spark, scratch):
    from ecolake.sources.delimited import inferred_types

    df = spark.createDataFrame([("01", "1.5"), ("02", "x")], "code string, v string")
    back = csv_infer_scan(spark, write_delimited(df, f"{scratch}/t"))
    rows = {r["column_name"]: (r["inferred_type"], r["n_rows"]) for r in inferred_types(back, "t").collect()}
    assert rows == {"code": ("int", 2), "v": ("string", 2)}


def test_payloads_are_judged_by_syntax_and_read_by_type(spark):
    # Made up: what producers could send.
    payloads = {
        '{"uai":"A","classes":"4","pupils":{"cp":"20","ce1":3}}': (4, {"cp": 20, "ce1": 3}),
        '{"uai":"A","classes":"-3","pupils":3}': (None, None),
        '{"uai":"A","classes":2.5}': (None, None),
        '{"uai":"A","classes":7} and more': "quarantined",
        '{"uai":"A"},{"uai":"B"}': "quarantined",
        "{'uai':'A'}": "quarantined",
        '[{"uai":"A"}]': "quarantined",
        '{"uai":"A"': "quarantined",
        "": "quarantined",
    }
    from ecolake.sources.json_feed import json_feed_scan

    feed = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_id long, payload string")
    rows, quarantine = json_feed_scan(feed)
    got = {r.msg_id: (r.classes, r.pupils) for r in rows.collect()} | {r.msg_id: "quarantined" for r in quarantine.collect()}
    assert got == dict(enumerate(payloads.values()))


def test_mean_index_does_not_depend_on_row_order(spark):
    from ecolake.plans.index import school_year_index_of

    values = [(f"S{i}", "ecole", "2020-2021", "A", "01", "public", 10, v) for i in range(300) for v in (80.1 + i / 7, 97.3, 101.7 - i / 3, 111.9)]
    rows = spark.createDataFrame(values, "uai string, school_level string, school_year string, academy string, dept_code string, sector string, headcount long, ips double")
    means = [{r.uai: r.ips for r in school_year_index_of(rows.repartition(n).orderBy(F.rand(n))).collect()} for n in (1, 3, 7)]
    assert means[0] == means[1] == means[2]


def test_unreadable_records_are_set_aside(spark, scratch):
    from ecolake.sources.delimited import csv_load

    # Made up: digits in groups, a field too few and too many, a quoted separator.
    lines = ["name;n;last", "a;1;x", "b;1 234;x", "c;5", "d;6;x;y", '"e;""f""";;', ";;", "a;1;x"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/text")
    schema = StructType([StructField("name", StringType()), StructField("n", LongType()), StructField("last", StringType())])
    rows, rejected = csv_load(spark, f"{scratch}/text", schema, f"{scratch}/rows", f"{scratch}/quarantine")
    assert rows.schema == schema
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([("a", 1, "x"), ("a", 1, "x"), ('e;"f"', None, None), (None, None, None)], key=str)
    assert sorted(r[0] for r in rejected.collect()) == ["b;1 234;x", "c;5", "d;6;x;y"]
    assert rows.select("n").where("n = 1").count() == 2


def test_fields_of_later_files_can_be_read(spark, scratch):
    from ecolake.sources.json_files import fields_of, land_json

    # Made-up objects; the second file has a field and a type that the first lacks.
    for name, line in {"a": '{"id": "x", "n_one": 1, "other": {"n_deep": 1}}', "b": '{"id": 7, "n_one": "2", "n_new": [0], "n_null": null}'}.items():
        spark.createDataFrame([(line,)], "value string").write.text(f"{scratch}/{name}")
        raw = land_json(spark, f"{scratch}/{name}", f"{scratch}/raw")
    got = fields_of(raw, "id", prefix="n_").select("id", "field", F.to_json("value"))
    assert sorted(map(tuple, got.collect())) == [("7", "new", "[0]"), ("7", "null", "null"), ("7", "one", '"2"'), ("x", "one", "1")]


def test_bucketed_tables_join_without_a_shuffle(spark, scratch):
    from ecolake.sources.tables import CatalogStore

    store = CatalogStore(spark, scratch, "buckets_test")
    for name in ("a", "b"):
        store.write_bucketed(spark.range(1000).selectExpr("id", "cast(id % 7 as string) AS k", f"id AS {name}"), name, ["id", "k"], 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = store.read("a").join(store.read("b"), ["id", "k"], "full_outer")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1000
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def rows_per_file(stored):
    return [r[1] for r in stored.groupBy(F.input_file_name()).agg(F.count("*")).collect()]


def test_clustered_write_gets_more_writers_with_more_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 1_000)
    rows = spark.range(20_000).select(F.lit("LYON").alias("academy"), F.col("id").cast("string").alias("uai"))
    sizes = rows_per_file(spark.read.parquet(tables.clustered_write(rows, f"{scratch}/by_academy", ["academy"], ["uai"])))
    assert sum(sizes) == 20_000 and max(sizes) < 3_000


def test_a_group_of_most_rows_is_spread_evenly(spark, scratch):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, "2023-2024").otherwise("2024-2025").alias("school_year"))
    tables.replace_groups(rows, f"{scratch}/by_year", "school_year", tasks=16)
    sizes = rows_per_file(spark.read.parquet(f"{scratch}/by_year"))
    assert sum(sizes) == 20_000 and max(sizes) < 3_000
