"""Single operators on small rows built here, including odd values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ecolake.functions import index_band, parse_index
from ecolake.operators.conform import drop_incomplete, filter_areas, prefix_columns, union_by_name
from ecolake.operators.joins import expand_rows, outer_join, replicate_by_matches, unmatched_rows
from ecolake.operators.profile import column_profile, repeated_keys, repeated_rows
from ecolake.operators.ranking import ntile_position, percent_rank_by_value
from ecolake.operators.regression import ols_fit


def test_parse_index_rules(spark):
    rows = [("103.4",), ("98,5",), (" 106.1",), ("106.1\t",), ("NS",), ("",), (None,), ("1e2",), ("98.5d",), ("1.2.3",)]
    out = [r[0] for r in spark.createDataFrame(rows, "ips string").select(parse_index("ips")).collect()]
    assert out == [103.4, 98.5, 106.1, 106.1, None, None, None, 100.0, None, None]


def test_band_bounds_and_missing(spark):
    df = spark.createDataFrame([(79.9,), (80.0,), (119.9,), (120.0,), (None,), (float("nan"),)], "ips double")
    assert [r[0] for r in df.select(index_band("ips")).collect()] == [
        "Faible", "Moyen", "Moyen", "Élevé", "Élevé", "Élevé"
    ]


def test_drop_incomplete_drops_null_and_nan_keeps_empty(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 1.0), ("b", float("nan")), ("", 2.0)], "s string, x double")
    assert sorted(r["s"] for r in drop_incomplete(df).collect()) == ["", "a"]


def test_prefix_columns_with_dot(spark):
    df = spark.createDataFrame([(1,)], "`a.b` int")
    assert prefix_columns(df, "p_").columns == ["p_a.b"]


def test_union_by_name_aligns_and_rejects_missing(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    assert sorted(union_by_name(a, b).collect()) == sorted([(1, "x"), (2, "y")])
    with pytest.raises(Exception):
        union_by_name(a, spark.createDataFrame([(3,)], "n int")).collect()


def test_outer_join_null_rules(spark):
    # Key 'k' compares plainly, 'c' through coalesce(c, '').
    left = spark.createDataFrame([("a", None, 1), (None, "x", 2), ("b", "", 3)], "k string, c string, l int")
    right = spark.createDataFrame([("a", "", 10), (None, "x", 20), ("b", None, 30), ("z", "", 40)], "rk string, rc string, r int")
    keys = [("k", "rk", False), ("c", "rc", True)]
    got = sorted(((r["l"], r["r"]) for r in outer_join(left, right, keys).collect()), key=str)
    # a/null matches a/''; null plain keys never match; b/'' matches b/null.
    assert got == sorted([(1, 10), (2, None), (None, 20), (3, 30), (None, 40)], key=str)


def test_outer_join_keeps_repeated_rows(spark):
    left = spark.createDataFrame(
        [(i, "h" if i < 6 else ("c" if i < 8 else "x"), "" if i % 2 else None) for i in range(10)],
        "l int, k string, c string",
    )
    right = spark.createDataFrame(
        [(j % 7, "h", None) for j in range(40)] + [(100, "c", ""), (101, "z", "")], "r int, rk string, rc string"
    )
    keys = [("k", "rk", False), ("c", "rc", True)]
    joined = outer_join(left, right, keys).collect()
    plain = left.join(right, (left.k == right.rk) & (F.coalesce(left.c, F.lit("")) == F.coalesce(right.rc, F.lit(""))), "full")
    key = lambda r: str((r["l"], r["r"]))
    assert sorted(joined, key=key) == sorted(plain.select("l", "k", "c", "r", "rk", "rc").collect(), key=key)
    assert len(joined) == 6 * 40 + 2 * 1 + 2 + 1


def test_replicate_by_matches_equals_left_join_bag(spark):
    left = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, k string")
    right = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,)], "k2 string")
    keys = [("k", "k2", False)]
    got = sorted(r["id"] for r in replicate_by_matches(left, right, keys).collect())
    brute = sorted(r["id"] for r in left.join(right, left.k == right.k2, "left").collect())
    assert got == brute == [1, 1, 1, 2, 2, 2, 3, 4]


def test_replicate_in_chunks_keeps_the_bag(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, k string")
    right = spark.createDataFrame([("a",)] * 7 + [("b",)] * 3, "k2 string")
    got = sorted(r["id"] for r in replicate_by_matches(left, right, [("k", "k2", False)], chunk=3).collect())
    assert got == [1] * 7 + [2] * 3 + [3]


def test_copies_of_one_row_are_made_by_several_tasks(spark):
    df = spark.createDataFrame([(1, 1_000_000)], "id int, n long")
    per_task = expand_rows(df, "n").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 1_000_000
    assert len(per_task) > 3


def test_hot_join_key_without_other_columns_is_spread(spark):
    left = spark.range(2000).select(F.col("id").alias("l"), F.lit("h").alias("k"))
    right = spark.range(2000).select(F.lit("h").alias("rk"))
    per_task = outer_join(left, right, [("k", "rk", False)]).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 4_000_000
    assert max(r["count"] for r in per_task) < 1_000_000


def test_unmatched_rows(spark):
    probe = spark.createDataFrame([("a", None), ("b", "x"), ("c", None)], "k string, c string")
    other = spark.createDataFrame([("a", ""), ("b", "y")], "k string, c string")
    got = sorted(r["k"] for r in unmatched_rows(probe, other, [("k", "k", False), ("c", "c", True)]).collect())
    assert got == ["b", "c"]


def test_filter_areas_exact(spark):
    df = spark.createDataFrame(
        [("59", "public"), ("2a", "public"), ("59 ", "public"), ("2A", "privé sous contrat"), ("974", "public")],
        "dept_code string, sector string",
    )
    out = filter_areas(df, "dept_code", ["59", "2A", "974"], "sector", ["privé sous contrat"])
    assert sorted(r["dept_code"] for r in out.collect()) == ["59", "974"]


def test_percent_rank_matches_window(spark):
    rows = [(g, float(v)) for g in ("a", "b") for v in (5, 1, 3, 3, 9, 1)] + [("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double").withColumn("id", F.monotonically_increasing_id())
    ours = {r["id"]: r["pct_rank"] for r in percent_rank_by_value(df, ["g"], "v").collect()}
    w = Window.partitionBy("g").orderBy("v")
    brute = {r["id"]: r["p"] for r in df.withColumn("p", F.percent_rank().over(w)).collect()}
    assert ours == brute


@pytest.mark.parametrize("n", [1, 7, 10, 23, 100])
def test_ntile_position_matches_window(spark, n):
    rows = [("L", float(i % 5), f"U{(i * 7919) % 97:03d}X", f"{2016 + i % 3}") for i in range(n)]
    df = spark.createDataFrame(rows, "lvl string, ips double, uai string, y string")
    bucket = F.struct(F.col("ips"), F.substring("uai", 1, 3))
    ours = ntile_position(df, ["lvl"], ["ips", "uai", "y"], bucket, 10, "t")
    w = Window.partitionBy("lvl").orderBy("ips", "uai", "y")
    brute = df.withColumn("t", F.ntile(10).over(w))
    assert sorted(ours.collect()) == sorted(brute.collect())


def test_column_profile_and_repeats(spark):
    df = spark.createDataFrame(
        [("u1", "2020", 1), ("u1", "2020", 1), ("u2", "2020", None), ("u2", "2021", 3)],
        "uai string, school_year string, n long",
    )
    prof = {r["column_name"]: (r["n_rows"], r["n_nulls"], r["n_distinct"]) for r in column_profile(df).collect()}
    assert prof == {"uai": (4, 0, 2), "school_year": (4, 0, 2), "n": (4, 1, 2)}
    assert repeated_keys(df, ["uai", "school_year"]).first()[0] == 1
    rep = repeated_rows(df).first().asDict()
    assert rep == {"n_rows": 4, "n_distinct": 3, "n_repeats": 1, "n_repeated_groups": 1}


def test_ols_fit_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    x1 = rng.normal(100, 10, 200)
    x2 = (rng.random(200) > 0.7).astype(float)
    y = 3.0 - 0.05 * x1 + 2.0 * x2 + rng.normal(0, 0.1, 200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)], "y double, x1 double, x2 double")
    coef, n = ols_fit(df, "y", [("x1", F.col("x1")), ("x2", F.col("x2"))])
    design = np.column_stack([np.ones(200), x1, x2])
    expected = np.linalg.lstsq(design, y, rcond=None)[0]
    assert n == 200
    assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) for a, b in zip(coef, expected))


def test_shuffle_partitions_sizing():
    from ecolake.settings import shuffle_partitions

    assert shuffle_partitions(8, 10**6) == 16
    assert shuffle_partitions(100, 500 * 1024**3) == 500
    assert shuffle_partitions(4000, 100 * 1024**4) == 102_400


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path


class _Session:
    def __init__(self, master):
        self.conf, self.sparkContext = _Conf(), _Context(master)


def test_work_root_needs_a_shared_folder_on_a_cluster():
    from ecolake.settings import work_root

    local = _Session("local[4]")
    assert work_root(local).startswith("file:/")
    with pytest.raises(RuntimeError):
        work_root(_Session("yarn"))
