from __future__ import annotations

import hashlib
from collections import defaultdict

from ecolake.llm import exact_duplicates


def test_groups_equal_brute_force(spark):
    texts = [None, "", "a", "A", "a ", "é", "é", "long " * 50_000, "long " * 50_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(100 + i, "copied" if i % 3 == 0 else f"t{i % 500}", "y") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(7)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, _ in rows:
        r, group = by_id[doc_id], groups[text or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), doc_id == max(group))
        assert bytes(r.digest) == hashlib.sha256((text or "").encode()).digest()
    kept = exact_duplicates.without_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_rare_groups_do_not_depend_on_the_summary(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "FREQUENT", 1)
    docs = spark.createDataFrame([(i, "hot" if i % 2 else f"t{i % 10}") for i in range(200)], "doc_id long, text string")
    got = exact_duplicates.exact_duplicates(docs).where("kept").collect()
    assert sorted((r.doc_id, r.group_size) for r in got) == [(190, 20), (192, 20), (194, 20), (196, 20), (198, 20), (199, 100)]


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert sorted((str(r.keep_id), r.group_size) for r in got if r.kept) == [("1", 3), ("None", 2)]
    assert sorted(map(str, exact_duplicates.without_copies(docs).collect())) == ["Row(doc_id=1, text='a')", "Row(doc_id=None, text='b')"]
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == exact_duplicates.without_copies(docs.limit(0)).count() == 0
