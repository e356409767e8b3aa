from __future__ import annotations

import random
import re

from ecolake.llm.near_duplicates import near_duplicate_groups


def brute_force(rows: list[tuple], k: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    group = {d: d for d in sets}

    def find(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def made_up_texts() -> list[tuple]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(60):
        base = rng.choices(words, k=rng.randint(1, 120))
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    odd = [None, "", " \n\t", "one", "ONE", "One two", "one\ttwo", "é É", "é é", "x " * 40_000, "x " * 50_000]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, i, "other") for i, t in rows], "text string, doc_id long, component_id string")
    for k in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, k).collect()}
        assert got == brute_force(rows, k)


def test_edits_that_only_resemble_their_original_join_it(spark):
    rng = random.Random(7)
    # Made-up texts: 0.82 similar to the original, 0.68 to each other.
    original = [f"w{i}" for i in range(204)]
    rows = [(500, " ".join(original))]
    for i in range(1000):
        edit = list(original)
        for place in range(rng.randrange(10, 40), 204, 50)[:4]:
            edit[place + rng.randrange(-5, 6)] = f"new{rng.random()}"
        rows.append((i + (i >= 500), " ".join(edit)))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 1001 and {r.component_id for r in got} == {0}


def test_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (None, 2, None, False)]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
