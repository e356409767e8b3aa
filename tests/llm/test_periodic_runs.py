from __future__ import annotations

import random

from ecolake.llm.periodic_runs import periodic_runs


def brute_force(words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "a " * 11, "a " * 12, "b\ta\n" * 7 + "b", "É é " * 9, "x " * 5000]
    for _ in range(250):
        words = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            at, q = rng.randint(0, len(words)), rng.randint(1, 15)
            words[at:at] = (words[at : at + q] or ["z"]) * rng.randint(2, 6)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    old, new = "a", "ab"
    while len(new) < 600:
        old, new = new, new + old
    return [*texts, " ".join(new)]


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id int, runs string")
    for least in (12, 7):
        got = {r.doc_id: r for r in periodic_runs(docs, least).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            words = (text or "").encode().split()
            if len(words) == 5000:
                expected = [(0, 5000, 1)]
            else:
                expected = brute_force(words, least)
            assert [tuple(r) for r in got[i].runs] == expected, text
            gone = {p for s, length, q in expected for p in range(s + q, s + length)}
            assert got[i].collapsed == b" ".join(w for p, w in enumerate(words) if p not in gone).decode()


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 20), (1, "a " * 20), (1, "a " * 20)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.collapsed, len(r.runs)) for r in periodic_runs(docs).collect()) == [("1", "a", 1), ("1", "a", 1), ("None", "a", 1)]
    assert periodic_runs(docs.limit(0)).count() == 0
