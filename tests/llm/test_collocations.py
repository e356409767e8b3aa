from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ecolake.llm import collocations


def brute_force(rows: list[tuple], max_words: int, least: int, most: int) -> list[tuple]:
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 50 * own[p[i : i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, l, r = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Éa", "é", "X", "x", "$", "w1"]
    rows = [(None, "en"), ("", None), (" \t. ,", "en"), ("w1 w2 " * 9000, "en"), ("a b.c d", None), ("one", "xx")]
    for _ in range(400):
        text = "".join(rng.choice(words[: rng.choice([8, 66])]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]) for _ in range(rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "en", "fr", None])))
    return rows


@pytest.mark.parametrize(("ranked", "max_words", "most"), [(1 << 18, 3, 2000), (40, 3, 25), (1 << 18, 4, 50)])
def test_phrases_equal_brute_force(spark, monkeypatch, ranked, max_words, most):
    monkeypatch.setattr(collocations, "RANKED", ranked)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, word string, n int").repartition(5)
    got = collocations.collocations(docs, max_words, 10, most).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, max_words, 10, most)


def test_tiles_count_pairs(monkeypatch):
    monkeypatch.setattr(collocations, "DENSE", 500)
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.zipf(1.3, 20_000), 5000) - 1 for _ in range(2))
    a, b, n = collocations.tile_counts(left << 32 | right)
    assert Counter(zip(left.tolist(), right.tolist())) == dict(zip(zip(a.tolist(), b.tolist()), n.tolist()))


def test_no_rows_and_no_candidates(spark):
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert collocations.collocations(docs).count() == collocations.collocations(docs.limit(0)).count() == 0
