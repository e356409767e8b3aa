"""Whole queries on made-up tables against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from ecolake.llm import fingerprints, queries, storage


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def _hash(data: bytes, seed: int = 42) -> int:
    return xxhash.xxh64_intdigest(data, seed=seed)


def _fingerprint(text: str, listed: set[int]) -> str:
    """Hashes of the sorted terms in each lexicon subset."""
    terms = sorted({_signed(_hash(w.encode())) for w in re.findall(r"[^\W_]+", text.lower())})
    terms = [t for t in terms if t in listed] or terms
    parts = []
    for one_in, i in fingerprints.SUBSETS:
        own = [t for t in terms if _signed(_hash(struct.pack("<i", i), _hash(struct.pack("<q", t)))) % one_in == 0]
        h = 42
        for t in own:
            h = _hash(struct.pack("<q", t), h)
        parts.append(f"{h >> 32:08X}" if own else fingerprints.NOTHING)
    return "".join(parts)


def _likeness(a: str, b: str) -> float:
    pairs = [(a[i : i + 8], b[i : i + 8]) for i in range(0, len(a), 8)]
    used = [(x, y) for x, y in pairs if (x, y) != (fingerprints.NOTHING,) * 2]
    return sum(x == y for x, y in used) / len(used) if used else 1.0


def test_fingerprints_of_texts_and_their_edits(spark, scratch):
    rng = random.Random(4)
    words = [f"wörd{i}" for i in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 200]))) for _ in range(200)]
    # Repeated, missing and short texts; the last one's edit takes from the first.
    texts[10], texts[50], texts[51], texts[70], texts[-1] = texts[9], None, "", "é", texts[-1] + " end 𝄞"
    ids = [3 * i - 40 for i in range(200)]
    rows = list(zip(ids, texts))
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, scratch).collect()}

    whole = [t or "" for t in texts]
    counts = Counter(w for t in whole for w in set(re.findall(r"[^\W_]+", t.lower())))
    least, most = fingerprints.DOCUMENT_SHARE
    listed = {_signed(_hash(w.encode())) for w, n in counts.items() if max(2, least * 200) <= n <= most * 200}
    assert 0 < len(listed) < len(counts)
    assert len(got) == 200
    for i, (doc_id, text) in enumerate(zip(ids, whole)):
        after = whole[(i + 1) % 200]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        own, other = _fingerprint(text, listed), _fingerprint(edited, listed)
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (own, other)
        assert row.near_edited == pytest.approx(_likeness(own, other))
        assert row.near_next == pytest.approx(_likeness(own, _fingerprint(after, listed)))


def test_quality_learns_from_rows_that_are_not_held_out(spark, scratch):
    rng = random.Random(5)
    good, bad = "the cat sat on a mat and then went home to sleep".split(), "buy cheap pills now click here win free cash".split()
    truth = {i: int(i % 3 > 0) for i in range(600)}
    docs = [(i, " ".join(rng.choices(good if label else bad, k=30))) for i, label in truth.items()] + [(1000, None), (1001, "")]
    held = {i for i, _ in docs if zlib.crc32(str(i).encode()) % 5 == 0}
    scores = []
    # Wrong labels of held-out rows must change nothing.
    for name, wrong in (("right", False), ("wrong", True)):
        folder = f"{scratch}/{name}"
        spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        labels = [(i, 1 - label if wrong and i in held else label) for i, label in truth.items()]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        rows = queries.document_quality(spark, folder).collect()
        assert {r.doc_id for r in rows if r.held_out} == held and len(rows) == len(docs)
        assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
        scores.append({r.doc_id: r.score for r in rows})
        assert all(r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth)
    assert scores[0] == pytest.approx(scores[1])


def test_shards_hold_every_row_once(spark, scratch):
    texts = [None, "", "é", "𝄞 a"] + [f"text {i % 50}" for i in range(1000)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7).write.parquet(f"{scratch}/documents.parquet")
    rows = queries.document_shards(spark, scratch).collect()
    data = [(t or "").encode() for t in texts]
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(d) + 8, zlib.crc32(d)) for i, d in enumerate(data)}
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(rows) // 24, len(rows) // 24 + 1)
    # Neighbours in the table don't stay neighbours.
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert sum(abs(a - b) == 1 for a, b in zip(order, order[1:])) < 30
    assert set(queries.document_shards(spark, scratch).collect()) == set(rows)


def test_only_small_tables_are_sent_to_all_executors(spark):
    df = spark.range(1000)
    ids = df.select("id", F.array_repeat(F.col("id"), 100).alias("long list"), F.struct(F.lit("text").alias("t"), F.lit(None).cast("array<int>").alias("n")).alias("s"))
    size = storage.memory_bytes(ids)
    assert 800_000 < size < 1_000_000 and storage.memory_bytes(ids.limit(0)) == 0
    plan = lambda keys: storage.join_keys(df, keys, "id", "left")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan(ids)
    assert "broadcast" not in plan(ids.withColumn("wide", F.repeat(F.lit("x"), 70_000)))
