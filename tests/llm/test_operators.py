"""Small made-up rows, odd ones included, through every other operator."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecolake.llm import embedding_dedup, fingerprints, line_dedup, mixture, pseudonyms, quality, queries, sharding, token_counts, token_files
from ecolake.llm.bpe import tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LINE = " ".join(f"word{i}" for i in range(40))


def test_later_lines_go(spark):
    near = LINE.replace("word39", "other")
    rows = [(2, f"{near}\nThe end."), (1, f"New here is this line.\n{LINE.upper()}\n\nThe end."), (3, LINE), (4, None), (5, ""), (None, LINE), (6, "short\n" * 3)]
    docs = spark.createDataFrame([(t, i, 9) for i, t in rows], "text string, doc_id long, removed_lines int")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: (rows[1][1], 0), 2: ("The end.", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0), None: (LINE, 0), 6: ("short\n" * 3, 0)}
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_on_request(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\nOne."), (2, "Two.\nall rights  reserved.\n\nrights reserved.")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs, short_lines=True).collect()}
    assert got == {1: "All rights reserved.\n\nOne.", 2: "Two.\n\nrights reserved."}


def test_fingerprints(spark):
    texts = [LINE, LINE.upper(), LINE.replace("word3 ", "new "), None, "", "none of these"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    slots = fingerprints.lexicon(docs, (0.1, 0.9))
    a = docs.select("doc_id", fingerprints.fingerprint(F.col("text"), slots).alias("f"))
    first = a.where("doc_id = 0").first().f
    got = [r[0] for r in a.orderBy("doc_id").select(fingerprints.likeness(F.lit(first), F.col("f"))).collect()]
    assert got[:2] == [1.0, 1.0] and 0.3 < got[2] <= 1 and got[3:] == [0.0, 0.0, 0.0]


def test_pseudonyms(spark):
    # Made-up personal values, then look-alikes that aren't valid.
    valid = ["4539 1488 0343 6467", "+1 (017) 555-7713", "10.0.255.3", "1999-12-31", "31/12/1999", "jo.doe@mail.example.com"]
    invalid = ["4539148803436468", "10.0.256.3", "1999-13-31", "12345", "a@b", "1.2.3.4.5"]
    docs = spark.createDataFrame([(t,) for t in [*valid, *invalid, "", None, f"x {valid[0]}!! {valid[0]}"]], "text string")
    got = [r[0] for r in docs.select(pseudonyms.pseudonymised(F.col("text"), "secret")).collect()]
    for old, new in zip(valid[:5], got):
        assert new != old and (re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old) or old == valid[2])
    assert got[5] != valid[5] and "@" in got[5]
    assert got[6:14] == [*invalid, "", None]
    assert got[14] == f"x {got[0]}!! {got[0]}"


def test_cards_next_to_numbers_and_phone_formats(spark):
    # Made-up personal values.
    card, date = "4539 1488 0343 6467", "2024-05-06"
    around = ["{} 12/27", "{} 123", "12 {}", "12345678 {}", "{} 12 {}", "{}"]
    phones = ["555 123 4567", "+33 6 12 34 56 78", "+49 30 1234567", "06 12 34 56 78", "+33612345678"]
    texts = [a.replace("{}", card) for a in around] + phones + [f"{card} {date}", date]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    got = [r[0] for r in rows.select(pseudonyms.pseudonymised(F.col("text"), "secret")).collect()]
    new = got[5]
    assert new != card and got[:6] == [a.replace("{}", new) for a in around]
    for old, phone in zip(phones, got[6:11]):
        assert phone != old and re.sub(r"\d", "9", phone) == re.sub(r"\d", "9", old)
        assert old[0] != "+" or phone[:3] == old[:3]
    assert got[7].replace(" ", "") == got[10] and got[11] == f"{new} {got[12]}" and got[12] != date


def test_long_runs_within_texts_are_read_whole(spark):
    # Made-up runs of digits, a name and a domain of many labels, and made-up personal values behind them.
    runs = ["1" * 100_000, "1 " * 100_000, "a" * 300_000, "a@b" + ".c" * 50_000]
    rows = spark.createDataFrame([(f"{run}, jo.doe@mail.example.com, 10.0.255.3",) for run in runs], "text string").coalesce(1)
    got = [r[0] for r in rows.select(pseudonyms.pseudonymised(F.col("text"), "secret")).collect()]
    for run, new in zip(runs, got):
        assert new.startswith(f"{run}, u") and "jo.doe" not in new and "10.0.255.3" not in new


def test_national_formats_of_personal_numbers(spark):
    # Made-up personal values, then look-alikes that aren't valid.
    ibans = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606"]
    valid = [*ibans, "123-45-6789", "12/31/1999", "31.12.1999", "020 7946 0958", "030 12345678", "2001:db8:0:0:8:800:200c:417a", "2001:db8::417a"]
    invalid = ["DE88 3704 0044 0532 0130 00", "000-45-6789", "123-00-6789", "32.13.1999", "12:30:45", "std::abs", "1.2.1999", "AB12 CODE NAME"]
    rows = spark.createDataFrame([(f"x {t}, y",) for t in [*valid, *invalid]], "text string").coalesce(1)
    got = [r[0][2:-3] for r in rows.select(pseudonyms.pseudonymised(F.col("text"), "secret")).collect()]
    for old, new in zip(valid, got):
        assert new != old and re.sub("[0-9a-f]", "9", new) == re.sub("[0-9a-f]", "9", old), (old, new)
    for new in got[:3]:
        plain = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert got[len(valid) :] == invalid


def test_quality_learns_and_scores_odd_texts(spark):
    good, bad = "The cat sat on the mat, and so on.", "Buy!!! now*** $$$ cheap### pills&&&"
    rows = [(i, f"{good if i % 3 else bad} {i}", int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int")
    weights = quality.fit(docs.where("doc_id < 300"))
    scored = quality.score(docs.where("doc_id >= 300"), weights).collect()
    assert np.mean([(r.score > 0.5) == r.label for r in scored]) > 0.97
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (2, " \n", "x")], "doc_id int, text string, score string")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, weights).collect())
    assert not quality.fit(docs.limit(0)).any()


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((12, 8))
    vectors = [v + rng.normal(0, s, 8) for v in base for s in (0, 0.05, 0.2, 0.3, 0.0)]
    rows = [(i, v.tolist(), int(i % 9 == 0)) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1), (103, [None] * 8, 1), (104, vectors[0].tolist(), None), (105, vectors[1].tolist()[:4], 0), (106, [], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, id string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table, window=16).collect()}
    x = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group[None, :], 999).min(axis=1)
    assert got == {i: (linked[i].sum() - 1, group[i]) for i in range(len(rows))} | {r[0]: (0, r[0]) for r in odd}


def test_pairs_among_vectors_of_similar_direction(spark):
    rng = np.random.default_rng(2)
    near = lambda v, c: c * v + np.sqrt(1 - c * c) * (lambda r: r / np.linalg.norm(r, axis=1)[:, None])((r := rng.standard_normal(v.shape)) - (r * v).sum(1)[:, None] * v)
    vectors = near(np.repeat(np.eye(1, 128), 6000, axis=0), 0.89)
    x = np.concatenate([vectors, near(vectors[:600], 0.94)])
    linked = (x @ x.T >= 0.93).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, embedding array<double>, label string")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(table, exact=True).collect()}
    assert got == dict(enumerate(linked)) and sum(got.values()) >= 1200
    # Each vector meets a hundredth of the others in an order.
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(table, window=64).collect()}
    assert all(found[i] <= n for i, n in got.items()) and sum(found.values()) >= 0.9 * sum(got.values())


@pytest.mark.parametrize("width", [1, 7, 16, 17])
def test_packed_ids_unpack_from_any_place(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (token_files.unpack(packed, width, 0, 1001) == ids).all()
    assert (token_files.unpack(packed, width, 333, 335) == ids[333:335]).all()


def test_token_table(spark, scratch):
    texts = ["one two", None, "", "three " * 500, "four"]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_files.write_token_table(docs, scratch, TOKENIZER, end_id=1, block_ids=100)
    got = token_files.read_token_table(spark, scratch).orderBy("doc_id").collect()
    at = 0
    for row, text in zip(got, reversed(texts)):
        ids = [*tokenizer(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


@pytest.mark.parametrize("n", [0, 1, 2, 10, 1003])
def test_shards_are_even_and_gapless(spark, n):
    rows = sharding.shuffled_shards(spark.range(n).withColumn("shard", F.lit("x")), 7, "id", seed=3).collect()
    places = sorted(r.slot * 7 + r.shard for r in rows)
    assert places == list(range(n)) and len({r.id for r in rows}) == n


def test_shortages_go_to_siblings_first():
    sizes = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    assert mixture.budgets(sizes, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixture.budgets(sizes, {("a",): 9.0}, 150) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 40}


def test_token_estimates_follow_the_tokenizer(spark):
    # Made-up texts in words of two languages, and one of digits.
    texts = {"en": "the people have been working here and there for many years, with information about everything. ", "de": "die straßenbahn fährt über das kopfsteinpflaster und niemand weiß warum sie bremst. "}
    rows = [(i, lang, " ".join(text.split()[i % 5 :]) * (1 + i % 7)) for i in range(200) for lang, text in texts.items()] + [(999, "en", "1234567890 " * 50), (1000, None, "a"), (1001, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    keyed = docs.select("doc_id", "text", token_counts.text_key(F.col("text")).alias("text_key"))
    got = token_counts.with_tokens(keyed, docs, TOKENIZER).orderBy("doc_id").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.tokens == len(tokenizer(TOKENIZER).encode(r.text or "", add_special_tokens=False).ids)
    assert [r.tokens for r in got[-3:]] == [500, 1, 0]


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 1500])
def test_token_counts_are_those_of_the_tokenizer(spark, broadcast_bytes):
    # Made-up texts: scripts, signs, contractions, odd spaces, long words and repeated texts.
    texts = [
        "Don't we'll 12½ «Straße» ΣΊΣΥΦΟΣ", "你好世界 我們在這裡", "<|endoftext|>a<|startoftext|>b", " \n\t ", "a b c\td", "",
        "😀😀!!!???...''" + "'s 'stop", "banana" * 100, "x_y__z the the the", "\x00\x01 \x1c \x85 a", "internationalisation of the thing", "the the", "the the",
    ]
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    got = {bytes(r.text_key): r.tokens for r in token_counts.token_counts(docs, TOKENIZER, broadcast_bytes).collect()}
    assert got == {hashlib.md5(t.encode()).digest(): len(tokenizer(TOKENIZER).encode(t, add_special_tokens=False).ids) for t in texts}


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 50])
def test_token_counts_split_each_text_twice(spark, monkeypatch, broadcast_bytes):
    # Once for the distinct words, once to add them up.
    plans, stored = [], token_counts.stored
    monkeypatch.setattr(token_counts, "stored", lambda df, name: plans.append(df) or stored(df, name))
    docs = spark.createDataFrame([("one two two",), ("two three",), ("\t",)], "text string")
    plans.append(token_counts.token_counts(docs, TOKENIZER, broadcast_bytes))
    assert sum(df._jdf.queryExecution().optimizedPlan().toString().count("split(") for df in plans) == 2
    assert sorted(r.tokens for r in plans[-1].collect()) == [0, 2, 3]


def test_mixture_weighs_tokens_not_bytes(spark, scratch):
    texts = {"digits": "1234567890 " * 5, "words": "information " * 5}
    rows = [(i, texts[k], "en", k) for i, k in enumerate(["digits"] * 200 + ["words"] * 2000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = {r["source"]: (r["tokens"], r["most"]) for r in queries.document_mixture(spark, scratch).groupBy("source").agg(F.sum("tokens").alias("tokens"), F.max("tokens").alias("most")).collect()}
    assert abs(got["digits"][0] - got["words"][0]) <= got["digits"][1] + got["words"][1]


def test_mixture_comes_within_a_document_of_each_budget(spark):
    # Made-up sizes, up to a tenth of a leaf, and rows without tokens.
    rows = [(i, f"s{i % 6}", (i * 7919) % 100 if i % 10 else 0) for i in range(120)] + [(500, "empty", 0), (501, "one", 30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    for share in (0.2, 0.5, 0.9):
        got = mixture.mixed(docs, ["source"], {}, share, F.col("size"), epochs=4, seed=3).collect()
        sizes = {}
        for _, source, size in rows:
            sizes[source] = sizes.get(source, 0) + size
        budgets = mixture.budgets({(s,): n * 4 for s, n in sizes.items()}, {}, share * sum(sizes.values()))
        for source in sizes:
            taken = sum(r["size"] for r in got if r["source"] == source)
            assert abs(taken - budgets[(source,)]) <= max(n for _, s, n in rows if s == source) / 2 + 1
        empty = [r["doc_id"] for r in got if not r["size"]]
        assert len(empty) == len(set(empty)) and 500 in empty


def test_mixture(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") % 10 > 1, "common").alias("source"), F.lit("x").alias("epoch"))
    got = mixture.mixed(docs, ["source"], {}, 0.5, F.lit(2), epochs=3, seed=1)
    counts = {r.source: (r.n, r.most) for r in got.groupBy("source").agg(F.count("*").alias("n"), F.max("epoch").alias("most")).collect()}
    assert counts == {"rare": (1000, 2), "common": (1000, 1), None: (1000, 2)}
    assert mixture.mixed(docs.limit(0), ["source"], {}, 0.5, F.lit(2)).count() == 0
