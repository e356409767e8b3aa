from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ecolake.llm import bpe, queries
from ecolake.llm.storage import stored


@pytest.mark.parametrize("stage", [corpus_pipeline.new_lines, corpus_pipeline.single_documents])
def test_one_row_of_each_text_stays_whatever_its_id(spark, stage):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    # Loaded twice; two texts of one id, the first a copy; no id.
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = stage(spark, docs, "")
    assert got.columns == ["doc_id", "text"]
    assert sorted(r.text for r in got.collect()) == [a, b, c, d]


def test_planted_documents_through_all_stages(spark, scratch):
    # Made-up documents: prose, junk, a line that many share, and near copies.
    rng = random.Random(7)
    words = [a + b for a in "ba ke li mo nu ra se ti vo wu".split() for b in "dan fel gor hin jus kat lem mir nop".split()]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    junk = lambda n: " ".join(rng.choices("buy!!! $$$ cheap### click### free*** win&&&".split(), k=n))
    shared, original = prose(30), prose(200)
    texts = {i: prose(100) for i in range(300)}
    texts |= {i: junk(100) for i in range(300, 400)}
    texts |= {i: f"{prose(60)}\n{shared}\n{prose(60)}" for i in range(400, 420)}
    texts |= {i: original.replace(original.split()[i - 420], "changed", 1) for i in range(420, 430)}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t), "x") for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long, tokens string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(not 300 <= i < 400)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    kept, docs = {}, spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, scratch), name)
        assert name == "tokens" or docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality"]) == set(texts) - set(range(300, 400))
    lines = {i: r.text for i, r in kept["line_dedup"].items()}
    assert [i for i, t in lines.items() if shared in t] == [400]
    assert all(lines[i] == texts[i] for i in range(300)) and all(lines[i].count("\n") == 1 for i in range(401, 420))
    single = set(kept["near_duplicates"])
    assert set(range(300)) | set(range(400, 420)) <= single and len(single & set(range(420, 430))) == 1
    mixed = kept["mixture"]
    assert 0.85 < sum(len(r.text) for r in mixed.values()) / sum(len(r.text) for r in kept["near_duplicates"].values()) < 0.95
    assert {r.tokens for r in mixed.values()} == {"x"}
    library = bpe.tokenizer(queries.tokenizer_path())
    assert {i: r.ids for i, r in kept["tokens"].items()} == {i: library.encode(r.text, add_special_tokens=False).ids for i, r in mixed.items()}


def test_mixture_stage_counts_the_tokens_of_each_text(spark):
    # Made-up texts of one language and equal length; those of one source have many more tokens.
    texts = {"plain": "information " * 20, "odd": "qxzjvkwpgqz " * 20}
    rows = [(i, texts[source], "en", source) for i, source in enumerate(["plain", "odd"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = [r.source for r in corpus_pipeline.weighted_documents(spark, docs, "").collect()]
    library = bpe.tokenizer(queries.tokenizer_path())
    tokens = {source: len(library.encode(text, add_special_tokens=False).ids) for source, text in texts.items()}
    # The source with few tokens gives all it has, the other one the rest of nine tenths.
    assert kept.count("plain") == 100
    assert abs(kept.count("odd") * tokens["odd"] - (90 * sum(tokens.values()) - 100 * tokens["plain"])) <= tokens["odd"] / 2 + 1
