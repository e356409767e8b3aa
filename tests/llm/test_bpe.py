from __future__ import annotations

import os
import random

import pytest

from ecolake.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(text: str) -> list[int]:
    return bpe.tokenizer(PATH).encode(text, add_special_tokens=False).ids


# Made up to hold what cuts could break: unbroken runs, contractions, combining
# marks, special tokens, characters of several bytes and unusual white space.
PIECES = ["a", "Street", "'s", "''", "'", "!?", "don't", " ", "\n", "\t", " ", "\x1c", "é", "́", "é", "ß", "Σ", "漢字", "😀", "😀😀", "12", "<|endoftext|>", "<|", "|>", "ing", "tion", "한", "가", "İ"]


def made_up(rng: random.Random, n: int) -> str:
    some = rng.sample(PIECES, rng.randint(1, 8))
    return "".join(rng.choices(some, k=n))


def test_words_and_joined_halves_equal_the_library():
    rng = random.Random(3)
    for n in range(400):
        text = made_up(rng, rng.randint(0, 400))
        expected = library_ids(text)
        assert bpe.encode_text(text, PATH).tolist() == expected
        cuts = bpe.halves(text, 50) if text else [0, 0]
        parts = [bpe.encode_part(text, a, b, PATH) for a, b in zip(cuts, cuts[1:])]
        assert bpe.join_tree(parts, cuts, text, PATH).tolist() == expected, (n, text)


def test_tables(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", *(made_up(rng, 300) for _ in range(20)), "supercalifragilistic" * 2000]
    rows = [(i if i != 5 else None, t, i) for i, t in enumerate(texts)] + [(7, texts[7], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = bpe.decode(bpe.encode(docs, PATH, leaf_chars=300), PATH).collect()
    key = lambda r: (str(r[0]), r[1], r[2])
    expected = [(i, library_ids(t or ""), bpe.tokenizer(PATH).decode(library_ids(t or ""), skip_special_tokens=False)) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    assert bpe.decode(bpe.encode(docs.limit(0), PATH), PATH).count() == 0


def test_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError):
        bpe.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
