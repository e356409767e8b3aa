"""Byte-pair encoding of texts and back, exactly as the tokenizers library does."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Texts over this length are cut into halves until none is longer, and the
# halves are encoded by different tasks.
LEAF_CHARS = 1 << 16
# Characters on each side of a join that are encoded anew at first.  Longer
# than any special token, so none is overlooked where a cut splits it.
JOIN_CHARS = 64
# Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

# How many tokenizers for lower-case words prepare a text: the normaliser's and
# the splitter's settings in their files.  Letters in a row, and signs in a
# row, are then encoded apart, after bytes are written as printable characters.
LOWER_CASE_WORDS = (
    {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
)
# Western European letters, then signs that begin neither a contraction nor a
# special token.
SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;=-@\[-`{-~]*)")

# Ids with the places in the text where they start and end.
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, with truncation and padding off.

    Raises ValueError unless it drops white space: only then can words be
    encoded one by one.
    """
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    ids = lambda text: found.encode(text, add_special_tokens=False).ids
    if ids("a b\nc") != ids("a") + ids("b") + ids("c") or ids(" \n"):
        raise ValueError(f"{path}: this tokenizer keeps white space")
    return found


def printable_bytes() -> dict[int, str]:
    """How byte-level tokenizers write bytes that aren't printable."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class _WordIds(dict):
    """Ids of words as bytes, encoded when first asked for.

    Simple words skip the library's slow preparation of texts, if it is known
    what that would do.
    """

    def __init__(self, path: str):
        found = tokenizer(path)
        self.encode, self.model, self.bytes = found.encode, found.model, printable_bytes()
        settings = json.loads(found.to_str())
        special = "".join(t["content"] for t in settings["added_tokens"])
        self.simple = (settings["normalizer"], settings["pre_tokenizer"]) == LOWER_CASE_WORDS and special.count("<|") == len(settings["added_tokens"])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        parts = self.simple and word and SIMPLE_WORD.fullmatch(word)
        if not parts:
            ids = np.array(self.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        elif parts[1] and parts[2]:
            ids = self[parts[1]] + self[parts[2]]
        elif (lower := word.lower()) != word:
            ids = self[lower]
        else:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(self.bytes)
            ids = array("I", [t.id for t in self.model.tokenize(written)]).tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _word_ids(path: str) -> Callable[[str], bytes]:
    return _WordIds(path).__getitem__


def encode_text(text: str, path: str) -> np.ndarray:
    """The ids of one text, word by word."""
    return np.frombuffer(b"".join(map(_word_ids(path), text.replace("\n", " ").split(" "))), np.uint32)


def encode_part(text: str, start: int, end: int, path: str) -> Encoded:
    """Encode ``text[start:end]`` by itself, with places in the whole text."""
    found = tokenizer(path).encode(text[start:end], add_special_tokens=False)
    places = np.array(found.offsets, np.int64).reshape(-1, 2) + start
    return np.array(found.ids, np.uint32), places[:, 0], places[:, 1]


def _steps(part: Encoded, lo: int, hi: int) -> dict[tuple, tuple[int, int]]:
    """Token ranges of ``part[lo:hi]`` that cover whole characters.

    Keyed by place and ids.  Ids that share a character belong together.
    """
    ids, starts, ends = part
    out, i = {}, lo
    while i < hi:
        j, end = i + 1, ends[i]
        while j < len(ids) and starts[j] < end:
            end = max(end, ends[j])
            j += 1
        out[(starts[i], end, ids[i:j].tobytes())] = (i, j)
        i = j
    return out


def join_parts(left: Encoded, right: Encoded, text: str, bounds: tuple[int, int, int], path: str) -> Encoded:
    """The encoding of two neighbouring parts together.

    ``bounds``: start of the left part, the cut, end of the right part.  A
    window around the cut is encoded anew and grows until it holds a token on
    each side that the part there has at the same place.  A sequence is the
    right encoding exactly if each two neighbours in it are, so beyond such
    tokens the parts can stay as they are.
    """
    start, cut, end = bounds
    size = JOIN_CHARS
    while True:
        i = int(np.searchsorted(left[1], max(start, cut - size), "right")) - 1
        # An apostrophe inside a run of signs would start a contraction.
        while i > 0 and (text[left[1][i]] == "'" or left[1][i] < left[2][i - 1]):
            i -= 1
        lo = int(left[1][i]) if i > 0 else start
        j = int(np.searchsorted(right[2], cut + size))
        hi = int(right[2][j]) if j < len(right[0]) - 1 else end
        window = encode_part(text, lo, hi, path)
        inner = _steps(window, 0, len(window[0]))
        before = (0, 0) if lo == start else None
        after = (len(window[0]), len(right[0])) if hi == end else None
        if before is None:
            old = _steps(left, i, len(left[0]))
            before = next(((old[k][0], inner[k][0]) for k in inner if k in old and k[1] <= cut), None)
        if after is None:
            old = _steps(right, 0, min(j + 1, len(right[0])))
            after = next(((inner[k][1], old[k][1]) for k in reversed(inner) if k in old and k[1] < hi), None)
        if before and after and before[1] <= after[0]:
            return tuple(np.concatenate([a[: before[0]], w[before[1] : after[0]], b[after[1] :]]) for a, w, b in zip(left, window, right))
        size *= 2


def join_tree(parts: list[Encoded], cuts: list[int], text: str, path: str) -> np.ndarray:
    """Join neighbours pairwise until one encoding is left; returns its ids."""
    while len(parts) > 1:
        joined = [
            join_parts(parts[i], parts[i + 1], text, (cuts[i], cuts[i + 1], cuts[i + 2]), path) if i + 1 < len(parts) else parts[i]
            for i in range(0, len(parts), 2)
        ]
        cuts = [*cuts[:-1:2], cuts[-1]]
        parts = joined
    return parts[0][0]


def halves(text: str, leaf_chars: int) -> list[int]:
    """Where to cut a text so that no part is much longer than ``leaf_chars``.

    Cuts lie in the middle, moved on past marks that combine with the
    character before them.
    """
    import unicodedata

    cuts = [0, len(text)]
    while max(np.diff(cuts)) > leaf_chars:
        new = []
        for a, b in zip(cuts, cuts[1:]):
            middle = (a + b) // 2
            while middle < b and unicodedata.combining(text[middle]):
                middle += 1
            new += [a, middle] if b - a > leaf_chars and a < middle < b else [a]
        if len(new) == len(cuts) - 1:
            break
        cuts = [*new, len(text)]
    return cuts


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    places = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(places), pa.array(values))


def encode_batches(path: str):
    """For ``mapInArrow``: replace the text in the last column by its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(batch.num_columns - 1), "")
            for lo in range(0, len(texts), 1000):
                ids = [encode_text(t, path) for t in texts.slice(lo, 1000).to_pylist()]
                kept = [c.slice(lo, 1000) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, _id_lists(ids)], names=[*batch.schema.names[:-1], "ids"])

    return run


def encode(docs: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Encode every text: (``doc_id``, ``ids``), without special tokens added.

    ``tokenizer_path`` is a tokenizers file that every machine can read, of a
    tokenizer that drops white space.  Texts are encoded word by word; those
    over ``leaf_chars`` characters are cut into halves, again and again, which
    different tasks encode, and joined in pairs (see ``join_parts``).  A null
    text has no ids.  One row is returned per row, repeated or null ``doc_id``
    included; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    long = F.coalesce(F.length("text") > leaf_chars, F.lit(False))
    short = docs.where(~long).mapInArrow(encode_batches(tokenizer_path), f"doc_id {id_type}, ids array<int>")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                cuts = halves(text, leaf_chars)
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    yield pd.DataFrame({"row": [row], "doc_id": pd.Series([doc_id], dtype=batch["doc_id"].dtype), "part": [part], "text": [text[a:b]]})

    def encode_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [encode_part(t, 0, len(t), tokenizer_path) for t in batch["text"]]
            yield batch.assign(**{name: [x[i].astype(np.int32) for x in found] for i, name in enumerate(("ids", "starts", "ends"))})

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        cuts = [0, *np.cumsum([len(t) for t in parts["text"]]).tolist()]
        encoded = [(i.astype(np.uint32), s + at, e + at) for i, s, e, at in zip(parts["ids"], parts["starts"], parts["ends"], cuts)]
        ids = join_tree(encoded, cuts, "".join(parts["text"]), tokenizer_path)
        return pd.DataFrame({"doc_id": parts["doc_id"].iloc[:1], "ids": [ids.astype(np.int32)]})

    columns = f"row long, doc_id {id_type}, part int, text string"
    parts = docs.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(cut, columns)
    parts = parts.repartition("row", "part").mapInPandas(encode_parts, f"{columns}, ids array<int>, starts array<int>, ends array<int>")
    return short.union(parts.groupBy("row").applyInPandas(join, f"doc_id {id_type}, ids array<int>"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, special tokens included.

    Null or no ids give an empty text.  Expects the columns of ``encode``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = tokenizer(tokenizer_path)
        names = [found.id_to_token(i) for i in range(found.get_vocab_size())]
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                lists = [x if x is not None else [] for x in part.column(1).to_pylist()]
                if found.decoder is None:
                    texts = [" ".join(map(names.__getitem__, ids)) for ids in lists]
                else:
                    texts = found.decode_batch(lists, skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
