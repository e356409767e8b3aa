"""Phrases whose words meet more often than their own frequencies suggest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ecolake.llm.hashing import WORDS, mix, numbers, text_slices, word_hashes
from ecolake.llm.storage import stored

# Words, and phrases, that every task knows by their frequency rank, at most.
RANKED = 1 << 18
# Ranks on each side of a tile, and pairs that a task gathers before it counts
# them. Tiles with so many of them are counted by direct address.
TILE_BITS = 10
BUFFER = 1 << 21
DENSE = 1 << 16
# Bits of the table of frequent phrases that every task has: about so many for
# each phrase, between these powers of two.  A longer table only saves counting.
BITS_EACH = 16
FILTER_BITS = (18, 30)

# Lower-case letters, and one sign for all that ends a piece of text.
_LETTERS = bytes(10 if b in b".,;:!?\x0a\x0b\x0c\x0d" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_FACTORS = numbers(11, 3)


def _words(texts: pa.Array, langs: pa.Array) -> Iterator[tuple]:
    """Words of runs of texts: (hashes, piece numbers, text numbers, first text, bytes, text bounds)."""
    salt = np.asarray(langs).astype(np.int64).view(np.uint64)
    for lo, hi, data, bounds in text_slices(texts):
        data = np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8)
        starts = np.unique(np.concatenate([bounds, np.flatnonzero(data == 10) + 1]))
        hashes, at = word_hashes(data, starts, lower=False)
        piece = np.repeat(np.arange(len(starts) - 1), np.diff(at))
        text = np.searchsorted(bounds, starts[:-1], "right")[piece] - 1
        with np.errstate(over="ignore"):
            yield mix(hashes ^ (salt[lo:hi][text] * _FACTORS[2])), piece, text, lo, data, bounds


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of a stretch of texts with its number: (``key``, ``lang``, ``word``, ``n``)."""
    found, size = [], 0
    for batch in batches:
        langs = batch.column(2)
        for hashes, _, text, lo, data, bounds in _words(batch.column(0), batch.column(1)):
            if not len(hashes):
                continue
            keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
            inside = WORDS[data] != 0
            before = np.concatenate([[False], inside[:-1]])
            before[bounds[:-1][bounds[:-1] < len(data)]] = False
            begin = np.flatnonzero(inside & ~before)[first]
            # A word ends where the next byte is outside or belongs to another text.
            after = np.append(before[1:] & inside[1:], False)
            end = np.flatnonzero(inside & ~after)[first] + 1
            raw = data.tobytes()
            words = pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())
            found.append(pa.table([pa.array(keys.view(np.int64)), langs.take(pa.array(lo + text[first])), words, pa.array(n)], names=["key", "lang", "word", "n"]))
            size += len(keys)
            if size > BUFFER // 2:
                yield from _summed(found)
                found, size = [], 0
    if found:
        yield from _summed(found)


def _summed(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    total = pa.concat_tables(tables).group_by(["key", "lang", "word"]).aggregate([("n", "sum")])
    return total.rename_columns({"n_sum": "n"}).select(["key", "lang", "word", "n"]).cast(pa.schema([("key", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])).to_batches()


def phrase_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of a phrase, given those of its words but the last, and of its last word."""
    with np.errstate(over="ignore"):
        return mix(left * _FACTORS[0] + right * _FACTORS[1])


class _Ranks:
    """The most frequent keys of a table by their rank, and bits that tell all frequent ones."""

    def __init__(self, phrases: DataFrame):
        step = F.floor(F.log2("n") * 16).cast("int")
        sizes = sorted(phrases.groupBy(step.alias("step")).count().collect(), reverse=True)
        # All keys from this frequency on fit.
        total = np.cumsum([0, *(r["count"] for r in sizes)])
        least = [r["step"] for r, n in zip(sizes, total[1:]) if n <= RANKED]
        top = phrases.where(step >= least[-1]).select("key", "n").toArrow() if least else pa.table({"key": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        keys = top["key"].to_numpy().view(np.uint64)
        self.keys = keys[np.argsort(-top["n"].to_numpy(), kind="stable")]
        self.rank = np.argsort(self.keys).astype(np.int64)
        self.sorted = self.keys[self.rank]
        least_bits, most_bits = FILTER_BITS
        self.bits = min(most_bits, max(least_bits, int(total[-1] * BITS_EACH).bit_length()))
        slot = F.shiftrightunsigned("key", 64 - self.bits) + 1
        parts = phrases.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        self.table = np.zeros((1 << self.bits) // 8, np.uint8)
        for r in parts.collect():
            own = np.frombuffer(r["bits"], np.uint8)
            self.table[(r["part"] - 1) * len(own) :][: len(own)] = own[: len(self.table)]

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        """Whether keys may be frequent; true for all that are."""
        slot = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The ranks of keys, -1 for those without one."""
        if not len(self.sorted):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where(self.sorted[at] == keys, self.rank[at], -1)


def tile_counts(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count equal pairs of ranks, given as left << 32 | right: (left, right, number).

    Ranks are cut into tiles of ``TILE_BITS``.  As frequent words have low
    ranks, few tiles hold most pairs; these are counted by direct address.  All
    other tiles are counted together as a sorted list of coordinates.
    """
    side, mask, found = RANKED >> TILE_BITS, (1 << TILE_BITS) - 1, []
    tile = ((pairs >> (32 + TILE_BITS)) * side + ((pairs & 0xFFFFFFFF) >> TILE_BITS)).astype(np.int32)
    sizes = np.bincount(tile, minlength=1)
    dense = np.flatnonzero(sizes >= DENSE)
    number = np.zeros(len(sizes), np.uint16)
    number[dense] = np.arange(1, len(dense) + 1)
    number = number[tile]
    del tile
    if len(dense):
        own = pairs[number > 0]
        own = own[np.argsort(number[number > 0], kind="stable")]
        own = (((own >> 32) & mask) << TILE_BITS | (own & mask)).astype(np.int32)
        for t, part in zip(dense, np.split(own, np.cumsum(sizes[dense])[:-1])):
            n = np.bincount(part, minlength=1 << 2 * TILE_BITS)
            used = np.flatnonzero(n)
            found.append((((t // side) << TILE_BITS) + (used >> TILE_BITS), ((t % side) << TILE_BITS) + (used & mask), n[used]))
    pairs, n = np.unique(pairs[number == 0], return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, n))
    return tuple(np.concatenate(x) for x in zip(*found))


def _phrases(levels: list):
    """Count phrases of one word more than those of the last of ``levels``: (``left``, ``right``, ``n``).

    Only phrases of which both parts without an outer word may be frequent.
    """

    def counted(ranked: list, others: list) -> Iterator[pa.RecordBatch]:
        a, b, n = tile_counts(np.concatenate(ranked))
        yield _pairs(levels[-1].value.keys[a], levels[0].value.keys[b], n)
        left, right = np.concatenate(others, axis=1)
        if len(left):
            order = np.lexsort((right, left))
            left, right = left[order], right[order]
            new = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
            yield _pairs(left[new], right[new], np.diff(np.append(new, len(left))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, others, size, last = [], [], 0, len(levels)
        for batch in batches:
            for words, piece, *_ in _words(batch.column(0), batch.column(1)):
                keys, good = words, levels[0].value.frequent(words)
                for length, level in enumerate(levels[1:], 2):
                    keys = phrase_keys(keys[:-1], words[length - 1 :])
                    good = good[:-1] & good[1:] & (piece[: len(keys)] == piece[length - 1 :])
                    good[good] = level.value.frequent(keys[good])
                at = np.flatnonzero(good[:-1] & good[1:] & (piece[: max(len(piece) - last, 0)] == piece[last:]))
                if last == 1:
                    ranks = levels[0].value.of(words)
                    a, b = ranks[at], ranks[at + 1]
                else:
                    a, b = levels[-1].value.of(keys[at]), levels[0].value.of(words[at + last])
                known = (a >= 0) & (b >= 0)
                ranked.append(a[known] << 32 | b[known])
                others.append(np.stack([keys[at[~known]], words[at[~known] + last]]))
                size += len(at)
                if size > BUFFER:
                    yield from counted(ranked, others)
                    ranked, others, size = [], [], 0
        if size:
            yield from counted(ranked, others)

    return run


def _pairs(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n.astype(np.int64))], names=["left", "right", "n"])


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (np.asarray(batch.column(i)).view(np.uint64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(phrase_keys(left, right).view(np.int64))], names=["left", "right", "n", "key"])


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, most: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The strongest phrases of each language: the first ``most`` by score.

    ``docs`` has ``text`` and ``lang``.  A-Z count as a-z; pieces end at
    ``. , ; : ! ?`` and line ends, words at spaces and tabs.  Candidates have 2
    to ``max_words`` words of one piece and occur ``least`` times or more.  A
    candidate that occurs a times and is cut into parts that occur l and r
    times scores floor(1,000,000 a a / (l r)); its lowest cut counts, of equal
    ones the first.  It is dropped if some longer candidate that holds it
    occurs at least ``covered_percent`` / 100 times as often.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``
    (words of the language) and ``score``, ordered in each language by score
    and a, both descending, then phrase.

    Words are ranked by frequency.  Tasks count pairs of ranks in tiles, Spark
    adds the tasks' sums, and frequent pairs are ranked in turn to find longer
    phrases.  Words and phrases beyond the ranked ones are counted by their
    hashes, so the result is complete at any size.

    Null texts count as empty, a null language as ``und``.  Repeated rows count
    each; other columns are ignored.
    """
    lang = F.coalesce(F.col("lang").cast(StringType()), F.lit("und"))
    texts = docs.select("text", F.xxhash64(lang).alias("salt"), lang.alias("lang"))
    words = texts.mapInArrow(_distinct_words, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))
    words = stored(words, "words")
    context = docs.sparkSession.sparkContext
    phrases = [words.where(F.col("n") >= least).select("key", "lang", F.array("key").alias("words"), "n")]
    levels = [context.broadcast(_Ranks(phrases[0]))]
    for length in range(2, max_words + 1):
        counted = texts.select("text", "salt").mapInArrow(_phrases(list(levels)), "left long, right long, n long")
        counted = counted.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        counted = stored(counted.mapInArrow(_with_keys, "left long, right long, n long, key long"), "phrase-counts")
        heads = phrases[-1].select(F.col("key").alias("left"), "lang", "words")
        phrases.append(stored(counted.join(heads, "left").select("key", "lang", F.concat("words", F.array("right")).alias("words"), "n"), "phrases"))
        if length < max_words:
            levels.append(context.broadcast(_Ranks(phrases[-1])))

    known = phrases[0]
    for more in phrases[1:]:
        known = known.union(more)
    known = known.select("words", "n")
    candidates = known.where(F.size("words") > 1)
    # Longer candidates settle the shorter ones that they hold.
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("words", i, k))))
    longer = candidates.where(size > 2).select(F.explode(F.array_distinct(inner)).alias("words"), F.col("n").alias("longer")).groupBy("words").agg(F.max("longer").alias("longer"))
    left = candidates.join(longer, "words", "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * covered_percent)).select("words", F.col("n").alias("a"))

    cuts = left.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("head"), F.slice("words", F.col("k") + 1, size).alias("tail"))
    cuts = cuts.join(known.select(F.col("words").alias("head"), F.col("n").alias("l")), "head").join(known.select(F.col("words").alias("tail"), F.col("n").alias("r")), "tail")
    # Exact: the products have up to 38 digits.
    wide = "cast({} as decimal(15, 0))"
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * ({wide.format('a')} * {wide.format('a')})) div ({wide.format('l')} * {wide.format('r')})")
    scored = cuts.withColumn("score", score).groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("words", "a", "cut.score", "cut.l", "cut.r")

    first = words.select(F.col("key").alias("first"), "lang")
    scored = scored.withColumn("first", F.element_at("words", 1)).join(first, "first").drop("first")
    order = [F.desc("score"), F.desc("a")]
    # With all phrases that tie for the last place; their text decides.
    chosen = stored(scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= most).drop("place"), "chosen-phrases")
    spelled = chosen.select("words", F.posexplode("words").alias("i", "key")).join(words.select("key", "word"), "key")
    spelled = spelled.groupBy("words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = chosen.join(spelled, "words").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
