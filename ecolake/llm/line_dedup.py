"""Removing lines that nearly repeat an earlier line, by an exact similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolake.llm.hashing import mix, shingles, text_slices, word_hashes
from ecolake.llm.storage import join_keys, stored

# Tokens are counted in this many bins of their hashes (a table of fixed size);
# a frequent token makes its bin stand out.
BINS = 1 << 16

# ``set_a`` and ``set_b`` are equal if the lines hold the same shingles equally
# often.  Rows without a ``line`` carry a table of counts.
LINES = "doc_id long, line int, set_a long, set_b long, counts binary"
LINE_TOKENS = "doc_id long, line int, set_a long, set_b long, size int, tokens array<long>"


def _line_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lines start, and the number of lines before each text.

    An empty text has no bytes and so no line of its own here.
    """
    ends = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.concatenate([bounds[:-1], ends, bounds[-1:]]))
    return starts, np.searchsorted(starts, bounds)


def _line_tokens(data: np.ndarray, starts: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed ``k``-word shingles of every line, and their bounds.

    Lines with fewer than ``least`` words have none.
    """
    words, at = word_hashes(data, starts)
    counts = np.diff(at)
    found, places = shingles(words, at, k)
    long = np.repeat(counts >= least, np.diff(places))
    return found[long], np.concatenate([[0], np.cumsum(np.where(counts >= least, np.diff(places), 0))])


def _sets(found: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sums over the tokens of each line."""
    with np.errstate(over="ignore"):
        return np.add.reduceat(found, start).view(np.int64), np.add.reduceat(mix(found), start).view(np.int64)


def _bins(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(48)).astype(np.int64)


def _lines(k: int, least: int):
    """Rows of ``LINES``: all lines with tokens, then how many tokens fall in each bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BINS, np.int64)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, _, data, bounds in text_slices(batch.column(1)):
                starts, first = _line_bounds(data, bounds)
                found, places = _line_tokens(data, starts, k, least)
                used = np.flatnonzero(np.diff(places))
                if not len(used):
                    continue
                counts += np.bincount(_bins(found), minlength=BINS)
                text = np.searchsorted(first, used, "right") - 1
                columns = [ids[lo + text], (used - first[text]).astype(np.int32), *_sets(found, places[used])]
                yield _batch(LINES, [*map(pa.array, columns), pa.nulls(len(used), pa.binary())])
        empty = [pa.nulls(1, t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())]
        yield _batch(LINES, [*empty, pa.array([counts.tobytes()], pa.binary())])

    return run


def _sorted_in_lines(values: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Sort the values of each line; ``line`` is ascending."""
    # One number of the line and the value's upper bits sorts much faster than
    # both do; lower bits hardly ever decide.
    bits = np.uint64(int(line[-1]).bit_length())
    if not bits:
        return np.sort(values)
    done = values[np.argsort((line.astype(np.uint64) << (np.uint64(64) - bits)) | (values >> bits))]
    if ((done[1:] < done[:-1]) & (line[1:] == line[:-1])).any():
        done = values[np.lexsort((values, line))]
    return done


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BINS, np.int64)
    for batch in batches:
        for value in batch.column(0):
            counts += np.frombuffer(value.as_py(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], names=["counts"])


def _rarest_first(k: int, least: int, percent: int, rarity):
    """Rows of ``LINE_TOKENS``: lines and their distinct tokens, the rarest first.

    Of all lines, only those tokens of which a similar line must share one; if
    a third column lists lines of each text, all tokens of these lines alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = rarity.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                starts, first = _line_bounds(data, bounds)
                lines = np.arange(len(starts) - 1)
                if batch.num_columns > 2:
                    lists = batch.column(2).slice(lo, hi - lo)
                    text = np.repeat(np.arange(hi - lo), lists.value_lengths().to_numpy(zero_copy_only=False))
                    lines = first[text] + lists.flatten().to_numpy()
                    # Another text of the same id may have fewer lines.
                    lines = np.unique(lines[lines < first[text + 1]])
                    sizes = np.diff(starts)
                    data = data[np.repeat(np.isin(np.arange(len(sizes)), lines), sizes)]
                    starts = np.concatenate([[0], np.cumsum(sizes[lines])])
                found, places = _line_tokens(data, starts, k, least)
                used = np.flatnonzero(np.diff(places))
                if not len(used):
                    continue
                # The rank of its bin in front turns a token into a number that
                # sorts by rarity; no two tokens become one.
                values = (order[_bins(found)] << np.uint64(48)) | (found & np.uint64((1 << 48) - 1))
                line = np.repeat(np.arange(len(used), dtype=np.int32), np.diff(places)[used])
                values = _sorted_in_lines(values, line)
                new = np.ones(len(values), bool)
                new[1:] = (values[1:] != values[:-1]) | (line[1:] != line[:-1])
                values, size = values[new], np.bincount(line[new])
                length = size if batch.num_columns > 2 else size - -(-size * percent // 100) + 1
                start = np.cumsum(size) - size
                values = values[np.arange(len(values)) - np.repeat(start, size) < np.repeat(length, size)]
                lines = lines[used]
                text = np.searchsorted(first, lines, "right") - 1
                columns = [ids[lo + text], (lines - first[text]).astype(np.int32), *_sets(found, places[used]), size.astype(np.int32)]
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield _batch(LINE_TOKENS, [*map(pa.array, columns), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))])

    return run


def _batch(schema: str, columns: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])


def repeated_lines(docs: DataFrame, shingle_words: int = 5, percent: int = 80, short_lines: bool = False) -> DataFrame:
    """Lines that an earlier line matches: (``doc_id``, ``lines``), numbered from 0.

    A line's tokens are its distinct ``shingle_words``-word shingles, A-Z
    lower-cased; two lines match if the Jaccard similarity of these sets is at
    least ``percent`` / 100.  Earlier means a smaller ``doc_id``, or a smaller
    number in the same document.  Lines with fewer words match those of equal
    words if ``short_lines`` is set, and never otherwise, as they often coincide
    in clean prose.  Texts with a null ``doc_id`` are left out.

    The join is exact.  Lines of equal sets are first taken as one.  Two sets
    can only be similar if the rarest tokens of each, a short prefix, have one
    in common, so only lines that share such a token are compared, and only if
    size and position of the token leave room for enough others.  Each line is
    held against the first one with its token; whoever matches is settled as a
    repeat, and only the rest is held against all earlier lines.  So a token in
    very many similar lines costs one comparison for each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    context = docs.sparkSession.sparkContext
    least = 1 if short_lines else shingle_words
    every = stored(docs.mapInArrow(_lines(shingle_words, least), LINES), "lines")
    # Added up in two steps, each task holding one table.
    total = every.where("line is null").select("counts").repartition(16).mapInArrow(_add, "counts binary").coalesce(1).mapInArrow(_add, "counts binary").first()
    rank = np.empty(BINS, np.uint64)
    rank[np.argsort(np.frombuffer(total[0], np.int64), kind="stable")] = np.arange(BINS, dtype=np.uint64)
    rarity = context.broadcast(rank)

    key = ["set_a", "set_b"]
    lines = docs.mapInArrow(_rarest_first(shingle_words, least, percent, rarity), LINE_TOKENS)
    place = F.struct("doc_id", "line")
    classes = stored(lines.groupBy(*key).agg(F.min(place).alias("at"), F.first("size").alias("size"), F.first("tokens").alias("tokens"), F.count("*").alias("copies")), "line-classes", hashes=True)

    tokens = classes.select("at", "size", F.posexplode("tokens").alias("i", "token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("lines")).where("lines > 1").select("token")
    shared = stored(tokens.join(shared.hint("shuffle_hash"), "token"), "shared-tokens")
    known = F.struct("at", "size", "i")
    shared = stored(shared.join(shared.groupBy("token").agg(F.min(known).alias("first")), "token"), "first-lines")

    def room(pairs: DataFrame) -> DataFrame:
        """Pairs (``a``, ``b``) of lines that can still match, given their first common token."""
        both = F.col("a.size") + F.col("b.size")
        left = F.least(F.col("a.size") - F.col("a.i"), F.col("b.size") - F.col("b.i"))
        alike = F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent
        return pairs.where(alike & (left * (100 + percent) >= both * percent)).select(F.col("a.at").alias("a"), F.col("b.at").alias("b")).distinct()

    def matching(pairs: DataFrame) -> DataFrame:
        """Later lines (``b``) of the pairs that do match."""
        pairs = stored(pairs, "line-pairs")
        wanted = pairs.select("a.*").union(pairs.select("b.*")).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
        texts = join_keys(docs, stored(wanted, "wanted-lines"), "doc_id", "inner").select("doc_id", "text", "lines")
        sets = stored(texts.mapInArrow(_rarest_first(shingle_words, least, percent, rarity), LINE_TOKENS).select(place.alias("at"), "tokens"), "line-sets", hashes=True)
        pairs = pairs.join(sets.select(F.col("at").alias("b"), F.col("tokens").alias("tokens_b")), "b")
        pairs = pairs.join(sets.select(F.col("at").alias("a"), F.col("tokens").alias("tokens_a")), "a")
        common = F.size(F.array_intersect("tokens_a", "tokens_b"))
        similar = common * 100 >= (F.size("tokens_a") + F.size("tokens_b") - common) * percent
        return pairs.where(similar).select(F.col("b").alias("at")).distinct()

    settled = stored(matching(room(shared.where("at > first.at").select(F.col("first").alias("a"), known.alias("b")))), "settled-lines")
    later = shared.join(settled, "at", "left_anti").select("token", known.alias("b"))
    earlier = shared.where("at > first.at").select("token", known.alias("a"))
    matched = settled.union(matching(room(later.join(earlier, "token").where("a.at < b.at"))))

    # The lines of a matched set all go, of any other set all but the first.
    gone = classes.drop("tokens").join(matched.withColumn("gone", F.lit(True)), "at", "left").where("gone or copies > 1")
    gone = gone.select(*key, F.col("at").alias("first"), "gone")
    repeats = stored(join_keys(every.drop("counts"), stored(gone, "gone-lines"), key, "inner").where((place > F.col("first")) | F.col("gone")), "repeated-lines")
    return repeats.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def without_repeated_lines(docs: DataFrame, shingle_words: int = 5, percent: int = 80, short_lines: bool = False) -> DataFrame:
    """Remove from every text the lines that an earlier line matches.

    See ``repeated_lines`` for what matches.  Keeps all rows and columns and
    sets ``removed_lines``, the number of lines taken out (0 for a null or
    empty text or a null ``doc_id``); a text may end up empty.  Rows that
    repeat a ``doc_id`` lose the lines that either of them repeats.
    """
    gone = stored(repeated_lines(docs, shingle_words, percent, short_lines).select(F.col("doc_id").alias("repeats_in"), F.col("lines").alias("repeats")), "repeats")
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "removed_lines"]).alias("row"), F.col("doc_id").cast("long").alias("repeats_in"))
    rows = join_keys(rows, gone, "repeats_in", "left")
    # In steps, so that each text is split once.
    rows = rows.withColumn("lines", F.when(F.col("repeats").isNotNull(), F.split("row.text", "\n", -1)))
    rows = rows.withColumn("kept", F.filter("lines", lambda _, i: ~F.array_contains("repeats", i)))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    others = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"]
    return rows.select(*others, F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("removed_lines"))
