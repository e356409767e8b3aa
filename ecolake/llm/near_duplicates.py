"""Near-duplicate documents through an LSH forest over MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolake.llm.components import components
from ecolake.llm.hashing import numbers, shingles, text_slices, word_hashes
from ecolake.llm.storage import join_keys, stored

# Signature orders, and MinHash values (16 bits each) that every one sorts by.
# A pair at similarity 0.8 shares the first three values of an order with
# probability 0.51, so it stays apart in all 20 with probability 6e-7.
ORDERS = 20
DEPTH = 6
LEAST_PREFIX = 3
# Rows that each row is compared with in an order, besides the first one that
# shares its prefix.
NEIGHBOURS = 4
# Rows and shingles of a longer run that are compared at once, about: bounds a
# Python worker's memory.
BLOCK_ROWS = 2048
BLOCK_SHINGLES = 2_000_000


def _sets(data: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and their bounds."""
    found, at = shingles(*word_hashes(data, bounds), k)
    each = [np.unique(found[at[i] : at[i + 1]]) for i in range(len(at) - 1)]
    return np.concatenate([found[:0], *each]), np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int64)


def _signatures(k: int):
    factors = numbers(3, ORDERS * DEPTH).astype(np.uint32) | np.uint32(1)
    shifts = (numbers(4, ORDERS * DEPTH) >> np.uint64(32)).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                found, at = _sets(data, bounds, k)
                n, full = np.diff(at), np.flatnonzero(np.diff(at))
                keys = np.zeros((2, hi - lo), np.uint64)
                least = np.zeros((hi - lo, ORDERS * DEPTH), np.uint16)
                if len(full):
                    short = (found >> np.uint64(32)).astype(np.uint32)
                    with np.errstate(over="ignore"):
                        keys[0, full] = np.add.reduceat(found, at[full])
                        keys[1, full] = np.add.reduceat(found * (found >> np.uint64(7) | np.uint64(1)), at[full])
                        for p in range(ORDERS * DEPTH):
                            m = np.minimum.reduceat(short * factors[p] + shifts[p], at[full])
                            least[full, p] = (m * np.uint32(0x85EBCA6B)) >> np.uint32(16)
                packed = np.zeros((hi - lo, ORDERS, 8), np.uint16)
                packed[:, :, :DEPTH] = least.reshape(hi - lo, ORDERS, DEPTH)
                words = packed[:, :, [3, 2, 1, 0, 7, 6, 5, 4]].reshape(-1).view(np.int64)
                places = pa.array(np.arange(0, len(words) + 1, 2 * ORDERS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(n), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)), pa.ListArray.from_arrays(places, pa.array(words))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                )

    return run


def _run_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each row with the first one of its run, in a stretch sorted by (order, prefix, document).

    Rows at the ends of the stretch name themselves too, as their runs may go
    on in another one.
    """
    head = None
    for batch in batches:
        rows = np.stack([np.asarray(batch.column(i)).astype(np.int64) for i in range(3)], axis=1)
        if not len(rows):
            continue
        base = rows if head is None else np.concatenate([head[None], rows])
        change = np.concatenate([[True], (base[1:, :2] != base[:-1, :2]).any(axis=1)])
        heads = base[np.maximum.accumulate(np.where(change, np.arange(len(base)), 0))]
        found = np.stack([heads[:, 2], base[:, 2]], axis=1)[~change | ((head is None) & (np.arange(len(base)) == 0))]
        head = heads[-1]
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])
    if head is not None:
        yield pa.RecordBatch.from_arrays([pa.array(head[2:]), pa.array(head[2:])], names=["a", "b"])


def _prefix_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs, of different groups, of one stretch of sorted signatures.

    Keeps the last rows of a batch for the next one.
    """
    keep = np.zeros((0, 5), np.int64)
    for batch in batches:
        rows = np.stack([np.asarray(batch.column(i)).astype(np.int64) for i in range(5)], axis=1)
        if not len(rows):
            continue
        joined = np.concatenate([keep, rows])
        pairs = []
        for step in range(1, NEIGHBOURS + 1):
            a, b = joined[:-step], joined[step:]
            new = np.arange(step, len(joined)) >= len(keep)
            pairs.append(np.stack([a[:, 3], b[:, 3]], axis=1)[new & (a[:, 4] != b[:, 4]) & _share(a, b, LEAST_PREFIX)])
        keep = joined[-NEIGHBOURS:]
        found = np.concatenate(pairs)
        found = np.unique(np.sort(found[found[:, 0] != found[:, 1]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def _share(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Whether rows (order, values 1-4, ...) share the first ``depth`` values."""
    return (a[:, 0] == b[:, 0]) & (((a[:, 1] ^ b[:, 1]).view(np.uint64) >> np.uint64(64 - 16 * depth)) == 0)


def _shingle_sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                found, at = _sets(data, bounds, k)
                sets = pa.LargeListArray.from_arrays(pa.array(at), pa.array(found.view(np.int64))).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), sets], names=["doc_id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.select("a", "b").join(b, "b").join(a, "a").withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return both.where(F.col("common") * 100 >= union * percent).select("a", "b")


def _linked_in_block(percent: int):
    """Links that join all similar rows of a block which are in different groups so far."""

    def run(block: pa.Table) -> pa.Table:
        ids, group = (block.column(c).to_numpy().copy() for c in ("first_id", "component"))
        sets = block.column("shingles").combine_chunks()
        size = sets.value_lengths().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(ids)), size)
        _, token, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # A shingle of one row is common to no pair.
        row, token = row[times[token] > 1], token[times[token] > 1]
        bounds = np.searchsorted(row, np.arange(len(ids) + 1))
        # The row most like all others first: if it joins them, little is left.
        order = np.argsort(-np.bincount(row, times[token], len(ids)) / size, kind="stable")
        has, pairs = np.zeros(len(times), bool), []
        for i in order:
            # Whoever is outside the first row's group meets the rows inside.
            if i != order[0] and group[i] == group[order[0]]:
                continue
            other = (group != group[i]) & (size * 100 >= size[i] * percent) & (size[i] * 100 >= size * percent)
            if not other.any():
                continue
            own = token[bounds[i] : bounds[i + 1]]
            has[own] = True
            before = np.concatenate([[0], np.cumsum(has[token], dtype=np.int64)])[bounds]
            has[own] = False
            common = np.diff(before)
            linked = np.flatnonzero(other & (common * 100 >= (size + size[i] - common) * percent))
            if len(linked):
                pairs.append(np.stack([np.full(len(linked), ids[i]), ids[linked]]))
                group[np.isin(group, group[linked])] = group[i]
        found = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
        return pa.table({"a": found[0], "b": found[1]})

    return run


def _links_in_runs(runs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between rows of equal prefix that are still in different groups.

    Compares all such rows of a run, block against block.
    """
    run = ["o", "prefix"]
    rows = runs.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").withColumn("component", F.coalesce("component", "first_id"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    mixed = rows.groupBy(*run).agg(blocks.alias("blocks"), F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    rows = join_keys(rows, stored(mixed.select(*run, "blocks"), "mixed-runs"), run, "inner")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("own <> other or blocks = 1")
    rows = rows.select(*run, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "first_id", "component")
    rows = rows.join(sets.withColumnRenamed("doc_id", "first_id"), "first_id")
    return rows.groupBy(*run, "i", "j").applyInArrow(_linked_in_block(percent), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles are similar.

    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100.  Words
    are runs without white space, with A-Z lower-cased; a text with fewer
    words is one shingle.  Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links)
    and ``kept`` (whether that is the document itself).

    Documents with equal sets are handled as one.  The others are sorted by
    each of ``ORDERS`` MinHash signatures.  First each is held against the
    smallest document with which it shares the start of a signature, in most
    orders the same one; a group of copies forms at about one comparison each.
    Then rows next to each other that share a prefix, and still lie in
    different groups, are candidates; where many share a short one, the nearest
    rows are those that share a longer one.  Last, in runs of equal prefix with
    more rows than neighbours, all rows that are still in different groups are
    compared.  This costs the square of a run's rows only where many documents
    are alike but not similar enough to be linked.  Every link is confirmed on
    the full sets.

    Null and empty texts have no shingle and form groups of their own.  Rows
    with a null ``doc_id`` are returned with a null group and not kept.  Rows
    that repeat a ``doc_id`` are returned each, in the group of their own text.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(linkable.groupBy("set_a", "set_b", "n_shingles").agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("first_id")), "classes")

    order = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("o")
    prefixes = classes.select("first_id", "n_shingles", "signature", order).select(
        F.col("o").cast("long"), F.shiftright(F.get("signature", F.col("o") * 2), 16 * (4 - LEAST_PREFIX)).alias("prefix"), "first_id", "n_shingles"
    )
    keys = ["o", "prefix", "first_id"]
    heads = prefixes.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_run_heads, "a long, b long")
    heads = stored(heads.groupBy("a", "b").agg(F.count("*").alias("orders")), "run-heads")
    # Runs in which not all rows are neighbours.
    long = stored(prefixes.groupBy("o", "prefix").agg(F.count("*").alias("n")).where(F.col("n") > NEIGHBOURS + 1).select("o", "prefix"), "long-runs")
    runs = stored(join_keys(prefixes, long, ["o", "prefix"], "inner"), "run-rows")

    involved = stored(heads.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "involved")
    sets = stored(join_keys(docs, involved, "doc_id", "left_semi").mapInArrow(_shingle_sets(shingle_words), "doc_id long, shingles array<long>"), "shingle-sets")
    best = heads.where("a < b").groupBy("b").agg(F.max_by("a", F.struct("orders", -F.col("a"))).alias("a")).select("a", "b")
    links = stored(_confirmed(best, sets, percent), "confirmed")

    grouped = classes.join(components(links).withColumnRenamed("node", "first_id"), "first_id", "left")
    sorted_rows = grouped.select("first_id", F.coalesce("component", "first_id").alias("component"), "signature", order).select(
        F.col("o").cast("long"), F.get("signature", F.col("o") * 2).alias("high"), F.get("signature", F.col("o") * 2 + 1).alias("low"), "first_id", "component"
    )
    keys = ["o", "high", "low", "first_id"]
    candidates = sorted_rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_prefix_neighbours, "a long, b long")
    links = stored(links.union(_confirmed(stored(candidates.distinct(), "candidates"), sets, percent)), "confirmed")
    groups = stored(components(links), "document-groups")
    more = stored(_links_in_runs(runs, groups, sets, percent), "run-links")
    if not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    found = (
        signed.drop("signature").join(classes.drop("signature"), ["set_a", "set_b", "n_shingles"], "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")))
    )
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
