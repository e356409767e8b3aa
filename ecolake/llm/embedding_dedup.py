"""Near-duplicate embeddings, found next to each other in random orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolake.llm.components import components
from ecolake.llm.storage import join_keys, stored

# Vectors before it that each one is compared with in an order.
WINDOW = 1024
# Orders of a round; rounds go on until one joins no more groups.
PASSES = 4
SIGNS = 48
# Vectors of a group that are counted against each other at once, about.
BLOCK = 1024
# Rows of a block compared at once: bounds a Python worker's memory.
ROWS = 512


def _unit(vectors: pd.Series) -> np.ndarray:
    return _scaled(np.stack(vectors.to_numpy()))


def _rows(vectors: pa.Array, size: int) -> np.ndarray:
    return _scaled(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


def _scaled(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    # By the largest component first, so that no square overflows or vanishes.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(cosine: float):
    """Links between two blocks, or within one: how many each vector has, and the smallest id it reaches by them."""

    def run(pair: pd.DataFrame) -> pd.DataFrame:
        i, j = pair["i"].iloc[0], pair["j"].iloc[0]
        x, ids, own, copies = _unit(pair["embedding"]), *(pair[c].to_numpy() for c in ("id", "own", "copies"))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        group, n = ids.copy(), np.zeros(len(ids), np.int64)
        for at in range(0, len(left), ROWS):
            part = left[at : at + ROWS]
            linked = x[part] @ x[right].T >= cosine
            if i == j:
                linked[np.arange(len(part)), at + np.arange(len(part))] = False
            some = linked.any(axis=1)
            part, linked = part[some], linked[some]
            n[part] += linked @ copies[right]
            if i != j:
                n[right] += copies[part] @ linked
            for row, near in zip(part, linked):
                joined = group[right[near]]
                if (joined != group[row]).any():
                    joined = np.append(joined, group[row])
                    group[np.isin(group, joined)] = joined.min()
        return pd.DataFrame({"id": ids, "least": group, "n": n})[n > 0]

    return run


def _stretches(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the runs of equal values."""
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return zip(cuts, cuts[1:]) if len(values) else iter(())


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum and number of a task's unit vectors of each kind: (``kind``, ``total``, ``n``)."""
    found: dict[int, list] = {}
    for batch in batches:
        kinds = np.asarray(batch.column(0))
        order = np.argsort(kinds, kind="stable")
        vectors = batch.column(1).take(pa.array(order))
        for a, b in _stretches(kinds[order]):
            x = _rows(vectors.slice(a, b - a), len(vectors[a]))
            total = found.setdefault(int(kinds[order[a]]), [np.zeros(x.shape[1]), 0])
            total[0] += x.sum(axis=0)
            total[1] += len(x)
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array([t.tolist() for t, _ in found.values()], pa.list_(pa.float64())), pa.array([n for _, n in found.values()], pa.int64())], names=["kind", "total", "n"])


def _codes(turn: int):
    """Signs of random projections of vectors less their kind's mean, as one sortable number per order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = (1 << np.arange(SIGNS, dtype=np.int64))[::-1]
        for batch in batches:
            sizes, codes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False), np.zeros((batch.num_rows, PASSES), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                if size not in planes:
                    planes[size] = np.random.RandomState([turn, size]).standard_normal((size, PASSES * SIGNS))
                at = pa.array(own)
                means = batch.column(2).take(at).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                signs = (_rows(batch.column(1).take(at), size) - means) @ planes[size] > 0
                codes[own] = signs.reshape(-1, PASSES, SIGNS) @ powers
            places = pa.array(np.arange(0, codes.size + 1, PASSES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(places, pa.array(codes.reshape(-1)))], names=["id", "codes"])

    return run


def _window_links(cosine: float, window: int):
    """Links that join groups, from one stretch of sorted vectors: (``a``, ``b``), both groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x, group = None, None, None
        for batch in batches:
            kinds, groups, found = np.asarray(batch.column(0)), np.asarray(batch.column(1)), []
            for a, b in _stretches(kinds):
                vectors = batch.column(2).slice(a, b - a)
                new, own = _rows(vectors, len(vectors[0])), groups[a:b]
                before = len(x) if kinds[a] == last else 0
                x, group = (np.concatenate([x, new]), np.concatenate([group, own])) if before else (new, own.copy())
                last = kinds[a]
                for at in range(before, len(x), ROWS):
                    end, start = min(at + ROWS, len(x)), max(0, at - window)
                    near = x[at:end] @ x[start:end].T >= cosine
                    near &= group[at:end, None] != group[None, start:end]
                    for i in np.flatnonzero(near.any(axis=1)):
                        joined = np.unique(np.append(group[start:end][near[i]], group[at + i]))
                        if len(joined) > 1:
                            found.append(np.stack([np.full(len(joined) - 1, joined[0]), joined[1:]]))
                            group[np.isin(group, joined)] = joined[0]
                x, group = x[-window:], group[-window:]
            pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return run


def vector_groups(vectors: DataFrame, cosine: float, window: int = WINDOW) -> DataFrame:
    """Groups of linked vectors, as (``node``, ``component``).

    ``vectors`` has ``id``, ``kind`` and ``embedding``; only vectors of equal
    kind are compared.  They are sorted by the signs of random projections, and
    each is compared with the ``window`` ones before it.  The mean of its kind
    is taken off first, so that vectors of similar direction spread as well.
    After each round of orders the links found are united; the rounds end when
    one joins no more groups.  The work is linear in the number of vectors.
    """
    sums = vectors.select("kind", "embedding").mapInArrow(_sums, "kind long, total array<double>, n long")
    add = lambda a, b: F.when(F.size(a) == 0, b).otherwise(F.zip_with(a, b, lambda x, y: x + y))
    totals = sums.groupBy("kind").agg(F.aggregate(F.collect_list("total"), F.array().cast("array<double>"), add).alias("total"), F.sum("n").alias("n"))
    means = stored(totals.select("kind", F.transform("total", lambda x: x / F.col("n")).alias("mean")), "vector-means")
    groups, links, turn = None, None, 0
    while True:
        codes = join_keys(vectors.select("id", "kind", "embedding"), means, "kind", "inner").select("id", "embedding", "mean").mapInArrow(_codes(turn), "id long, codes array<long>")
        if groups is not None:
            codes = codes.join(groups.withColumnRenamed("node", "id"), "id", "left")
        group = F.coalesce("component", "id") if groups is not None else F.col("id")
        orders = codes.select("id", group.alias("component"), F.posexplode("codes").alias("pass", "code"))
        rows = vectors.select("id", "kind", "embedding").join(orders, "id").select(F.xxhash64("kind", "pass").alias("kind"), "component", "embedding", "code", "id")
        order = ["kind", "code", "id"]
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("kind", "component", "embedding")
        more = stored(rows.mapInArrow(_window_links(cosine, window), "a long, b long").distinct(), "vector-links")
        if groups is not None and more.isEmpty():
            return groups
        links = more if links is None else links.union(more)
        groups, turn = stored(components(links), "vector-groups"), turn + 1


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.93, window: int = WINDOW, exact: bool = False) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per row of ``embeddings``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable
    by links) and ``kept`` (whether that is the vector itself).

    Equal vectors are handled as one.  Groups are found by sorted passes (see
    ``vector_groups``); then the links within each group are counted in full,
    block against block.  A pair is missed only if no order brings it, or a
    chain of links between the two, into one window.  ``exact`` compares all
    vectors of a label instead, at the square of their number.

    Vectors that are null, zero, or hold null or non-finite components, and
    those with a null label or ``vec_id``, link with nothing; vectors of
    different lengths don't either.  All rows that repeat a ``vec_id`` are
    returned; if their vectors differ, one is compared and the others link with
    nothing.  Other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    equal = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    # The smallest id may repeat; the hash keeps its vectors apart.
    one = equal.groupBy("id").agg(F.min(F.struct("label", "embedding", "copies")).alias("v"))
    vectors = stored(one.select("id", "v.*", F.size("v.embedding").alias("size")), "vectors")

    vectors = vectors.withColumn("kind", F.xxhash64("label", "size"))
    if exact:
        members = vectors.withColumn("group", F.col("kind"))
    else:
        found = vector_groups(vectors, cosine, window)
        members = vectors.join(found.select(F.col("node").alias("id"), F.col("component").alias("group")), "id")
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "copies", "embedding")
    links = stored(members.groupBy("group", "i", "j").applyInPandas(_links(cosine), "id long, least long, n long"), "vector-links")
    groups = stored(components(links.select(F.col("least").alias("a"), F.col("id").alias("b"))), "vector-groups") if exact else found
    counted = links.groupBy("id").agg(F.sum("n").alias("n"))
    classes = vectors.select("label", "embedding", "id", "copies").join(groups, F.col("id") == F.col("node"), "left").join(counted, "id", "left")
    result = rows.join(classes.withColumn("usable", F.lit(True)), ["usable", "label", "embedding"], "left")
    result = result.withColumn("component_id", F.coalesce("component", "id", "vec_id"))
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("n", F.lit(0))
    return result.select("vec_id", n_links.cast("long").alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
