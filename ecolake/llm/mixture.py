"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a leaf whose order is looked at one by one, about.
ROWS_PER_BIN = 2_000


def budgets(sizes: Mapping[tuple, int], weights: Mapping[tuple, float], total: float) -> dict[tuple, float]:
    """Share ``total`` tokens among the leaves of a tree.

    ``sizes`` has the most tokens that each leaf can give, by its path;
    ``weights`` the weight of any node by its path, 1 where absent.  At every
    node the children share by weight; what one cannot give goes to its
    siblings, and only what all of them together cannot give to the siblings of
    their parent.
    """
    out: dict[tuple, float] = {}

    def share(path: tuple, leaves: dict[tuple, int], amount: float) -> None:
        if len(leaves) == 1 and path in leaves:
            out[path] = amount
            return
        children: dict[tuple, dict[tuple, int]] = {}
        for leaf, size in leaves.items():
            children.setdefault(leaf[: len(path) + 1], {})[leaf] = size
        open_, given = dict.fromkeys(children), dict.fromkeys(children, 0.0)
        while open_:
            weight = sum(weights.get(c, 1.0) for c in open_)
            part = {c: amount * weights.get(c, 1.0) / weight if weight else 0.0 for c in open_}
            full = [c for c in open_ if part[c] >= sum(children[c].values())]
            for c in full or list(open_):
                given[c] = min(part[c], float(sum(children[c].values())))
                open_.pop(c)
                amount -= given[c]
        for c, own in children.items():
            share(c, own, given[c])

    if sizes:
        share((), dict(sizes), min(total, float(sum(sizes.values()))))
    return out


def mixed(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], share: float, tokens: Column, key: str = "doc_id", epochs: int = 1, seed: int = 0) -> DataFrame:
    """Choose documents so that the nodes of a tree get their target weights.

    ``levels`` names the columns of the tree from the root, a null being a
    value of its own; ``weights`` is as in ``budgets``.  The result holds about
    ``share`` times the tokens of ``docs``, and no document more than
    ``epochs`` times.  In every epoch a leaf's documents have an order of their
    own, by a hash of ``seed``, epoch and ``key``; the leaf gives whole epochs
    and then the first documents of the next, up to the one that comes closest
    to its budget.  Rows with equal ``key`` are taken together.  Documents
    without tokens come once at most.

    One row per leaf is gathered on the driver, so ``levels`` should name
    sources, not single web sites.

    Returns all columns and ``epoch``, from 1, which replaces one of that name.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    rows = docs.select(*[F.col(c).cast("string").alias(n) for c, n in zip(levels, names)], F.col(key).alias("key"), F.greatest(tokens, F.lit(0)).cast("long").alias("tokens"))
    # One row per leaf: a list of sources, not of documents.
    leaves = {tuple(r[:-2]): (r["tokens"] or 0, r["n"]) for r in rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).collect()}
    sizes = {leaf: size * epochs for leaf, (size, _) in leaves.items()}
    given = budgets(sizes, weights, share * sum(size for size, _ in leaves.values()))
    plan = []
    for leaf, (size, n) in leaves.items():
        whole = min(int(given[leaf] // size), epochs) if size else 1
        plan.append((*leaf, whole, int(given[leaf]) - whole * size, n // ROWS_PER_BIN + 1))
    spark = docs.sparkSession
    schema = ", ".join(f"{n} string" for n in names) + ", whole int, rest long, bins long"
    plan = F.broadcast(spark.createDataFrame(plan, schema).select(F.struct(*names).alias("leaf"), "whole", "rest", "bins"))

    order = F.xxhash64(F.lit(seed), F.col("whole") + 1, F.col("key"))
    bin_ = F.floor(F.shiftrightunsigned("order", 32) / float(1 << 32) * F.col("bins"))
    partial = rows.select(F.struct(*names).alias("leaf"), "key", "tokens").join(plan, "leaf").where("rest > 0").withColumn("order", order).withColumn("bin", bin_)
    before = Window.partitionBy("leaf").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = partial.groupBy("leaf", "bin", "rest").agg(F.sum("tokens").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # The bin in which a leaf's budget ends, and how much is left for it.
    last = bins.where("before <= rest and before + n > rest").select("leaf", "bin", "before")
    unsigned = F.shiftrightunsigned("order", 1)
    so_far = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    edge = partial.join(F.broadcast(last), ["leaf", "bin"]).withColumn("order", unsigned).withColumn("so_far", so_far + F.col("before"))
    # A document goes in if at least half of it fits.
    edge = edge.groupBy("leaf", "bin").agg(F.max(F.when(F.col("so_far") * 2 - F.col("tokens") <= F.col("rest") * 2, F.col("order"))).alias("last_order"))

    leaf = F.struct(*[F.col(f"row.`{c}`").cast("string").alias(n) for c, n in zip(levels, names)])
    all_rows = docs.select(F.struct("*").alias("row"), (tokens > 0).alias("counts")).withColumn("leaf", leaf).join(plan, "leaf").join(F.broadcast(edge.select("leaf", F.col("bin").alias("last_bin"), "last_order")), "leaf", "left")
    all_rows = all_rows.withColumn("order", F.xxhash64(F.lit(seed), F.col("whole") + 1, F.col(f"row.`{key}`"))).withColumn("bin", bin_)
    within = (F.col("bin") < F.col("last_bin")) | ((F.col("bin") == F.col("last_bin")) & (unsigned <= F.col("last_order")))
    times = F.col("whole") + F.coalesce(within, F.lit(False)).cast("int")
    times = F.when(F.col("counts"), times).otherwise(F.least(times, F.lit(1)))
    out = all_rows.where(times > 0).select("row", F.explode(F.sequence(F.lit(1), times)).alias("epoch"))
    return out.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "epoch"], "epoch")
