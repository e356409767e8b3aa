"""Equi-joins on key lists, with the null handling the school sources need.

A key is ``(left column, right column, blank)``.  With ``blank`` the two sides
are compared through ``coalesce(x, '')`` so that null matches ''; otherwise a
null key never matches.  All joins are plain equi-joins: Spark picks
broadcast-hash or sort-merge from runtime sizes (adaptive execution), and
splits skewed partitions of left-outer, inner, semi and anti joins.

Skew that adaptive execution cannot measure (a key small in bytes whose
rows multiply after the join) is handled here: rows are joined to counts of
their matches, and repeated afterwards in bounded chunks that are dealt out by a
hash, so even the copies of one row are made by several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecolake.functions import blank_if_null

Key = tuple[str, str, bool]


def _key_cols(df: DataFrame, keys: Sequence[Key], side: int, prefix: str) -> list[Column]:
    out = []
    for i, key in enumerate(keys):
        name = key[side]
        c = blank_if_null(F.col(name)) if key[2] else F.col(name)
        out.append(c.alias(f"{prefix}{i}"))
    return out


def _cond(keys: Sequence[Key]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"_lk{i}") == F.col(f"_rk{i}") for i in range(len(keys))])


def _keyed(left: DataFrame, right: DataFrame, keys: Sequence[Key]) -> tuple[DataFrame, DataFrame]:
    lk = left.select("*", *_key_cols(left, keys, 0, "_lk"))
    rk = right.select("*", *_key_cols(right, keys, 1, "_rk"))
    return lk, rk


def outer_join(left: DataFrame, right: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Full outer join on ``keys``: every pair, plus unmatched rows of each side.

    Right rows that are equal in all columns are joined once, with their
    number, and repeated afterwards (see ``expand_rows``), so a key with very
    many equal partners costs the join one row.  Written as a left outer join
    plus the right rows with no partner (an anti join); adaptive execution can
    split a large left partition of the first, which it cannot do for a single
    full outer join.  Column names of the two sides must be distinct.
    """
    counted = right.groupBy(*[F.col(f"`{c}`") for c in right.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    lk, rk = _keyed(left, counted, keys)
    lnames = [f"_lk{i}" for i in range(len(keys))]
    # Distinct left keys: repeats of a hot key collapse map-side before the shuffle.
    right_only = rk.join(lk.select(*lnames).distinct(), _cond(keys), "left_anti")
    cols = [*left.columns, *right.columns]
    rows = lk.join(rk, _cond(keys), "left").select(*cols, "_copies")
    rows = rows.unionByName(right_only.select(*right.columns, "_copies"), allowMissingColumns=True)
    return expand_rows(rows, "_copies").select(*cols)


def match_counts(right: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Number of right rows per key value (``_m``), keyed by ``_rk0..``.

    One row per distinct key: this aggregate is what a one-sided join needs
    from the right side, and it is combined map-side before the shuffle.
    """
    rk = right.select(*_key_cols(right, keys, 1, "_rk"))
    return rk.groupBy(*rk.columns).agg(F.count(F.lit(1)).alias("_m"))


# Largest array built to repeat a row; a larger match count is expanded in
# chunks of this size, so memory per row stays bounded however hot its key.
REPEAT_CHUNK = 1 << 16

def expand_rows(df: DataFrame, times: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row repeated ``max(1, times)`` times; the ``times`` column is dropped.

    The repetition is cut into chunks of at most ``chunk`` copies.  A row with
    a large count is small in bytes but expands many times over, which adaptive
    execution cannot see, so the chunks are first dealt out by a hash of row
    and chunk number (deterministic, so a retried task sees the same rows):
    even the copies of a single row are made by several tasks.
    """
    cols = [c for c in df.columns if c != times]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = F.greatest(F.coalesce(F.col(times), F.lit(1)), F.lit(1))
    last = F.ceil(t / F.lit(chunk)).cast("int") - 1
    chunks = df.select(*cols, t.alias("_t"), F.explode(F.sequence(F.lit(0), last)).alias("_c"))
    chunks = chunks.repartition(n, F.xxhash64(*[F.col(f"`{c}`") for c in cols], "_c"))
    size = F.least(F.lit(chunk).cast("long"), F.col("_t") - F.col("_c") * F.lit(chunk)).cast("int")
    return chunks.select(*cols, F.explode(F.array_repeat(F.lit(0), size)).alias("_rep")).drop("_rep")


def replicate_by_matches(left: DataFrame, right: DataFrame, keys: Sequence[Key], chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each left row repeated ``max(1, m)`` times, ``m`` its number of right matches.

    Equal, as a bag, to the left columns of a left outer join, but the join
    itself is many-to-one (left rows against per-key counts, combined
    map-side), so a key with many partners never builds its pairs inside
    the join.  The rows are then repeated by ``expand_rows``.
    """
    return expand_rows(matches_per_row(left, right, keys), "m", chunk)


def matches_per_row(left: DataFrame, right: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Left rows with ``m``, their number of right matches (0 when none)."""
    lk = left.select("*", *_key_cols(left, keys, 0, "_lk"))
    joined = lk.join(match_counts(right, keys), _cond(keys), "left")
    return joined.select(*left.columns, F.coalesce(F.col("_m"), F.lit(0)).alias("m"))


def unmatched_rows(probe: DataFrame, other: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Rows of ``probe`` with no partner in ``other`` (keys given probe-first)."""
    pk = probe.select("*", *_key_cols(probe, keys, 0, "_lk"))
    ok = other.select(*_key_cols(other, keys, 1, "_rk")).distinct()
    return pk.join(ok, _cond(keys), "left_anti").select(*probe.columns)


def join_dimension(df: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on same-named columns; keys appear once, first."""
    return df.join(dim, list(keys), "inner")


def star_join(df: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Join ``df`` to each ``(dimension, keys)`` in turn."""
    return reduce(lambda acc, d: join_dimension(acc, d[0], d[1]), dims, df)
