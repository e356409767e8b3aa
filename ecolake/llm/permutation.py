"""Keyed permutations of number ranges as column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
# Steps back into the range.  At most sqrt(n) + 1 values of the permuted range
# lie beyond n, so a walk takes one step, rarely two; at 32 it always ends for
# n up to 1,000 and with probability over 1 - 1e-40 beyond.
WALK = 32

# A pseudo-random long from a round's number and half of the value.
Keyed = Callable[[Column, Column], Column]


def seeded(seed: int) -> Keyed:
    """For shuffles: fast, not meant to withstand an attacker."""
    return lambda i, half: F.xxhash64(F.lit(seed), i, half)


def secret(key: str) -> Keyed:
    """For pseudonyms: cannot be undone without the key."""

    def keyed(i: Column, half: Column) -> Column:
        inner = F.sha2(F.concat_ws("|", F.lit(f"{key}:inner"), i.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(F.sha2(F.concat(F.lit(f"{key}:outer"), inner), 256), 1, 15), 16, 10).cast("long")

    return keyed


def feistel(value: Column, a: Column, b: Column, keyed: Keyed) -> Column:
    """Permute 0 .. a*b-1: halves in turn take on a keyed value of the other."""

    def turn(pair: Column, i: Column) -> Column:
        left = F.pmod(pair["l"] + F.pmod(keyed(i, pair["r"]), a), a)
        return F.struct(left.alias("l"), pair["r"].alias("r"))

    def turn_back(pair: Column, i: Column) -> Column:
        right = F.pmod(pair["r"] + F.pmod(keyed(-i, pair["l"]), b), b)
        return F.struct(pair["l"].alias("l"), right.alias("r"))

    # Both halves fit a double exactly, so the rounded quotient is exact too.
    rest = F.pmod(value, b).cast("long")
    start = F.struct(F.round((value - rest) / b).cast("long").alias("l"), rest.alias("r"))
    step = lambda pair, i: F.when(i % 2 == 1, turn(pair, i)).otherwise(turn_back(pair, i))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda pair: pair["l"] * b + pair["r"])


def permuted(value: Column, n: int, keyed: Keyed) -> Column:
    """Permute 0 .. n-1, whatever ``n``.

    Permutes the slightly larger range of a product a * b; a value that falls
    beyond ``n`` is permuted again until it lies within.
    """
    a = math.isqrt(max(n - 1, 0)) + 1
    network = lambda x: feistel(x, F.lit(a).cast("long"), F.lit(-(-n // a) or 1).cast("long"), keyed)
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), network(value), lambda x, _: F.when(x < n, x).otherwise(network(x)))
