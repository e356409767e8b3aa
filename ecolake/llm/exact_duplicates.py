"""Exact copies of texts, with frequent ones settled apart from the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecolake.llm.storage import stored

# Counters of the Misra-Gries summary: a text that makes up more than about one
# in so many rows is found for certain.
COUNTERS = 4096
# Frequent texts that are sent to all tasks, at most.
FREQUENT = 1000
# Tasks that merge summaries before one merges theirs.
MERGERS = 64


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, null counting as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """The most frequent values of a whole-number column, ``FREQUENT`` at most, once each."""
    parts = rows.groupBy((F.spark_partition_id() % MERGERS).alias("part")).agg(F.expr(f"approx_top_k_accumulate({key}, {COUNTERS})").alias("summary"))
    # Grouped, as there is no summary of no rows.
    merged = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {COUNTERS}), {FREQUENT})").alias("found"))
    return merged.select(F.explode("found").alias("found")).where("found.count > 1").select(F.col("found.item").alias(key))


def _winners(rows: DataFrame) -> DataFrame:
    """Rows, exact number and chosen row of each frequent digest."""
    found = F.broadcast(stored(frequent_keys(rows, "key"), "frequent-keys"))
    return stored(rows.join(found, "key").groupBy("digest").agg(F.count("*").alias("group_size"), F.max("at").alias("best")), "frequent-texts")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows of ``docs`` whose texts are identical; null counts as empty.

    Returns one row per row: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of
    the group, whose row stays), ``group_size``, ``kept`` (true for exactly one
    row of a group, repeated ids included) and ``digest``.

    A Misra-Gries summary names the most frequent digests.  Their groups are
    counted in full, with partial sums in each task, and the few results are
    sent to all tasks, so the copies of a frequent text are never gathered.
    Only the other digests, all of small groups, are shuffled.  A null
    ``doc_id`` counts as smaller than any other.  Other columns are ignored.
    """
    rows = docs.select("doc_id", digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("place"))
    # Stored, so that every later read sees the same places.
    rows = stored(rows.select("digest", F.xxhash64("digest").alias("key"), F.struct("doc_id", "place").alias("at")), "digests")
    winners = F.broadcast(_winners(rows))
    group = Window.partitionBy("digest")
    rest = rows.join(winners, "digest", "left_anti").select("digest", "at", F.count("*").over(group).alias("group_size"), F.max("at").over(group).alias("best"))
    found = rows.join(winners, "digest").select("digest", "at", "group_size", "best").union(rest)
    return found.select(F.col("at.doc_id").alias("doc_id"), F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("at.place") == F.col("best.place")).alias("kept"), "digest")


def without_copies(docs: DataFrame) -> DataFrame:
    """Keep one whole row of each text, the one with the largest ``doc_id``.

    Copies of frequent texts are dropped where they are read; the rest is
    reduced by an ordinary aggregation.  Of rows that repeat a ``doc_id`` and
    its text, any one stays.  All columns are kept.
    """
    rows = docs.select(F.struct("*").alias("row"), digest(F.col("text")).alias("digest"))
    narrow = rows.select("digest", F.xxhash64("digest").alias("key"), F.struct("row.doc_id").alias("at"))
    winners = F.broadcast(_winners(narrow).select("digest", "best"))
    left = rows.join(winners, "digest", "left").where(F.col("best").isNull() | F.col("row.doc_id").eqNullSafe(F.col("best.doc_id")))
    one = left.groupBy("digest").agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    return one.select("row.*")
