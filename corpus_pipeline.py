"""From raw documents to token ids, in stages that each store their result.

``run`` applies all stages; every stage works on whatever the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolake.llm import bpe, line_dedup, mixture, near_duplicates, queries, quality
from ecolake.llm.numbering import numbered
from ecolake.llm.storage import join_keys, stored

# Tokens that the mixture keeps, as a share of those it gets.
MIXTURE_SHARE = 0.9


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.score(docs, queries.quality_weights(spark, sf_dir, docs))
    return scored.where(F.col("score") >= queries.GOOD_SCORE).select(*docs.columns)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """Each row as (``place``, ``text``, ``row``), by ascending ``doc_id``, nulls last.

    Tells rows apart whose ``doc_id`` is null or repeats.  The places are
    stored, so every later read sees the same ones.
    """
    order = [F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")]
    rows = docs.select(*order, "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    return numbered(rows, "no_id", "doc_id", "hash", name="place").select("place", "text", "row")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one, and documents of nothing else."""
    done = line_dedup.without_repeated_lines(numbered_rows(docs).withColumnRenamed("place", "doc_id"))
    left = done.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    left = left.select("text", "row.*")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def single_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates."""
    rows = numbered_rows(docs)
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("place").alias("doc_id"), "text"))
    copies = stored(groups.where("not kept").select(F.col("doc_id").alias("place")), "copies")
    return join_keys(rows, copies, "place", "left_anti").select("text", "row.*").select(*docs.columns)


def weighted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring languages and sources closer to their target weights."""
    levels = queries.mixture_levels(docs, F.struct(*docs.columns).alias("row"))
    chosen = mixture.mixed(levels, ["form", "lang", "source"], queries.LANGUAGE_WEIGHTS, MIXTURE_SHARE, F.col("tokens"), "id")
    return chosen.select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id``, ``n_tokens`` and ``ids``."""
    return bpe.encode(docs, queries.tokenizer_path()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_documents),
    ("line_dedup", new_lines),
    ("near_duplicates", single_documents),
    ("mixture", weighted_documents),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
