"""Each operator over the landed tables, with production settings."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolake.llm import bpe, collocations, embedding_dedup, exact_duplicates, fingerprints, line_dedup, mixture, near_duplicates, pseudonyms, quality, sharding, token_counts, token_files
from ecolake.llm.numbering import numbered
from ecolake.llm.storage import stored
from ecolake.settings import work_root

WORD_TOKENIZER = "word_bpe_49k.json"
GOOD_SCORE = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; return the count and digests of both."""
    path = tokenizer_path()
    done = bpe.decode(bpe.encode(table(spark, sf_dir, "documents"), path), path)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, sf_dir, "documents"), shingle_words=4, percent=80)


def held_out() -> F.Column:
    """A fifth of all documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_weights(spark: SparkSession, sf_dir: str, docs: DataFrame):
    """Learn quality from labelled documents that are not held out."""
    labels = table(spark, sf_dir, "labels").where("quality is not null").where(~held_out())
    # As many ids as examples are used, so the broadcast is bounded.
    chosen = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id")).limit(quality.MAX_EXAMPLES)
    return quality.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on the labels."""
    docs = table(spark, sf_dir, "documents")
    scored = quality.score(docs.select("doc_id", "text"), quality_weights(spark, sf_dir, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def token_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and check sum them."""
    path = f"{work_root(spark)}/ecolake/llm/tokens-{uuid.uuid4().hex}"
    token_files.write_token_table(table(spark, sf_dir, "documents"), path, tokenizer_path(), end_id=1)
    return token_files.read_token_table(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, sf_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.shuffled_shards(docs, 24, "doc_id", "size", "text_crc32", seed=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal values replaced, and whether any was.

    The secret key is the session's setting ``spark.ecolake.pseudonymKey``.
    Without it a random key is used once, so that nobody can reverse the
    pseudonyms, and those of different runs cannot be linked.
    """
    key = spark.conf.get("spark.ecolake.pseudonymKey", None) or secrets.token_hex(32)
    text = pseudonyms.pseudonymised(F.col("text"), key)
    docs = table(spark, sf_dir, "documents").select("doc_id", F.col("text").alias("before"), text.alias("text"))
    return docs.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("before"))).alias("changed"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors of equal label at a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicate_vectors(table(spark, sf_dir, "embeddings"))


# Target weights: English gets half, the other languages share the rest, long
# and short documents and the sources of a language count the same.
LANGUAGE_WEIGHTS = {(form, "en"): 3.0 for form in ("long", "short")}
LONG_CHARS = 4_000


def mixture_levels(docs: DataFrame, *kept: F.Column) -> DataFrame:
    """``kept`` with ``id``, ``form``, ``lang``, ``source`` and ``tokens`` of each document.

    ``form``, long or short, serves as a domain above the language.
    """
    form = F.when(F.length("text") >= LONG_CHARS, "long").otherwise("short")
    key = token_counts.text_key(F.col("text")).alias("text_key")
    levels = docs.select(*kept, F.col("doc_id").alias("id"), form.alias("form"), "lang", "source", key)
    return token_counts.with_tokens(levels, docs, tokenizer_path())


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Half the corpus in tokens, with languages and sources at target weights.

    Scarce sources repeat up to four times.
    """
    docs = stored(mixture_levels(table(spark, sf_dir, "documents")), "document-tokens")
    chosen = mixture.mixed(docs, ["form", "lang", "source"], LANGUAGE_WEIGHTS, 0.5, F.col("tokens"), "id", epochs=4, seed=10)
    return chosen.withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document, an edited copy of it and its neighbour.

    The copy has its last quarter replaced by the start of the next document in
    ascending ``doc_id`` (after the last: the first).  Measures how well
    fingerprints hold against edits and tell documents apart.  Rows with a null
    ``doc_id`` have no next document; rows that repeat one share theirs.
    """
    docs = table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    slots = fingerprints.lexicon(docs)
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 4)).alias("quarter"))
    places = numbered(ids, "doc_id", name="place")
    n = places.count()
    following = places.select(F.pmod(F.col("place") - 1, F.lit(n)).alias("place"), F.col("doc_id").alias("next_id"))
    following = places.join(following, "place").select(F.col("doc_id").alias("before"), "next_id", F.col("quarter").cast("int").alias("quarter"))
    # Dealt out once, for both joins.
    known = docs.where("doc_id is not null").repartition("doc_id")
    heads = known.join(following, known["doc_id"] == following["next_id"]).select("before", "next_id", F.substring("text", F.lit(1), F.col("quarter")).alias("head"))
    heads = heads.groupBy("before").agg(F.min("next_id").alias("next_id"), F.min("head").alias("head"))
    both = known.join(heads, known["doc_id"] == heads["before"], "left").drop("before")
    both = both.unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - quarter), F.coalesce(F.substring("head", F.lit(1), quarter), F.lit("")))
    done = both.select("doc_id", "next_id", length.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    done = done.select(
        "doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("text"), slots).alias("fingerprint"), fingerprints.fingerprint(F.col("edited"), slots).alias("edited_fingerprint"),
    )
    done = stored(done, "fingerprints")
    after = done.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return done.join(after, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def strongest_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of every language."""
    return collocations.collocations(table(spark, sf_dir, "documents").select("text", "lang"))


def identical_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of identical texts."""
    groups = exact_duplicates.exact_duplicates(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
