"""How many tokens each text has, counted with joins instead of encoding it.

Every distinct word is cut into tokens once; the texts then add up their words.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecolake.llm.bpe import LOWER_CASE_WORDS, printable_bytes, tokenizer
from ecolake.llm.storage import BROADCAST_BYTES, join_keys, memory_bytes, stored

# Letters in a row, signs in a row, contractions and single digits are encoded apart.
PIECE = "(?U)" + LOWER_CASE_WORDS[1]["pretokenizers"][0]["pattern"]["Regex"]

# Distinct words that a task cuts into tokens, about; bounds its memory.
WORDS_PER_TASK = 25_000


@lru_cache(maxsize=2)
def merges(path: str) -> list[tuple[bytearray, int, int, str]]:
    """The pairs that a tokenizer merges: ``token``, ``rank`` (their order), ``left`` and ``shape``.

    Tokens are bytes; a space marks the end of a piece, and joins the last byte
    before all other merges.  ``left`` is the length of the pair's first part,
    ``shape`` has a 1 where the parts start and where the next token does.

    Raises ValueError for tokenizers that prepare texts in another way, or
    merge a token before it can exist.
    """
    settings = json.loads(tokenizer(path).to_str())
    model = settings["model"]
    if (settings["normalizer"], settings["pre_tokenizer"]) != LOWER_CASE_WORDS or not model["end_of_word_suffix"]:
        raise ValueError(f"{path}: not a tokenizer for lower-case words")
    back = {written: byte for byte, written in printable_bytes().items()}
    suffix = model["end_of_word_suffix"]

    def as_bytes(token: str) -> bytes:
        return bytes(back.get(c, ord(c)) for c in token.removesuffix(suffix)) + b" " * token.endswith(suffix)

    pairs = [(bytes([byte]), b" ") for byte in range(256)] + [(as_bytes(a), as_bytes(b)) for a, b in model["merges"]]
    ranks = {a + b: rank for rank, (a, b) in enumerate(pairs)}
    if len(ranks) < len(pairs) or any(ranks.get(part, -1) >= rank for rank, pair in enumerate(pairs) for part in pair):
        raise ValueError(f"{path}: merges out of order")
    return [(bytearray(a + b), rank, len(a), "1".ljust(len(a), "0") + "1".ljust(len(b), "0") + "1") for rank, (a, b) in enumerate(pairs)]


def _words(text: Column) -> Column:
    return F.split(F.replace(F.lower(text), F.lit("\n"), F.lit(" ")), " ")


def word_tokens(words: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``tokens`` to rows of distinct lower-case words (``word``, ``n``).

    Finds all places in a word where a merge could apply, and applies them in
    the tokenizer's order.  A merged token only takes part in later merges, so
    one pass gives what the tokenizer gives.  Words without tokens are left out.
    """
    known = merges(tokenizer_path)
    longest = max(len(token) for token, *_ in known)
    pairs = words.sparkSession.createDataFrame(known, "token binary, rank int, left int, shape string")
    special = "|".join(re.escape(t.content) for t in tokenizer(tokenizer_path).get_added_tokens_decoder().values())
    # A special token counts as one, like a digit.
    plain = F.regexp_replace("word", special, "0") if special else F.col("word")
    pieces = F.transform(F.regexp_extract_all(plain, F.lit(PIECE), F.lit(0)), lambda piece: F.concat(piece, F.lit(" ")))
    written = words.select("word", "n", F.array_join(pieces, "").cast("binary").alias("written")).withColumn("size", F.length("written"))
    # A filter instead of the condition would be applied before words are counted, to each repeat.
    starts = written.select("*", F.explode(F.when(F.col("size") > 0, F.sequence(F.lit(1), F.col("size") - 1))).alias("start"))
    spans = starts.select("*", F.explode(F.sequence(F.lit(2), F.least(F.lit(longest), F.col("size") - F.col("start") + 1))).alias("length"))
    spans = spans.select("word", "n", "size", "start", F.substring("written", F.col("start"), F.col("length")).alias("token"))
    # Whole numbers are looked up much faster than bytes, which are only compared where those agree.
    pairs = pairs.select(F.xxhash64("token").alias("hash"), F.col("token").alias("known"), "rank", "left", "shape")
    same = F.col("token").startswith(F.col("known")) & F.col("known").startswith(F.col("token"))
    found = spans.withColumn("hash", F.xxhash64("token")).join(F.broadcast(pairs), "hash").where(same)
    found = found.groupBy("word", "n", "size").agg(F.sort_array(F.collect_list(F.struct("rank", "start", "left", "shape"))).alias("found"))

    def merged(state: Column, pair: Column) -> Column:
        fits = F.substring(state, pair["start"], F.length(pair["shape"])) == pair["shape"]
        return F.when(fits, F.overlay(state, F.lit("0"), pair["start"] + pair["left"])).otherwise(state)

    # A 1 for every place where a token starts, and for the end.
    state = F.aggregate("found", F.repeat(F.lit("1"), F.col("size") + 1), merged)
    return found.select("word", "n", (F.length(F.replace(state, F.lit("0"))) - 1).cast("long").alias("tokens"))


def text_key(text: Column) -> Column:
    """Tells different texts apart."""
    return F.unhex(F.md5(text))


def token_counts(docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The number of tokens of every different ``text``: (``text_key``, ``tokens``).

    As ``bpe.encode`` counts them, for texts whose accented letters are single
    characters (Unicode's form NFC).  Null texts are left out.  ``docs`` is read
    twice: for its distinct words, and to add them up.  Words are sent to all
    executors up to ``broadcast_bytes``, the most frequent ones first; only the
    others are shuffled with the texts' keys.
    """
    texts = docs.where("text is not null")
    distinct = texts.select(F.explode(_words(F.col("text"))).alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
    distinct = stored(distinct, "words")
    distinct = distinct.repartition(distinct.count() // WORDS_PER_TASK + 1, "word")
    words = stored(word_tokens(distinct, tokenizer_path), "word-tokens")
    least, size = 0, memory_bytes(words.select(F.lit(0).cast("long"), "tokens"))
    if size > broadcast_bytes:
        least = words.agg(F.percentile_approx("n", F.lit(1 - broadcast_bytes / size))).first()[0]
    # A word whose hash is another's too is looked up by itself.
    common = words.groupBy(F.xxhash64("word").alias("hash")).agg(F.count("*").alias("words"), F.max("n").alias("n"), F.max("tokens").alias("tokens"))
    common = common.where((F.col("words") == 1) & (F.col("n") > least)).select("hash", "tokens")
    # The row number also keeps Spark from splitting each text again to see whether it has words.
    used = texts.select(F.monotonically_increasing_id().alias("row"), text_key(F.col("text")).alias("text_key"), _words(F.col("text")).alias("words"))
    used = used.select("row", "text_key", F.explode("words").alias("word")).withColumn("hash", F.xxhash64("word")).join(F.broadcast(common), "hash", "left")
    other = F.when(F.col("tokens").isNull(), F.col("word")).otherwise("").alias("word")
    parts = stored(used.groupBy("row", "text_key", other).agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.count("*").alias("times")), "text-words")
    # Only rows with a word are dealt out by it: the others would all meet in one task.
    others = parts.where("word <> ''").drop("tokens").join(words, "word", "left").select("row", "text_key", F.coalesce(F.col("tokens") * F.col("times"), F.lit(0)))
    summed = parts.where("word = ''").select("row", "text_key", "tokens").union(others).groupBy("row", "text_key").agg(F.sum("tokens").alias("tokens"))
    return summed.groupBy("text_key").agg(F.max("tokens").alias("tokens"))


def with_tokens(docs: DataFrame, text: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``text_key`` of ``docs`` by ``tokens``, counted in the rows of ``text``; 0 for a null text."""
    counts = stored(token_counts(text, tokenizer_path), "text-tokens")
    return join_keys(docs, counts, "text_key", "left").drop("text_key").withColumn("tokens", F.coalesce("tokens", F.lit(0).cast("long")))
