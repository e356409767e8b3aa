"""I-Match fingerprints: hashes of a text's terms of middling frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that between this many and that many of all documents hold.  With a
# lower bound as a share, the lexicon cannot outgrow (terms per document) / it.
DOCUMENT_SHARE = (0.0005, 0.02)
# The lexicon is a set of hash slots, so that it is one constant of fixed size.
# Each term has two, and belongs to the lexicon if both are taken.
SLOTS = 1 << 20
# Random lexicon subsets: of each kind, eight with one term in so many.  Sparse
# ones outlast larger edits, dense ones tell long documents apart.
SUBSETS = [(one_in, i) for one_in in (8, 32, 128) for i in range(8)]
DIGITS = 8
NOTHING = "-" * DIGITS


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text; letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def term_slots(term: Column) -> list[Column]:
    """The two slots of a term, from different bits of its hash."""
    return [F.pmod(F.shiftright(term, bits), F.lit(SLOTS)) for bits in (0, 20)]


def lexicon(docs: DataFrame, document_share: tuple[float, float] = DOCUMENT_SHARE) -> Column:
    """The slots of all terms in the document-frequency band, as a constant.

    Counts each term over all documents.
    """
    least, most = document_share
    n = docs.count()
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    chosen = counts.where(F.col("count").between(max(2.0, least * n), most * n)).select(F.explode(F.array(*term_slots(F.col("term")))).alias("slot"))
    bits = chosen.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    words = [0] * (SLOTS // 64)
    for row in bits.collect():
        words[row["word"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<long>")


def fingerprint(text: Column, slots: Column) -> Column:
    """One hash per lexicon subset, ``DIGITS`` hex digits each, in a string.

    Hashes the sorted distinct terms of the text in each subset.  A text
    without any term of the lexicon uses all its terms.  A subset without terms
    gives ``NOTHING``, and so does every subset of a null or empty text.
    """

    def listed(term: Column) -> Column:
        taken = [F.getbit(F.get(slots, F.shiftright(slot, 6).cast("int")), F.pmod(slot, F.lit(64)).cast("int")) == 1 for slot in term_slots(term)]
        return taken[0] & taken[1]

    def subset(chosen: Column, one_in: int, i: int) -> Column:
        own = F.filter(chosen, lambda t: F.pmod(F.xxhash64(t, F.lit(i)), F.lit(one_in)) == 0)
        return F.when(F.size(own) == 0, NOTHING).otherwise(F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(own), 64 - 4 * DIGITS)), DIGITS, "0"))

    # Through a one-element array, so that the terms are worked out once.
    def hashes(found: Column) -> Column:
        return F.concat(*[subset(found, *s) for s in SUBSETS])

    def band(found: Column) -> Column:
        return F.array(F.filter(found, listed), found)

    chosen = F.transform(F.transform(F.array(F.array_sort(terms(text))), band), lambda x: F.when(F.size(x[0]) > 0, x[0]).otherwise(x[1]))
    return F.get(F.transform(chosen, hashes), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    The share of equal hashes among the subsets for which either has one; 1 for
    two texts without terms, 0 if a fingerprint is missing.
    """
    places = F.sequence(F.lit(0), F.lit(len(SUBSETS) - 1))
    part = lambda x, i: F.substring(x, i * DIGITS + 1, F.lit(DIGITS))
    used = F.size(F.filter(places, lambda i: (part(a, i) != NOTHING) | (part(b, i) != NOTHING)))
    same = F.size(F.filter(places, lambda i: (part(a, i) != NOTHING) & (part(a, i) == part(b, i))))
    return F.when(a.isNull() | b.isNull(), 0.0).when(used == 0, 1.0).otherwise(same / used)
