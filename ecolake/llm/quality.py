"""A quality classifier: logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecolake.llm.hashing import TOKENS, numbers, text_slices, word_hashes

# Slots for hashed n-grams, and one more for the constant term.
SLOTS = 1 << 18
# Labelled documents to learn from; learning takes one task, so this bounds it.
MAX_EXAMPLES = 20_000
# The n-grams of a text together weigh this much, the constant term 1.
SCALE = 50.0
# Follow-the-regularised-leader: step size, its damping, and the two penalties.
ALPHA, BETA, L1, L2 = 1.0, 0.1, 0.01, 0.01


def ngram_slots(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of every text's single words and pairs, and their bounds.

    Letters, digits and signs make words of their own, in their own case.  A
    word that repeats the one before it counts as a pair of its own kind,
    whatever the word.
    """
    words, at = word_hashes(data, bounds, TOKENS, lower=False)
    factors = numbers(5, 3)
    with np.errstate(over="ignore"):
        pairs = words * factors[0]
        pairs[1:] += words[:-1] * factors[1]
        pairs[1:][words[1:] == words[:-1]] = factors[2]
        # A text's first word has no pair: it counts twice instead.
        first = at[:-1][np.diff(at) > 0]
        pairs[first] = words[first]
    both = np.stack([words, pairs], axis=1).reshape(-1) >> np.uint64(64 - SLOTS.bit_length() + 1)
    return both.astype(np.int64), at * 2


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over (text, label) batches; yields the weights as 32-bit floats."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        pull = np.sign(z[i]) * L1 - z[i]
        return np.where(np.abs(z[i]) <= L1, 0.0, pull / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for lo, hi, data, bounds in text_slices(batch.column(0)):
            slots, at = ngram_slots(data, bounds)
            for k in range(lo, hi):
                i, x = np.unique(slots[at[k - lo] : at[k - lo + 1]], return_counts=True)
                i, x = np.append(i, SLOTS), np.append(x * (SCALE / max(x.sum(), 1)), 1.0)
                w = weights(i)
                g = (1 / (1 + np.exp(-(w @ x))) - labels[k]) * x
                z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
                n[i] += g * g
    yield pa.RecordBatch.from_arrays([pa.array([weights(np.arange(SLOTS + 1)).astype(np.float32).tobytes()], pa.binary())], names=["weights"])


def fit(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Learn weights from ``text`` and ``label`` (1 good, 0 bad).

    Takes ``max_examples`` rows at most, chosen and ordered by a hash of the
    text, and passes over them once in one task, holding one document at a
    time.  Rows whose label is null are left out.  Without examples all
    weights are 0.
    """

    chosen = examples.where("label is not null").select("text", F.col("label").cast("double"), F.xxhash64("text").alias("h"))
    chosen = chosen.orderBy("h", "label").limit(max_examples)
    learned = chosen.select("text", "label").coalesce(1).mapInArrow(_learn, "weights binary").first()
    return np.frombuffer(learned[0], np.float32) if learned else np.zeros(SLOTS + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score`` to every row: 0 to 1, higher is better.

    The sparse product of the n-grams' shares in the whole text and the
    weights.  A null or empty text gets the score of the constant term alone.
    A column called ``score`` is replaced, others are kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.select(*[c for c in docs.columns if c != "score"])
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = sent.value
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(text)):
                slots, at = ngram_slots(data, bounds)
                n, total = np.diff(at), np.zeros(hi - lo)
                if len(slots):
                    total[n > 0] = np.add.reduceat(w[slots].astype(np.float64), at[:-1][n > 0])
                scores = 1 / (1 + np.exp(-(total * SCALE / np.maximum(n, 1) + w[SLOTS])))
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
