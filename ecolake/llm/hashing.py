"""Hashes of words and word shingles over whole Arrow batches of texts.

Texts are hashed as the UTF-8 bytes Arrow already holds, with numpy, so no
Python string is made per word.  A word is a maximal run of bytes of one kind
(see ``WORDS`` and ``TOKENS``); its hash is a polynomial over random 64-bit
values of its bytes, mixed at the end.  Everything is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once: keeps the temporary arrays in the processor's cache.
CHUNK_BYTES = 1 << 18
# Texts taken together, at least one: bounds a Python worker's memory.
SLICE_BYTES = 1 << 22

WHITE = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def numbers(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit values."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def _kinds(*groups: bytes | range) -> np.ndarray:
    out = np.ones(256, dtype=np.uint8)
    for kind, group in enumerate(groups, 2):
        out[list(group)] = kind
    out[WHITE] = 0
    return out


# Runs of anything but white space.
WORDS = _kinds()
# Runs of letters (all non-ASCII characters count as letters), digits, or signs.
_SIGNS = [b for b in range(0x80) if not chr(b).isalnum()]
TOKENS = _kinds(range(0x30, 0x3A), _SIGNS)

_BASE = 0x9E3779B97F4A7C15
_VALUES = numbers(1, 256)
_VALUES[WHITE] = 0
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, CHUNK_BYTES * 2)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES * 2)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an array of texts into runs of about ``SLICE_BYTES``.

    Yields (first row, row after the last, bytes, row offsets in them); a null
    text counts as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, places, data = texts.buffers()
    at = np.frombuffer(places, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + SLICE_BYTES, "right")) - 1)
        yield lo, hi, raw[at[lo] : at[hi]], at[lo : hi + 1] - at[lo]
        lo = hi


def word_hashes(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray = WORDS, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of ``data``; words end at the ``bounds`` of texts too.

    Returns the hashes in order and, for each bound, the number of words
    before it.  ``lower`` treats A-Z as a-z.
    """
    values = _LOWER_VALUES if lower else _VALUES
    table = kinds.tobytes()
    hashes, starts = [], []
    at, before = 0, np.uint8(0)
    with np.errstate(over="ignore"):
        while at < len(data):
            end = min(at + CHUNK_BYTES, len(data))
            while end < len(data) and kinds[data[end]]:
                step = np.flatnonzero(kinds[data[end : end + 4096]] == 0)
                end = end + int(step[0]) if len(step) else min(end + 4096, len(data))
            part = data[at:end]
            # Faster than indexing the table with the bytes.
            kind = np.frombuffer(part.tobytes().translate(table), np.uint8)
            first = np.empty(len(part), dtype=bool)
            first[0] = kind[0] != before
            np.not_equal(kind[1:], kind[:-1], out=first[1:])
            lo, hi = np.searchsorted(bounds, (at, end))
            first[bounds[lo:hi] - at] = True
            first &= kind != 0
            begin = np.flatnonzero(first)
            if len(begin):
                n = len(part)
                powers, inverses = (_POWERS, _INVERSES) if n <= len(_POWERS) else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
                # White space counts 0, so a word's sum runs to the next word.
                sums = np.cumsum(values.take(part) * powers[:n])
                total = np.append(sums[begin[1:] - 1], sums[-1])
                total[1:] -= total[:-1].copy()
                hashes.append(mix(total * inverses[begin]))
                starts.append(begin + at)
            before = kind[-1]
            at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``k`` words that lies within one text.

    A text with fewer words gives one shingle of all of them, one without
    words none.  Returns the hashes and the bounds of each text's shingles.
    """
    counts = np.diff(bounds)
    out_bounds = np.concatenate([[0], np.cumsum(np.where(counts >= k, counts - k + 1, counts > 0))])
    out = np.empty(out_bounds[-1], dtype=np.uint64)
    factors = numbers(2, k + 1)
    short = np.flatnonzero((counts > 0) & (counts < k))
    whole = np.ones(len(out), dtype=bool)
    whole[out_bounds[short]] = False
    with np.errstate(over="ignore"):
        if len(words) >= k:
            n = len(words) - k + 1
            total = words[:n] * factors[0]
            for j in range(1, k):
                total += words[j : j + n] * factors[j]
            text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            out[whole] = mix(total[text[:n] == text[k - 1 :]])
        if len(short):
            total = counts[short].astype(np.uint64) * factors[k]
            for j in range(k - 1):
                has = counts[short] > j
                total[has] += words[bounds[short[has]] + j] * factors[j]
            out[~whole] = mix(total)
    return out, out_bounds
