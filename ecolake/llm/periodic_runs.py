"""Runs of words that repeat with a period, such as menus or phrases said over and over."""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ecolake.llm.hashing import shingles, text_slices, word_hashes

LEAST_WORDS = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_order(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The place of every suffix among those of all texts, by sorting ever longer prefixes.

    ``text`` is the ascending number of each word's text; suffixes end with it.
    A rank is the place of the first suffix with the same prefix so far, so
    only suffixes that still share one are sorted again.
    """
    ids = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    first = (text.astype(np.uint64) << np.uint64(32)) | ids
    rank, open_, step = np.zeros(len(words), np.int64), np.arange(len(words)), 0
    while len(open_):
        if step:
            after = np.minimum(open_ + step, len(words) - 1)
            inside = (open_ + step < len(words)) & (text[after] == text[open_])
            keys = (rank[open_] << 32) | np.where(inside, rank[after] + 1, 0)
        else:
            keys = first
        order = np.argsort(keys)
        open_, keys, group = open_[order], keys[order], rank[open_[order]]
        change = np.concatenate([[True], keys[1:] != keys[:-1]])
        start = np.maximum.accumulate(np.where(change, np.arange(len(keys)), 0))
        # Where the group as a whole starts in this sorted list.
        whole = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), np.arange(len(keys)), 0)) if step else 0
        rank[open_] = group + start - whole
        alone = change & np.concatenate([change[1:], [True]])
        open_, step = open_[~alone], step * 2 or 1
    return rank


def runs_of(words: list, places: list, before: list, least: int) -> list[tuple[int, int, int]]:
    """The runs of one text: (first word, length, smallest period), in this order.

    ``places`` are the ascending positions whose next ``least`` / 2 words stand
    elsewhere in the text too; ``before`` has the suffix sorted just before each
    of them, or -1.  Suffixes are united by the number of words they share,
    the largest first.  When two classes meet, positions of one that become
    neighbours of the other's are the nearest ones with that many words in
    common; if they are no further apart than that, a run repeats from there.
    """
    n, links, shared, at = len(words), [], 0, 0
    for i, j in zip(places, before):
        # A suffix shares at least what the one before it did, less the distance.
        shared, at = max(0, shared - i + at) if j >= 0 else 0, i
        if j >= 0:
            while i + shared < n and j + shared < n and words[i + shared] == words[j + shared]:
                shared += 1
        if 2 * shared >= least:
            links.append((shared, i, j))
    links.sort(reverse=True)
    group: dict[int, list[int]] = {}
    first: dict[tuple[int, int], int] = {}
    for shared, i, j in links:
        large, small = group.setdefault(i, [i]), group.setdefault(j, [j])
        if len(large) < len(small):
            large, small = small, large
        met = []
        for k, x in enumerate(small):
            p = bisect(large, x)
            if p and (not k or small[k - 1] < large[p - 1]):
                met.append((large[p - 1], x))
            if p < len(large) and (k + 1 == len(small) or small[k + 1] > large[p]):
                met.append((x, large[p]))
        for a, b in met:
            if b - a <= shared:
                key = (b + shared, b - a)
                first[key] = min(a, first.get(key, a))
        if len(small) < 8:
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
        for x in small:
            group[x] = large
    return sorted((start, end - start, period) for (end, period), start in first.items() if end - start >= max(least, 2 * period))


def _found(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                words, at = word_hashes(data, bounds, lower=False)
                text = np.repeat(np.arange(hi - lo), np.diff(at))
                places, before = _repeated(words, at, text, least)
                edges = np.searchsorted(places, at)
                raw, runs, texts = data.tobytes(), [], []
                for t in range(hi - lo):
                    own = raw[bounds[t] : bounds[t + 1]].split()
                    a, b = edges[t], edges[t + 1]
                    if a < b:
                        start = at[t]
                        found = runs_of(words[start : at[t + 1]].tolist(), (places[a:b] - start).tolist(), np.maximum(before[a:b] - start, -1).tolist(), least)
                        keep = bytearray(b"\1") * len(own)
                        for first, length, period in found:
                            keep[first + period : first + length] = bytes(length - period)
                        own = [w for w, kept in zip(own, keep) if kept]
                        runs.append(found)
                    else:
                        runs.append([])
                    texts.append(b" ".join(own))
                flat = np.array([r for own in runs for r in own], np.int64).reshape(-1, 3)
                ends = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], fields=list(RUN)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists, pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return run


def _repeated(words: np.ndarray, at: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Words from which ``least`` / 2 words stand at another place of the text too, and the suffix sorted before each."""
    k = -(-least // 2)
    found, bounds = shingles(words, at, k)
    counts = np.diff(at)
    owner = np.repeat(np.arange(len(counts)), np.diff(bounds))
    with np.errstate(over="ignore"):
        found = found + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(found)
    same = found[order][1:] == found[order][:-1]
    again = np.zeros(len(found), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    # Only texts with such words are sorted.
    again = np.flatnonzero(again & (counts[owner] >= k))
    places = at[owner[again]] + again - bounds[owner[again]]
    chosen = np.flatnonzero(np.isin(text, np.unique(owner[again])))
    if not len(chosen):
        return places, places
    rank = suffix_order(words[chosen], text[chosen])
    sorted_ = np.empty(len(chosen), np.int64)
    sorted_[rank] = np.arange(len(chosen))
    own = rank[np.searchsorted(chosen, places)]
    before = chosen[sorted_[np.maximum(own - 1, 0)]]
    return places, np.where((own > 0) & (text[before] == text[places]), before, -1)


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find every stretch of words that repeats with a period, and cut the repeats.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` and ``collapsed``.
    A run (``start``, ``length``, ``period``, in words from 0) has at least
    ``least`` words and two periods, and neither neighbour would continue it;
    its period is the smallest.  Runs are listed by start, then period.
    ``collapsed`` is the text without the words that lie in any run after its
    first period, the others joined by one space.  Words are whatever stands
    between ASCII white space, compared exactly.

    Whole texts are searched, each in one task; the work grows as n log n with
    its words, and only texts in which ``least`` / 2 words repeat are sorted.
    Null and empty texts have no runs and an empty ``collapsed``.  Repeated
    rows and null ids are returned each; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_found(least), f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
