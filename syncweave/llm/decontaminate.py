"""Finding benchmark passages inside documents.

A document is compared with an item through windows of the item's length.  A
window can only be as similar as asked if most of its shingles occur in items of
that length, so counting such shingles leaves few windows, and loses none.
Those get a SimHash; fingerprints are cut into one block more than the bits in
which two may differ, so near ones agree in a block and are found through it.
What is found is verified by the exact similarity of the weighted shingles.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SHINGLE = 5
SIMILARITY = 0.8
# Passages of similarity 0.8 differ in 10 of 64 bits on average, with a
# standard deviation of 3.
RADIUS = 24
# Characters of benchmark text sent to the tasks at once.  A larger benchmark
# is taken in blocks, each against all documents.
BLOCK_CHARS = 16_000_000

LEAK = "array<struct<item_id: long, similarity: double, first_word: int, n_words: int>>"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5],
                np.uint64)


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str]) -> list[str]:
    """Five words each, repeats included; a shorter text is one shingle."""
    return [" ".join(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))] if words else []


def _grams(words: list[str], n: int) -> np.ndarray:
    """A number for each run of n words, for comparison within one process."""
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    out = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for k in range(n if len(out) else 0):
        out += (h[k : k + len(out)] ^ (h[k : k + len(out)] >> np.uint64(29))) * _MIX[k]
    return out


def _print(weights: Counter) -> int:
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in weights], ">u8").view(np.uint8).reshape(-1, 8)
    signs = np.unpackbits(hashes, axis=1).astype(np.int64) * 2 - 1
    return int.from_bytes(np.packbits(np.array(list(weights.values())) @ signs > 0).tobytes(), "big")


def _similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard: a shingle weighs as much as it occurs."""
    both = sum((a & b).values())
    return both / (a.total() + b.total() - both)


class Benchmark:
    """The items of one block, indexed for the search."""

    def __init__(self, items: list[tuple[int, str]], radius: int = RADIUS, similarity: float = SIMILARITY):
        self.radius, self.similarity = radius, similarity
        self.items, grams = [], defaultdict(set)
        self.by_length: dict[int, dict] = {}
        for item_id, text in items:
            words = tokens(text)
            if words and item_id is not None:
                weights = Counter(shingles(words))
                index = self.by_length.setdefault(len(words), defaultdict(list))
                found = _print(weights)
                for key in self._blocks(found):
                    index[key].append(len(self.items))
                self.items.append((item_id, weights, found))
                n = min(SHINGLE, len(words))
                grams[n].update((g, len(words)) for g in _grams(words, n).tolist())
        # By length of the run: sorted runs, and the length of an item with each.
        self.grams = {n: (np.array([g for g, _ in sorted(x)], np.uint64), np.array([k for _, k in sorted(x)]))
                      for n, x in grams.items()}
        # A bit per possible value of the upper 20 bits: most words fail here.
        self.sieve = {n: np.bincount((g >> np.uint64(44)).astype(np.int64), minlength=1 << 20) > 0
                      for n, (g, _) in self.grams.items()}

    def _blocks(self, value: int) -> list[tuple[int, int]]:
        edges = [64 * k // (self.radius + 1) for k in range(self.radius + 2)]
        return [(k, value >> a & ((1 << b - a) - 1)) for k, (a, b) in enumerate(zip(edges, edges[1:]))]

    def _known(self, words: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of n words start that items have, and those items' lengths."""
        runs, (grams, lengths) = _grams(words, n), self.grams[n]
        at = np.flatnonzero(self.sieve[n][runs >> np.uint64(44)])
        first, end = np.searchsorted(grams, runs[at]), np.searchsorted(grams, runs[at], "right")
        times = end - first
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
        return np.repeat(at, times), lengths[entry]

    def leaks(self, text: str | None) -> list[dict]:
        """The best window of each item that the text contains."""
        words, best = tokens(text), {}
        for n in self.grams:
            at, lengths = self._known(words, n)
            for length in np.unique(lengths).tolist():
                size = min(length, len(words))
                # Of windows with a and b shingles, s*(a+b)/(1+s) at least are shared.
                least = self.similarity * (length + size - 2 * n + 2) / (1 + self.similarity)
                least = max(1, int(np.ceil(least - 1e-9)))
                found = at[lengths == length]
                # Each stretch of that many known shingles allows a range of starts.
                first = np.maximum(found[least - 1 :] - (size - n), 0)
                last = np.minimum(found[: len(first)], len(words) - size)
                starts = {s for a, b in zip(first.tolist(), last.tolist()) for s in range(a, b + 1)}
                for start in sorted(starts):
                    self._verify(words[start : start + size], length, start, best)
        return [best[k] for k in sorted(best)]

    def _verify(self, window: list[str], length: int, start: int, best: dict) -> None:
        weights = Counter(shingles(window))
        found, index = _print(weights), self.by_length[length]
        for k in {k for key in self._blocks(found) for k in index.get(key, ())}:
            item_id, item, value = self.items[k]
            if (value ^ found).bit_count() <= self.radius:
                s = _similarity(weights, item)
                if s >= self.similarity and (item_id not in best or s > best[item_id]["similarity"]):
                    best[item_id] = {"item_id": item_id, "similarity": s, "first_word": start, "n_words": len(window)}


def _search(text: Column, items: list[tuple[int, str]]) -> Column:
    from pyspark.sql import SparkSession

    sent = SparkSession.getActiveSession().sparkContext.broadcast(items)

    @F.pandas_udf(LEAK)
    def leaks(parts: pd.Series) -> pd.Series:
        if not hasattr(sent, "_index"):
            sent._index = Benchmark(sent.value)
        return pd.Series([sent._index.leaks(t) for t in parts])

    return leaks.asNondeterministic()(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "leaks") -> DataFrame:
    """Add an array with the items that each document contains: id, similarity,
    first word and length of the best window.

    Words are compared in lower case and without punctuation.  A null or empty
    text contains nothing, and null ids or texts of items match nothing.
    Documents are not joined or shuffled, so repeated rows stay as they are.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).dropna()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    found = []
    out = docs
    for k in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        found.append(f"_leaks{k}")
        out = out.withColumn(found[-1], _search(F.col(text), [tuple(r) for r in part.collect()]))
    return out.withColumn(name, F.concat(*found)).drop(*found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns unchanged."""
    whole = docs.select(F.struct("*").alias("_doc"))
    return find_leaks(whole, benchmark, f"_doc.`{text}`").filter(F.size("leaks") == 0).select("_doc.*")
