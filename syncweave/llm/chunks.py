"""Removing passages that occur in earlier documents, by content-defined chunks.

A gear hash rolls over the bytes: each step doubles it and adds a number for the
next byte, so in 16 bits only the last 16 bytes count.  A chunk ends where the
upper bits are zero.  The ends depend on nearby bytes alone, so an insertion
moves no end but those beside it, and a shared passage is cut alike everywhere.
Chunks with the digest of an earlier one are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import CUT, PLACES, as_bytes, cut, known_repeats, later

WINDOW = 16
# A fixed number for each byte value.
GEAR = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(37)).astype(np.uint16)


def chunk_ends(data: np.ndarray, mean: int, longest: int) -> np.ndarray:
    """Where the chunks of a text end.  ``mean`` is a power of two; a chunk that
    has no end of its own is cut every ``longest`` bytes."""
    if not len(data):
        return np.empty(0, np.int64)
    gear, have = GEAR[data], 1
    while have < WINDOW:  # doubles the number of bytes that the hash covers
        gear[have:] += gear[:-have].copy() << np.uint16(have) if len(gear) > have else 0
        have *= 2
    ends = np.flatnonzero(gear < (1 << 16) // mean) + 1
    ends = ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))
    size = np.diff(ends, prepend=0)
    if size.max() > longest:
        parts = -(-size // longest)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts) + 1
        ends = np.minimum(np.repeat(ends - size, parts) + nth * longest, np.repeat(ends, parts))
    return ends


def _find_chunks(mean: int, longest: int):
    """Task code: a row per chunk, its digest as two numbers.  A chunk found
    earlier in the same batch is known to repeat and has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = (batch.column(c).to_numpy() for c in ("id", "part"))
            digests, starts, sizes, counts = [], [], [], []
            for text in batch.column("data"):
                raw = text.as_py()
                ends = chunk_ends(np.frombuffer(raw, np.uint8), mean, longest)
                begins = np.concatenate([[0], ends[:-1]])[: len(ends)]
                for a, b in zip(begins.tolist(), ends.tolist()):
                    digests.append(hashlib.blake2b(raw[a:b], digest_size=16).digest())
                starts.append(begins)
                sizes.append(ends - begins)
                counts.append(len(ends))
            if not digests:
                continue
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            rank, name = halves[:, 0].copy(), halves[:, 1].copy()
            start, size = np.concatenate(starts).astype(np.int64), np.concatenate(sizes).astype(np.int64)
            doc = np.repeat(np.arange(len(counts)), counts)
            known = known_repeats(rank, name, ids[doc], parts[doc], start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rank, mask=known), pa.array(name, mask=known), pa.array(ids[doc]), pa.array(parts[doc]),
                 pa.array((start << 32) | size)],
                ["rank", "name", "id", "part", "span"],
            )

    return run


def drop_repeated_chunks(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", mean: int = 32,
                         longest: int = 512, least: int = 80) -> DataFrame:
    """Cut out chunks that start earlier as well, in the order of ids and places.

    Neighbouring repeats are taken together, and removed if they make ``least``
    bytes; shorter ones are ordinary phrases.  Of a shared passage, the part
    before its first chunk end and after its last one stays.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the
    remaining bytes) per row.  Null texts are empty; null ids and repeated rows
    are treated as in ``remove_repeats``.
    """
    rows = as_bytes(docs, text, doc_id)
    chunks = rows.select("id", "part", "data").mapInArrow(_find_chunks(mean, longest), PLACES)
    key = F.coalesce("rank", F.xxhash64("id", "span"))
    judged = chunks.withColumn("key", key).withColumn("later", later("key"))
    repeated = judged.filter(F.col("rank").isNull() | F.col("later")).groupBy("id", "part").agg(
        F.collect_list("span").alias("repeated")
    )
    return rows.join(repeated, ["id", "part"], "left").mapInArrow(cut(1, least), CUT).select(
        "row.*", "n_removed", "n_spans", "kept"
    )
