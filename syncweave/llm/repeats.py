"""Removing bytes that repeat earlier text, by prefix doubling.

Prefix doubling ranks every position by the string that starts there: the ranks
at a position and at an offset from it give the rank of a string twice as long,
until a rank is unique or the strings reach the length looked for.  Ranks here
are 64-bit hashes, as only equality counts, so a document doubles them on its
own; finding out which are shared is the work of Spark's sort, in three rounds.

1. Positions stand for the windows around them: a window is ranked by the least
   rank of its 48-byte strings.  Neighbouring windows mostly have the same, so
   one row covers some 25 of them.  Unique ranks drop out.
2. Runs of windows that are equal as a whole repeat, but for the earliest.
3. What is left is ranked window by window over the full length.

Equal windows always meet in round 1, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

# A string at a place: start << 32 | count of windows; known repeats have no rank.
PLACES = "rank long, name long, id long, part int, span long"
CUT = "row struct<doc_id: long, n_bytes: long>, n_removed long, n_spans long, kept binary"
SHORT = 48
# Windows of a document that are ranked at once; longer texts take several turns.
PIECE = 1 << 20
LONGEST_RUN = 100
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LETTERS = (np.arange(1, 257, dtype=np.uint64) * _A) ^ (np.arange(1, 257, dtype=np.uint64) * _B >> np.uint64(31))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _A
    x += b
    x ^= x >> np.uint64(29)
    x *= _B
    x ^= x >> np.uint64(32)
    return x


def _double(ranks: np.ndarray, have: int, want: int) -> np.ndarray:
    """From ranks of strings of one length to those of a longer one."""
    while have < want:
        step = min(have, want - have)
        ranks = _pair(ranks[: len(ranks) - step], ranks[step:])
        have += step
    return ranks


def _least(x: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[: len(x) - step], x[step:])
        have += step
    return x


def _ranks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Per window of ``length`` bytes: the least rank inside, and its own."""
    short = _double(_LETTERS[data], 1, SHORT)
    return _least(short, length - SHORT + 1), _double(short, SHORT, length)


def _runs(data: np.ndarray, length: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Runs of windows with one least rank as (rank, name, start, count), and
    the (start, count) of windows that repeat an earlier one of the same piece."""
    least, full = _ranks(data, length)
    fresh = np.ones(len(full), bool)
    ordered = np.sort(full)
    if (ordered[1:] == ordered[:-1]).any():
        order = np.argsort(full, kind="stable")
        fresh[order[1:][full[order[1:]] == full[order[:-1]]]] = False
    edge = np.concatenate([[True], (least[1:] != least[:-1]) | (fresh[1:] != fresh[:-1])])
    start = np.flatnonzero(edge)
    count = np.diff(np.append(start, len(full)))
    new = fresh[start]
    again = [start[~new], count[~new]]
    start, count = start[new], count[new]
    parts = -(-count // LONGEST_RUN)
    if len(parts) and parts.max() > 1:  # first and last window tell the whole run only if they touch
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        end = np.repeat(start + count, parts)
        start = np.repeat(start, parts) + nth * LONGEST_RUN
        count = np.minimum(end - start, LONGEST_RUN)
    name = _pair(_pair(full[start], full[start + count - 1]), count.astype(np.uint64))
    return [least[start], name, start, count], again


def known_repeats(rank: np.ndarray, name: np.ndarray, ids: np.ndarray, parts: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True where an earlier row has the same rank and name.  Equal places are
    rows of one repeated document, which do not repeat each other."""
    order = np.lexsort((start, parts, ids, name, rank))
    a, b = order[1:], order[:-1]
    first = np.concatenate([[True], (rank[a] != rank[b]) | (name[a] != name[b])])
    moved = np.cumsum(np.concatenate([[0], (ids[a] != ids[b]) | (parts[a] != parts[b]) | (start[a] != start[b])]))
    out = np.empty(len(order), bool)
    out[order] = moved > moved[first][np.cumsum(first) - 1]
    return out


def _find_runs(length: int, piece: int):
    """Task code of round 1: ``id, part, text`` in, runs out.  A run that equals
    an earlier one of the same batch is known to repeat: its rank is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = (batch.column(c).to_numpy() for c in ("id", "part"))
            found, repeated = [], []
            for i, text in enumerate(batch.column("data")):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
                for at in range(0, len(data) - length + 1, piece):
                    new, again = _runs(data[at : at + piece + length - 1], length)
                    found.append([*new[:2], new[2] + at, new[3], np.full(len(new[2]), i)])
                    repeated.append([again[0] + at, again[1], np.full(len(again[0]), i)])
            if not found:
                continue
            rank, name, start, count, doc = (np.concatenate(x) for x in zip(*found))
            same = known_repeats(rank, name, ids[doc], parts[doc], start)
            s2, c2, d2 = (np.concatenate(x) for x in zip(*repeated))
            known = np.concatenate([same, np.ones(len(s2), bool)])
            doc, zero = np.concatenate([doc, d2]), np.zeros(len(s2), np.uint64)
            span = (np.concatenate([start, s2]) << 32) | np.concatenate([count, c2])
            columns = [np.concatenate([rank, zero]).view(np.int64), np.concatenate([name, zero]).view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], mask=known), pa.array(columns[1], mask=known), pa.array(ids[doc]),
                 pa.array(parts[doc]), pa.array(span)],
                ["rank", "name", "id", "part", "span"],
            )

    return run


def _open_windows(length: int):
    """Task code of round 3: every window of the spans still open, ranked in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c) for c in ("id", "part", "data", "open"))):
                if not row[3].is_valid:
                    continue
                data = np.frombuffer(row[2].as_buffer(), np.uint8)
                for span in row[3].values.to_numpy().tolist():
                    start, count = span >> 32, span & 0xFFFFFFFF
                    least, full = _ranks(data[start : start + count + length - 1], length)
                    out.append((least, full, np.full(count, row[0].as_py()), np.full(count, row[1].as_py(), np.int32),
                                (np.arange(start, start + count) << 32) | 1))
            if out:
                rank, name, ids, parts, span = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rank.view(np.int64), name.view(np.int64), ids, parts, span)],
                    ["rank", "name", "id", "part", "span"],
                )

    return run


def cut(length: int, least: int = 1):
    """Task code of the last step: the text without the repeated windows' bytes,
    where they make runs of ``least`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, repeated in zip(batch.column("data"), batch.column("repeated")):
                raw = text.as_py() or b""
                if repeated.is_valid and len(repeated.values):
                    span = repeated.values.to_numpy()
                    start = span >> 32
                    size = len(raw) + 1
                    depth = np.bincount(start, minlength=size) - np.bincount(
                        start + (span & 0xFFFFFFFF) + length - 1, minlength=size)
                    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False)).reshape(-1, 2)
                    edges = edges[edges[:, 1] - edges[:, 0] >= least].tolist()
                    removed.append(sum(b - a for a, b in edges))
                    spans.append(len(edges))
                    ends = [0, *(x for edge in edges for x in edge), len(raw)]
                    raw = b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))
                else:
                    removed.append(0)
                    spans.append(0)
                kept.append(raw)
            rest = batch.select(["row"]).columns
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["row", "n_removed", "n_spans", "kept"],
            )

    return run


def later(*keys: str) -> Column:
    """True for all but the earliest row of each (rank, name)."""
    own = F.struct("id", "part", "span")
    return F.first(own).over(Window.partitionBy(*keys, "rank", "name").orderBy("id", "part", "span")) != own


def as_bytes(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Documents as the tasks take them: a place in the order, and the bytes."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(
        F.coalesce(F.col(doc_id), F.xxhash64(data)).alias("id"), F.hash(data).alias("part"),
        F.struct(F.col(doc_id).alias("doc_id"), F.octet_length(data).cast("long").alias("n_bytes")).alias("row"),
        data.alias("data"),
    )


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 100,
                   piece: int = PIECE) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts
    earlier: in a document with a smaller id, or before it in the same one.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept`` (the remaining bytes) per row.  Strings are judged on the input
    and never span documents.  A null text is empty.  Where an id is null, a
    hash of the text takes its place in the order.  Rows that repeat an id and
    a text count as one document and get the same result.
    """
    rows = as_bytes(docs, text, doc_id)
    runs = rows.select("id", "part", "data").mapInArrow(_find_runs(length, piece), PLACES)
    # Known repeats have no rank; spread them by their document.
    key = F.coalesce("rank", F.xxhash64("id", "span"))
    whole = Window.partitionBy("key")
    judged = runs.select(key.alias("key"), "*").withColumns({
        "later": later("key"),
        "mixed": F.min("name").over(whole) != F.max("name").over(whole),
    })
    repeats = F.col("rank").isNull() | F.col("later")
    found = stored(
        judged.filter(repeats | F.col("mixed")).select("id", "part", "span", repeats.alias("repeats")), "runs"
    )
    dealt = rows.repartition("id", "part")
    undecided = found.filter("not repeats").groupBy("id", "part").agg(F.collect_set("span").alias("open"))
    windows = dealt.join(undecided, ["id", "part"], "left").mapInArrow(_open_windows(length), PLACES)
    settled = windows.withColumn("later", later()).filter("later").select("id", "part", "span")
    repeated = (
        found.filter("repeats").select("id", "part", "span").union(settled)
        .groupBy("id", "part").agg(F.collect_list("span").alias("repeated"))
    )
    out = dealt.join(repeated, ["id", "part"], "left").mapInArrow(
        cut(length), CUT
    )
    return out.select("row.*", "n_removed", "n_spans", "kept")
