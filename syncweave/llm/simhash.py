"""SimHash fingerprints and the groups of documents whose fingerprints are near.

Fingerprints within ``distance`` bits are found by joining a binary trie with
itself.  Cut into distance + 1 blocks, two such fingerprints agree in one block
at least, so each fingerprint is sent once per block, turned so that the block
comes first; those with equal first blocks meet in one task.  There the sorted
fingerprints are the trie: a node is a run that shares its first bits.  Pairs of
nodes go down together, add up the bits in which they differ, and are dropped
when they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import stored

SEED = 42
# Node pairs handled at once in a task; more wait on a stack.
PAIRS_AT_ONCE = 1 << 18
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes.

    A-Z are lower-cased; shingles count as often as they occur; a text with
    fewer words is one shingle, one without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(tokens))
    bounds = zip(starts[: len(tokens) - k + 1].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in bounds], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return of.asNondeterministic()(text)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of a[i] and b[i] in ``root``, which stays flat."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(flat := root[root], root):
            root[:] = flat


def near_roots(values: np.ndarray, exact: int, distance: int) -> np.ndarray:
    """For sorted distinct 64-bit values, the index of each one's group: values
    that share their first ``exact`` bits and differ in at most ``distance``
    others are linked."""
    n, one = len(values), np.uint64(1)
    root = np.arange(n)
    first = np.flatnonzero(np.concatenate([[True], np.diff(values >> np.uint64(64 - exact)) != 0])) if n else root
    size = np.diff(np.append(first, n))
    first, size = first[size > 1], size[size > 1]
    # (depth, start and end of both runs, bits that differ so far)
    stack = [(exact, first, first + size, first, first + size, np.zeros(len(first), np.int64))]
    while stack:
        depth, a0, a1, b0, b1, off = stack.pop()
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            stack += [(depth, *(x[s] for x in (a0, a1, b0, b1, off))) for s in (slice(half), slice(half, None))]
            continue
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            a, b = a0[leaf], b0[leaf]
            near = np.bitwise_count(values[a] ^ values[b]) <= distance
            _unite(root, a[near], b[near])
            a0, a1, b0, b1, off = (x[~leaf] for x in (a0, a1, b0, b1, off))
        if not len(a0):
            continue
        bit = np.uint64(63 - depth)
        keep = ~((one << (bit + one)) - one) if depth else np.uint64(0)
        am = np.searchsorted(values, (values[a0] & keep) | (one << bit))
        bm = np.searchsorted(values, (values[b0] & keep) | (one << bit))
        own = a0 == b0
        children = [
            (a0, am, b0, bm, off, ~own | (am - a0 > 1)),
            (am, a1, bm, b1, off, ~own | (a1 - am > 1)),
            (a0, am, bm, b1, off + 1, off < distance),
            (am, a1, b0, bm, off + 1, (off < distance) & ~own),
        ]
        kept = [[x[ok & (p1 > p0) & (q1 > q0)] for x in (p0, p1, q0, q1, o)] for p0, p1, q0, q1, o, ok in children]
        stack.append((depth + 1, *(np.concatenate(x) for x in zip(*kept))))
    return root


def _linked(distance: int):
    """Task code: sorted ``(turn, value)`` rows in, each linked value with the
    first of its group out.  Values whose first block may go on in the next
    batch are held back."""
    width = 64 // (distance + 1)

    def links(turn: int, values: np.ndarray) -> pa.RecordBatch:
        root = near_roots(values, width, distance)
        moved = np.flatnonzero(root != np.arange(len(root)))
        back = np.uint64(turn * width)
        turned = [(v >> back) | (v << (np.uint64(64) - back)) if turn else v for v in (values[moved], values[root[moved]])]
        return pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in turned], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, held = -1, np.empty(0, np.uint64)
        for batch in batches:
            turns = batch.column("turn").to_numpy()
            # Sorted as signed numbers with the top bit flipped, that is, as unsigned ones.
            values = batch.column("value").to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
            for t in np.unique(turns).tolist():
                if t != turn:
                    if len(held):
                        yield links(turn, held)
                    turn, held = t, np.empty(0, np.uint64)
                held = np.concatenate([held, values[turns == t]])
            blocks = held >> np.uint64(64 - width)
            done = np.searchsorted(blocks, blocks[-1]) if len(blocks) else 0
            if done:
                yield links(turn, held[:done])
                held = held[done:]
        if len(held):
            yield links(turn, held)

    return run


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints ``fp`` of ``prints``
    that span the same groups as all pairs within ``distance`` bits."""
    width = 64 // (distance + 1)
    fp = F.col("fp")

    def turned(t: int) -> Column:
        left = t * width
        value = F.shiftleft(fp, left).bitwiseOR(F.shiftrightunsigned(fp, 64 - left)) if t else fp
        return F.struct(F.lit(t).alias("turn"), value.bitwiseXOR(F.lit(-(1 << 63))).alias("value"))

    sent = prints.select(F.explode(F.array(*[turned(t) for t in range(distance + 1)])).alias("s")).select("s.*")
    block = F.shiftright("value", 64 - width)
    return (
        sent.repartition("turn", block).sortWithinPartitions("turn", "value")
        .mapInArrow(_linked(distance), "a long, b long")
    )


def near_groups(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``(fp, root)`` for each distinct fingerprint that has a near one."""
    distinct = stored(prints.select("fp").distinct(), "prints")
    return components(near_links(distinct, distance)).toDF("_fp", "root")


def with_components(docs: DataFrame, doc_id: str = "doc_id", distance: int = 3) -> DataFrame:
    """Add ``component_id`` to rows that have a fingerprint ``fp``: the smallest
    id among all documents that near fingerprints link, directly or not.

    Null ids never name a component, unless all its documents have none.
    """
    groups = near_groups(docs, distance)
    firsts = docs.groupBy("fp").agg(F.min(doc_id).alias("_first"))
    joined = firsts.join(groups, firsts["fp"] == groups["_fp"], "left").select(
        F.col("fp").alias("_fp"), "_first", F.coalesce("root", "fp").alias("root")
    )
    joined = stored(joined, "firsts")
    least = joined.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = joined.join(least, "root").select("_fp", "root", "component_id")
    return docs.join(named, docs["fp"] == named["_fp"]).select(*docs.columns, "root", "component_id")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per row.

    Null, empty and blank texts have fingerprint 0 and are linked like others.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")), "simhash")
    return with_components(prints, "doc_id", distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                         distance: int = 3) -> DataFrame:
    """One row of each group: that with the smallest id.  Of rows that share an
    id and a fingerprint one stays, so repeated rows and null ids work.

    Only ids and fingerprints take part in the grouping.  Texts are not copied:
    their fingerprints are worked out again when the chosen rows are picked.
    """
    fp = fingerprint(F.col(text), shingle)
    prints = stored(docs.select(F.col(doc_id).alias("_id"), fp.alias("fp")), "prints")
    first = F.min(F.struct(F.col("_id").isNull().alias("none"), F.col("_id"), F.col("fp"))).alias("first")
    kept = with_components(prints, "_id", distance).groupBy("root").agg(first).select(
        F.col("first._id").alias("_id"), F.col("first.fp").alias("_kept")
    )
    rows = docs.select(F.struct("*").alias("_doc"), F.col(doc_id).alias("_own"), fp.alias("_fp"))
    chosen = rows.join(kept, (F.col("_fp") == F.col("_kept")) & F.col("_own").eqNullSafe(F.col("_id")), "left_semi")
    return chosen.dropDuplicates(["_fp", "_own"]).select("_doc.*")
