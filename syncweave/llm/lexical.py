"""Ranked lexical search: the documents that match each query text best.

Every task indexes its documents in segments.  A term's posting list lies in
document order under a range-maximum sparse table, so the largest impact between
any two documents is read from two cells.  The sum of a query's maxima bounds the
score of every document in an interval.  The search takes the intervals with the
highest bounds first, splits each at the document of its largest impact, scores
that document and drops what can no longer reach the best results so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
# Documents indexed together.
SEGMENT = 8192
# Query texts searched for at once; more are searched in further rounds over the documents.
QUERY_BYTES = 8 << 20
INTERVALS_AT_ONCE = 512
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


class Queries:
    """Query texts as sorted term numbers in one vocabulary."""

    def __init__(self, texts: list[str]):
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary.setdefault
        self.terms = [np.unique([number(t, len(self.vocabulary)) for t in terms(x)]).astype(np.int64) for x in texts]

    def numbers(self, found: list[bytes]) -> np.ndarray:
        """Term numbers of a document's terms that some query holds."""
        out = np.fromiter(map(self.vocabulary.get, found, repeat(-1)), np.int64, len(found))
        return out[out >= 0]


def _statistics(queries: Queries):
    """Task code: documents with terms (number -1), their terms (-2) and the
    documents that hold each query term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(queries.vocabulary), np.int64)
        documents = length = 0
        for batch in batches:
            for text in batch.column("text"):
                found = terms(text.as_py())
                documents += bool(found)
                length += len(found)
                holding[np.unique(queries.numbers(found))] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([[-1, -2], held])), pa.array(np.concatenate([[documents, length], holding[held]]))],
            ["term", "n"],
        )

    return run


class Segment:
    """Posting lists of some documents under one sparse table.

    ``keys`` are term * size + document; ``impact`` is what the term adds to
    the document's score, without the term's weight.
    """

    def __init__(self, numbers: list[np.ndarray], norms: np.ndarray):
        self.size = len(numbers)
        documents = np.repeat(np.arange(len(numbers)), [len(x) for x in numbers])
        self.keys, tf = np.unique(np.concatenate(numbers) * self.size + documents, return_counts=True)
        self.impact = (1_000_000_000 * tf) // (1000 * tf + 8 * norms[self.keys % self.size])
        # Row k holds the place of the largest impact among 2**k postings from each place on.
        level = np.arange(len(self.keys), dtype=np.int32)
        longest = np.bincount(self.keys // self.size).max(initial=1)
        table = [level]
        for k in range(int(longest).bit_length() - 1):
            after = np.concatenate([level[1 << k :], level[len(level) - min(1 << k, len(level)) :]])
            level = np.where(self.impact[after] > self.impact[level], after, level)
            table.append(level)
        self.table = np.stack(table)

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the largest impact of postings [start, end) is; any place if there are none."""
        power = np.frexp(np.maximum(end - start, 1))[1] - 1
        a = self.table[power, np.minimum(start, len(self.keys) - 1)]
        b = self.table[power, np.maximum(end - (1 << power), 0)]
        return np.where(self.impact[b] > self.impact[a], b, a)

    def best(self, query: np.ndarray, weight: np.ndarray, count: int, at_least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score of ``at_least`` or more, among them the ``count``
        best and all that tie with the last of them, and their scores."""
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        start = np.searchsorted(self.keys, query * self.size)[None]
        end = np.searchsorted(self.keys, (query + 1) * self.size)[None]
        wide = 16
        bound, split = self._bound(start, end, weight)
        while True:
            if len(scores) >= count:
                at_least = max(at_least, int(np.partition(scores, -count)[-count]))
            good = np.flatnonzero(bound >= at_least)
            if not len(good):
                return found[scores >= at_least], scores[scores >= at_least]
            good = good[np.argsort(-bound[good], kind="stable")]
            now, later = good[:wide], good[wide:]
            wide = min(2 * wide, INTERVALS_AT_ONCE)
            key = query * self.size + split[now, None]
            place = np.searchsorted(self.keys, key)
            there = self.keys[np.minimum(place, len(self.keys) - 1)] == key
            score = (there * weight * self.impact[np.minimum(place, len(self.keys) - 1)]).sum(axis=1)
            found, scores = np.concatenate([found, split[now]]), np.concatenate([scores, score])
            kept = scores >= at_least
            found, scores = found[kept], scores[kept]
            a = np.concatenate([start[now], place + there])
            b = np.concatenate([place, end[now]])
            new_bound, new_split = self._bound(a, b, weight)
            start, end = np.concatenate([start[later], a]), np.concatenate([end[later], b])
            bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])

    def _bound(self, start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = self.largest(start, end)
        most = np.where(end > start, weight * self.impact[place], -1)
        top = most.argmax(axis=1)
        return np.maximum(most, 0).sum(axis=1), self.keys[place[np.arange(len(place)), top]] % self.size


def _search(queries: Queries, weights: np.ndarray, documents: int, length: int, count: int, segment: int):
    """Task code: the task's best documents for each query (by number)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.terms]
        ids, numbers, sizes = [], [], []

        def finish() -> None:
            if not sum(map(len, numbers)):
                return
            norms = 10 + (90 * np.array(sizes, np.int64) * documents) // length
            index, own = Segment(numbers, norms), np.array(ids, np.int64)
            for q, query in enumerate(queries.terms):
                query = query[weights[query] > 0]
                if not len(query):
                    continue
                known, scores = best[q]
                at_least = int(scores[-1]) if len(scores) == count else 1
                found, new = index.best(query, weights[query], count, at_least)
                known, scores = np.concatenate([known, own[found]]), np.concatenate([scores, new])
                first = np.lexsort([known, -scores])[:count]
                best[q] = known[first], scores[first]

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = terms(text.as_py())
                ids.append(NO_ID if doc_id is None else doc_id)
                numbers.append(queries.numbers(found))
                sizes.append(len(found))
                if len(ids) == segment:
                    finish()
                    ids, numbers, sizes = [], [], []
        finish()
        which = np.repeat(np.arange(len(best)), [len(x[0]) for x in best])
        known = np.concatenate([x[0] for x in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(which), pa.array(known, mask=known == NO_ID), pa.array(np.concatenate([x[1] for x in best]))],
            ["query", "doc_id", "score"],
        )

    return run


def _search_all(docs: DataFrame, texts: list[str], count: int, segment: int) -> DataFrame:
    queries = Queries(texts)
    stats = dict(
        docs.select("text").mapInArrow(_statistics(queries), "term long, n long")
        .groupBy("term").agg(F.sum("n")).collect()  # one row per query term
    )
    documents, length = stats.pop(-1, 0), stats.pop(-2, 0)
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for term, holding in stats.items():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    found = docs.mapInArrow(
        _search(queries, weights, documents, length, count, segment), "query long, doc_id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def search(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id",
           item_text: str = "text", count: int = 10, segment: int = SEGMENT) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's best documents.

    Terms weigh more the fewer documents hold them; repeats count less and less,
    and the more so the longer the document.  Equal scores go by ascending id,
    documents without an id last.  Items that share no term with any document,
    null and empty ones included, have no rows.  Equal items (id and text) count
    once; items that share only the id, or have none, are searched separately.
    Repeated documents are ranked one by one.  Further columns are not read.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    items = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    items = stored(items.filter("text is not null").distinct(), "search-items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // QUERY_BYTES + 1
    results = None
    for part in range(parts):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = some.orderBy("item_id", "text").collect()  # about QUERY_BYTES
        if not rows:
            continue
        named = docs.sparkSession.createDataFrame(
            [(n, r["item_id"]) for n, r in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        found = _search_all(docs, [r["text"] for r in rows], count, segment).join(named, "query")
        found = found.select("item_id", "rank", "doc_id", "score")
        if parts > 1:
            found = stored(found, "search-results")
        results = found if results is None else results.union(found)
    if results is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    return results
