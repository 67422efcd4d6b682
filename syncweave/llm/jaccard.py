"""Groups of documents whose word n-grams overlap by a Jaccard similarity or more.

All n-gram sets follow one global order, from rare to frequent.  Two similar sets
then share an n-gram among their first ones, where such sets meet.  Meetings do
not send all pairs: in each round some sets of every meeting, its leaders, are
compared with the others, and sets that are already in one group are left alone.

A leader finds its partners in a prefix tree.  Their sets, sorted, are the tree
laid out flat: a set goes on from the overlap that the set before it reached in
their common beginning, and a branch is left as soon as the overlap so far and
the n-grams that remain can no longer reach the similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .hashing import SEED, Words, marked, marks, mixed
from .tables import stored

# N-grams are counted in this many classes to tell frequent ones from others.
CLASS_BITS = 16
# Leaders of a meeting in its second round; each further round has eight times as many.
FIRST_LEADERS = 32
# Numbers of 64 parity bits in a set's sketch; all its parities are at least as many.
SKETCH = 4
# A leader's partners are compared in pieces of about this size.
PIECE = 1024
# Sets that a task remembers, so that it sends copies once.
REMEMBERED = 1 << 20


def ngram_set(text: str | None, n: int, words: Words) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of a text, A-Z in lower case.
    A shorter text is one n-gram; one without words has none."""
    hashes = words.of(text)
    if not len(hashes):
        return hashes
    k = min(n, len(hashes))
    ngrams = np.sort(mixed([hashes[i : len(hashes) - k + 1 + i] for i in range(k)]))
    return ngrams[np.concatenate([[True], ngrams[1:] != ngrams[:-1]])]


def _set_key(ngrams: np.ndarray) -> int:
    """One signed hash for a set: equal sets have equal keys."""
    return xxhash.xxh64_intdigest(ngrams.tobytes(), SEED) - (1 << 63)


def _parities(ngrams: np.ndarray, size: int | None = None) -> np.ndarray:
    """Whether an odd number of n-grams falls on each of 64 * ``size`` bits; by
    default on two to four bits for each n-gram.  Two sets differ in at least as
    many n-grams as bits."""
    size = size or max(SKETCH, 1 << (len(ngrams) // 32).bit_length())
    bits = np.bincount((ngrams & np.uint64(64 * size - 1)).astype(np.int64), minlength=64 * size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _in_order(ngrams: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """From rare to frequent; equally frequent ones by their hash."""
    return ngrams[np.argsort(frequency[ngrams >> np.uint64(64 - CLASS_BITS)], kind="stable")]


def _frequencies(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = Words(), np.zeros(1 << CLASS_BITS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(total, ngram_set(text.as_py(), n, words) >> np.uint64(64 - CLASS_BITS), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["class", "n"])

    return run


def _members(n: int):
    """Task code: the size, key, parities and sketch of every document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            sets = [ngram_set(t.as_py(), n, words) for t in batch.column("text")]
            keys = pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())
            parities, sketches = (
                pa.array([_parities(s, size) if len(s) else None for s in sets], pa.list_(pa.int64())) for size in (None, SKETCH)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), keys, parities, sketches],
                ["doc_id", "n", "key", "parities", "sketch"],
            )

    return run


def _beginnings(n: int, similarity: Fraction, frequency: np.ndarray):
    """Task code: the first n-grams of each set, one of which it shares with any
    similar one.  ``at`` is the place in the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = Words(), set()
        for batch in batches:
            out = []
            for text in batch.column("text"):
                ngrams = ngram_set(text.as_py(), n, words)
                if not len(ngrams) or (key := _set_key(ngrams)) in seen:
                    continue
                seen.add(key)
                size = len(ngrams)
                first = _in_order(ngrams, frequency)[: size + 1 + (-size * similarity.numerator) // similarity.denominator]
                out.append((first, np.arange(len(first)), np.full(len(first), key), np.full(len(first), size)))
            if len(seen) > REMEMBERED:
                seen.clear()
            if out:
                ngram, at, key, size = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ngram.view(np.int64)), pa.array(key), pa.array(size.astype(np.int32)), pa.array(at.astype(np.int32))],
                    ["ngram", "key", "n", "at"],
                )

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: rows sorted by n-gram and key, without copies and without
    n-grams that only one set has."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches(([held] if held is not None else []) + [batch]).combine_chunks()
        ngram, key = rows["ngram"].to_numpy(), rows["key"].to_numpy()
        new = np.concatenate([[True], (ngram[1:] != ngram[:-1]) | (key[1:] != key[:-1])])
        rows, ngram = rows.filter(pa.array(new)), ngram[new]
        same = ngram[1:] == ngram[:-1]
        kept = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        # The last row decides with the next batch; the one before it shows that its n-gram is shared.
        tail = 2 if len(same) and same[-1] else 1
        kept[-tail:] = False
        yield from rows.filter(pa.array(kept)).to_batches()
        held = rows.slice(len(rows) - tail).combine_chunks().to_batches()[0]
    if held is not None and len(held) == 2:
        yield held


def _sets(n: int, frequency: np.ndarray, wanted: np.ndarray):
    """Task code: the wanted sets, the most frequent n-grams first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = Words(), set()
        for batch in batches:
            keys, sets = [], []
            for text in batch.column("text"):
                ngrams = ngram_set(text.as_py(), n, words)
                if not len(ngrams) or (key := _set_key(ngrams)) in seen or not marked(wanted, key):
                    continue
                seen.add(key)
                keys.append(key)
                sets.append(_in_order(ngrams, frequency)[::-1].view(np.int64))
            if len(seen) > REMEMBERED:
                seen.clear()
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sets, pa.list_(pa.int64()))], ["key", "ngrams"])

    return run


def partners(leader: np.ndarray, others: list[np.ndarray], similarity: Fraction) -> list[int]:
    """Which of the sorted ``others`` are similar to ``leader``.

    ``reached[i]`` is the overlap after the first i n-grams of the current branch."""
    known = np.sort(leader)
    found, before, reached = [], np.empty(0, np.int64), np.zeros(1, np.int64)
    up, total = similarity.numerator, similarity.numerator + similarity.denominator
    for i, branch in enumerate(others):
        both = min(len(before), len(branch))
        apart = np.flatnonzero(before[:both] != branch[:both])
        common = int(apart[0]) if len(apart) else both
        needed = -(-up * (len(leader) + len(branch)) // total)
        # Only the part of the branch that was walked has overlaps to go on from.
        common = min(common, len(reached) - 1)
        have = int(reached[common])
        rest = min(len(branch) - common, len(leader) - have)
        before, reached = branch, reached[: common + 1]
        while have + rest >= needed and len(reached) <= len(branch):
            step = branch[len(reached) - 1 : len(reached) + 255]
            place = np.minimum(np.searchsorted(known, step), len(known) - 1)
            reached = np.concatenate([reached, have + np.cumsum(known[place] == step)])
            have = int(reached[-1])
            rest = min(len(branch) - len(reached) + 1, len(leader) - have)
        if len(reached) > len(branch) and have >= needed:
            found.append(i)
    return found


def _walk(similarity: Fraction):
    """Task code: sorted rows (leader, piece, is partner, ngrams, key) in, links out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, leader, waiting, keys = None, None, [], []

        def links() -> pa.RecordBatch:
            near = partners(leader, waiting, similarity) if waiting else []
            return pa.RecordBatch.from_arrays(
                [pa.array([group[0]] * len(near), pa.int64()), pa.array([keys[i] for i in near], pa.int64())], ["a", "b"]
            )

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("leader", "piece", "partner", "key")]
            ngrams = batch.column("ngrams")
            flat, ends = ngrams.values.to_numpy(), ngrams.offsets.to_numpy()
            for a, piece, partner, key, start, end in zip(*columns, ends[:-1], ends[1:]):
                if (a, piece) != group:
                    if group is not None:
                        yield links()
                    group, leader, waiting, keys = (a, piece), None, [], []
                if partner:
                    waiting.append(flat[start:end])
                    keys.append(key)
                else:
                    leader = flat[start:end]
        if group is not None:
            yield links()

    return run


def _similar(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The ``pairs(a, b)`` of set keys that are similar; ``a`` leads.  Partners of
    a leader with very many are spread over pieces."""
    pieces = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("pieces"))
    piece = F.explode(F.sequence(F.lit(0), F.col("pieces").cast("int") - 1)).alias("piece")
    leaders = pieces.select(F.col("a").alias("key"), F.col("a").alias("leader"), piece, F.lit(False).alias("partner"))
    partners_of = pairs.join(pieces, "a").select(
        F.col("b").alias("key"), F.col("a").alias("leader"),
        F.pmod(F.xxhash64("b"), F.col("pieces")).cast("int").alias("piece"), F.lit(True).alias("partner"),
    )
    rows = leaders.union(partners_of).join(sets, "key").repartition("leader", "piece")
    return rows.sortWithinPartitions("leader", "piece", "partner", "ngrams").mapInArrow(_walk(similarity), "a long, b long")


def _may_link(a: str, b: str, similarity: Fraction) -> Column:
    """Whether sets whose first common n-gram this is can still be similar."""
    up, down = similarity.numerator, similarity.denominator
    sizes = F.col(f"{a}.n").cast("long"), F.col(f"{b}.n").cast("long")
    left = F.least(*[F.col(f"{x}.n") - F.col(f"{x}.at") for x in (a, b)]).cast("long")
    return (F.least(*sizes) * down >= F.greatest(*sizes) * up) & (left * (up + down) >= (sizes[0] + sizes[1]) * up)


def _differ(a: Column, b: Column) -> Column:
    """Bits in which the parities of two sets differ.  Twice as many parities are
    first folded to the size of the others; 0 if the sizes are further apart."""
    def bits(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda i, j: F.bit_count(i.bitwiseXOR(j))), F.lit(0), lambda s, n: s + n)

    def folded(x: Column, size: Column) -> Column:
        return F.zip_with(F.slice(x, F.lit(1), size), F.slice(x, size + 1, size), lambda i, j: i.bitwiseXOR(j))

    m, n = F.size(a), F.size(b)
    return F.when(m == n, bits(a, b)).when(m == 2 * n, bits(folded(a, n), b)).when(n == 2 * m, bits(a, folded(b, m))).otherwise(0)


def _near(pairs: DataFrame, members: DataFrame, similarity: Fraction) -> DataFrame:
    """``pairs`` without those that their parities prove to be too different."""
    known = members.groupBy("key").agg(F.first("n").alias("n"), F.first("parities").alias("p"))
    a, b = (known.toDF(*[f"{x}_{c}" for c in ("key", "n", "p")]) for x in "ab")
    both = pairs.join(a, F.col("a") == F.col("a_key")).join(b, F.col("b") == F.col("b_key"))
    up, down = similarity.numerator, similarity.denominator
    differ = _differ(F.col("a_p"), F.col("b_p"))
    return both.filter(differ * (up + down) <= (F.col("a_n") + F.col("b_n")) * (down - up)).select("a", "b")


def _sketches_near(a: str, b: str, similarity: Fraction) -> Column:
    """Whether sets can still be similar by their sketches."""
    differ = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH))
    up, down = similarity.numerator, similarity.denominator
    return differ * (up + down) <= (F.col(f"{a}.n").cast("long") + F.col(f"{b}.n")) * (down - up)


def _unfinished(meetings: DataFrame) -> DataFrame:
    """Meetings of several groups, with the ``largest`` of them."""
    sizes = meetings.groupBy("ngram", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("ngram").agg(F.max(F.struct("n", "root")).alias("m"), F.count(F.lit(1)).alias("groups"))
    return meetings.join(largest.filter("groups > 1").select("ngram", F.col("m.root").alias("largest")), "ngram")


def _groups(meetings: DataFrame, members: DataFrame, sets: Callable[[DataFrame], DataFrame], similarity: Fraction) -> DataFrame | None:
    """``(_node, root)`` for set keys in a group of several, as if all similar
    pairs were linked; None if no two sets meet.  ``sets`` reads the n-grams of
    the sets in some pairs.

    In the first round, one leader of each meeting unites most of its sets.  In
    every later pair that matters, one side is outside the meeting's largest group.
    Such sets lead in turn, more of them from round to round.  They meet many sets
    in vain, so from then on meetings hold sketches that tell most of these.
    """
    if meetings.isEmpty():
        return None
    sketches = members.groupBy("key").agg(F.first("sketch").alias("sketch"))
    meetings = meetings.withColumn("root", F.col("key"))
    links = tried = roots = None
    leading = 1
    while True:
        if links is not None:
            meetings = _unfinished(meetings)
            meetings = stored(meetings if "sketch" in meetings.columns else meetings.join(sketches, "key"), "meetings")
            if meetings.isEmpty():
                return roots
        one = F.struct(*[c for c in ("key", "root", "n", "at", "sketch") if c in meetings.columns])
        order = Window.partitionBy("ngram").orderBy("key")
        outside = meetings if links is None else meetings.filter("root <> largest")
        leaders = outside.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= leading)
        leaders = stored(leaders.select("ngram", one.alias("l")), "leaders")
        pairs = leaders.join(meetings.select("ngram", one.alias("o")), "ngram").filter("l.root <> o.root")
        if links is not None:
            pairs = pairs.filter(_sketches_near("l", "o", similarity))
        pairs = pairs.filter(_may_link("l", "o", similarity)).select(
            F.least("l.key", "o.key").alias("a"), F.greatest("l.key", "o.key").alias("b")
        ).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        pairs = stored(_near(pairs, members, similarity), "near-pairs")
        found = stored(_similar(pairs, sets(pairs), similarity), "similar")
        links = found if links is None else links.union(found)
        roots = stored(components(links), "roots").toDF("_node", "root")
        # A leader has met all others.
        met = leaders.select(F.col("ngram").alias("_ngram"), F.col("l.key").alias("_key"))
        meetings = meetings.join(met, (F.col("ngram") == F.col("_ngram")) & (F.col("key") == F.col("_key")), "left_anti")
        meetings = meetings.drop("root", "largest").join(roots, F.col("key") == F.col("_node"), "left")
        meetings = meetings.withColumn("root", F.coalesce("root", "key")).drop("_node")
        leading = max(FIRST_LEADERS, leading * 8)


def similar_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5,
                   similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    ``n_shingles`` is the number of distinct n-grams.  ``component_id`` is the
    smallest id that links lead to, the own one included.  Texts with fewer
    words than an n-gram count as one; null, empty and blank texts have none and
    are linked with nothing.  Repeated rows are documents of their own.  Null ids
    never name a group, unless none of its documents has an id.  N-grams and sets
    are told apart by 64-bit hashes.  Other columns are not read.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    texts = docs.select("text")
    members = stored(docs.mapInArrow(_members(words), "doc_id long, n long, key long, parities array<long>, sketch array<long>"), "ngram-sets")
    counts = texts.mapInArrow(_frequencies(words), "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(1 << CLASS_BITS, np.int64)
    frequency[counts["class"].to_numpy()] = counts["n"].to_numpy()
    first = texts.mapInArrow(_beginnings(words, similarity, frequency), "ngram long, key long, n int, at int")
    meetings = stored(
        first.repartition("ngram").sortWithinPartitions("ngram", "key").mapInArrow(_shared, first.schema), "meetings"
    )

    def sets(pairs: DataFrame) -> DataFrame:
        wanted = marks(pairs.select(F.explode(F.array("a", "b")).alias("key")), "key")
        found = texts.mapInArrow(_sets(words, frequency, wanted), "key long, ngrams array<long>")
        return found.dropDuplicates(["key"])

    roots = _groups(meetings, members.filter("key is not null"), sets, similarity)
    firsts = members.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"))
    if roots is not None:
        firsts = stored(firsts.join(roots, F.col("key") == F.col("_node"), "left").select(
            "key", "first", F.coalesce("root", "key").alias("root")), "firsts")
        least = firsts.groupBy("root").agg(F.min("first").alias("least"))
        firsts = firsts.join(least, "root").select("key", F.col("least").alias("first"))
    linked = members.filter("key is not null").join(firsts, "key").select("doc_id", F.col("n").alias("n_shingles"), F.col("first").alias("component_id"))
    return linked.union(members.filter("key is null").select("doc_id", "n", "doc_id"))
