"""Collocations: phrases whose words occur together far more often than alone.

Phrases are counted with weighted acyclic automata.  A task sorts the word
sequences of its texts; in that order a sequence goes on from the states of the
one before it, so the automaton grows state by state.  A state stands for the
phrase that leads to it and weighs as many occurrences as sequences pass through.
States of all tasks with the same path are united and their weights added, dealt
out by path.  The parts of a phrase are looked up by following their own paths.

A phrase is never more frequent than its parts, so phrases grow from frequent
ones word by word: pairs from frequent words, three words from frequent pairs, and
so on.  Parts are told by a table of marks of fixed size, which
may let rare ones pass; the exact weights sort these out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .hashing import SEED, Words, marked, marks, mixed
from .tables import stored

LONGEST = 5
# Words whose sequences are sorted together.
WORDS_AT_ONCE = 1 << 21
PATH = [f"w{i}" for i in range(1, LONGEST + 1)]
# Marks where a piece of text ends; no UTF-8 text has this byte.
END = b"\xff"
ENDS = b".,;:!?\n\x0b\x0c\r"
BREAKS = bytes(0xFF if b in ENDS else 0x20 if b == 9 else b for b in range(256)).lower()


def pieces(text: str | None) -> list[bytes]:
    """Words in order, A-Z in lower case, with ``END`` where a piece ends."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(BREAKS).replace(END, b" \xff ")
    return [w for w in raw.split(b" ") if w]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str | None]]:
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            yield lang, text.as_py()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: occurrences of every word by language."""
    counts = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(END, None)
            names = [w.decode("utf-8", "surrogatepass") for w in words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names), pa.string()), pa.array(names, pa.string()), pa.array(words.values(), pa.int64())],
                ["lang", "word", "n"],
            )
        counts.clear()

    for lang, text in _rows(batches):
        counts[lang].update(pieces(text))
        if sum(map(len, counts.values())) > WORDS_AT_ONCE:
            yield from flush()
    yield from flush()


def _keys(lang: str, path: list[np.ndarray]) -> np.ndarray:
    """One signed hash for each phrase of a language."""
    own = xxhash.xxh64_intdigest(lang.encode("utf-8", "surrogatepass"), SEED)
    return mixed([np.full(len(path[0]), own, np.uint64), *path]).view(np.int64)


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: adds to every word its hash ``w1``."""
    hashes = Words(b" \t", ENDS)
    for batch in batches:
        w1 = hashes.of(" ".join(batch.column("word").to_pylist())).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(w1), batch.column("word"), batch.column("n")], ["lang", "w1", "word", "n"])


def _path_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: the keys of phrases, given as language and path."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        path = [c.to_numpy().view(np.uint64) for c in batch.columns[1:]]
        for lang in set(langs.tolist()):
            yield pa.RecordBatch.from_arrays([pa.array(_keys(lang, [w[langs == lang] for w in path]))], ["key"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Word hashes of many texts of one language; 0 between pieces."""
    hashes, held, size = Words(b" \t", ENDS), defaultdict(list), 0
    for lang, text in _rows(batches):
        held[lang].append(np.append(hashes.of(text), np.uint64(0)))
        size += len(held[lang][-1])
        if size > WORDS_AT_ONCE:
            yield from ((x, np.concatenate(s)) for x, s in held.items())
            held.clear()
            size = 0
    yield from ((x, np.concatenate(s)) for x, s in held.items())


def automaton(words: np.ndarray, reach: np.ndarray, shortest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """States of the sequences that start at each word and go on for ``reach``
    words: their paths (one array per word, 0 beyond the end) and weights.
    Only states ``shortest`` or more words deep are returned."""
    deepest = int(reach.max(initial=0))
    starts = np.flatnonzero(reach >= shortest)
    columns = [np.where(reach[starts] > k, words[np.minimum(starts + k, len(words) - 1)], np.uint64(0)) for k in range(deepest)]
    order = np.lexsort(columns[::-1]) if columns else starts
    columns, depth = [c[order] for c in columns], reach[starts][order]
    new = np.zeros(len(order), bool)
    new[:1] = True
    paths, weights = [], []
    for k, column in enumerate(columns, 1):
        # A sequence leaves the path of the one before it at its first other word.
        new[1:] |= column[1:] != column[:-1]
        if k < shortest:
            continue
        first = np.flatnonzero(new & (depth >= k))
        through = np.add.reduceat(depth >= k, np.flatnonzero(new)) if len(order) else np.empty(0, np.int64)
        state = np.cumsum(new)[first] - 1
        paths.append([c[first] for c in columns[:k]] + [np.zeros(len(first), np.uint64)] * (LONGEST - k))
        weights.append(through[state].astype(np.int64))
    if not paths:
        return [np.empty(0, np.uint64)] * LONGEST, np.empty(0, np.int64)
    return [np.concatenate(c) for c in zip(*paths)], np.concatenate(weights)


def _build(known: np.ndarray, size: int):
    """Task code: automata of the phrases of ``size`` words whose parts of one
    word less are both marked in ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _sequences(batches):
            if len(words) < size:
                continue
            part = [words[i : len(words) - size + 2 + i] for i in range(size - 1)]
            good = marked(known, _keys(lang, part)) & np.all([w != 0 for w in part], axis=0)
            reach = np.zeros(len(words), np.int64)
            reach[: len(good) - 1] = size * (good[:-1] & good[1:])
            paths, weights = automaton(words, reach, size)
            arrays = [pa.array([lang] * len(weights), pa.string()), *(pa.array(p.view(np.int64)) for p in paths[:size]), pa.array(weights)]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", *PATH[:size], "n"])

    return run


def _phrase(words: Column) -> list[Column]:
    """The path columns of an array of words."""
    return [F.coalesce(F.get(words, F.lit(i)), F.lit(0)).cast("long").alias(w) for i, w in enumerate(PATH)]


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", at_least: int = 100,
                 best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by score: ``lang``, ``rank``,
    ``phrase``, its occurrences ``a``, those of its two parts ``l`` and ``r``,
    all words of the language ``n`` and ``score``.

    Phrases have two to five words, do not cross punctuation or lines and occur
    ``at_least`` times.  The score, 1000 * a * n / (l * r) rounded down, is that
    of the cut into two parts that explains the phrase best.  A phrase that only
    occurs inside a longer one is left out.  Equal scores go by occurrences, then
    by phrase.  A null language counts as ``und``; null and empty texts hold no
    phrase; repeated rows count each time.  Words are told apart by 64-bit hashes.
    Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    words = stored(
        texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "words",
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    names = words.filter(F.col("n") >= at_least).select("lang", "word", "n").mapInArrow(
        _name, "lang string, w1 long, word string, n long"
    )
    none = [F.lit(0).cast("long").alias(w) for w in PATH]
    phrases, parts = None, names
    for size in range(2, LONGEST + 1):
        path = PATH[:size]
        known = marks(parts.select("lang", *path[:-1]).mapInArrow(_path_keys, "key long"), "key")
        states = texts.mapInArrow(_build(known, size), f"lang string, {', '.join(f'{w} long' for w in path)}, n long")
        frequent = states.groupBy("lang", *path).agg(F.sum("n").alias("n")).filter(F.col("n") >= at_least)
        parts = stored(frequent.select("lang", *path, *none[size:], "n"), "phrases")
        phrases = parts if phrases is None else phrases.union(parts)
    return _ranked(phrases.union(names.select("lang", "w1", *none[1:], "n")), phrases, totals, names, best)


def _ranked(counts: DataFrame, phrases: DataFrame, totals: DataFrame, names: DataFrame, best: int) -> DataFrame:
    own = F.filter(F.array(*PATH), lambda w: w != 0)
    phrases = phrases.select("lang", *PATH, F.col("n").alias("a"), own.alias("words"))
    # What a longer phrase holds, it also holds without its first or its last word.
    size = F.size("words")
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    longer = phrases.filter(size > 2).select("lang", inner.alias("inner"), "a").groupBy("lang", "inner").agg(F.max("a").alias("longer"))
    longer = longer.select("lang", *_phrase(F.col("inner")), "longer")
    left = phrases.join(longer, ["lang", *PATH], "left").filter("longer is null or longer < a")
    cuts = left.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    for name, part in (("l", F.slice("words", F.lit(1), F.col("cut"))), ("r", F.slice("words", F.col("cut") + 1, size - F.col("cut")))):
        known = counts.select(F.col("lang").alias("_lang"), *[F.col(w).alias(f"_{w}") for w in PATH], F.col("n").alias(name))
        cuts = cuts.select("*", *[c.alias(f"p{i}") for i, c in enumerate(_phrase(part))])
        same = (F.col("lang") == F.col("_lang"))
        for i, w in enumerate(PATH):
            same &= F.col(f"p{i}") == F.col(f"_{w}")
        cuts = cuts.join(known, same).drop("_lang", *[f"_{w}" for w in PATH], *[f"p{i}" for i in range(LONGEST)])
    score = F.expr("(1000 * cast(a as decimal(18, 0)) * total) div (cast(l as decimal(18, 0)) * r)")
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("score", score)
    scored = scored.groupBy("lang", "words", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("s"))
    # Phrases that tie with the last place are named before they are put in order.
    near = Window.partitionBy("lang").orderBy(F.desc("s.score"), F.desc("a"))
    chosen = scored.withColumn("place", F.rank().over(near)).filter(F.col("place") <= best)
    spelled = chosen.select("lang", "words", "a", "n", "s", F.posexplode("words").alias("at", "w1")).join(
        names.drop("n"), ["lang", "w1"]
    ).groupBy("lang", "words", "a", "n", "s").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("named"))
    order = Window.partitionBy("lang").orderBy(F.desc("s.score"), F.desc("a"), "phrase")
    return (
        spelled.withColumn("phrase", F.array_join("named.word", " ")).withColumn("rank", F.row_number().over(order).cast("long"))
        .filter(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "s.l", "s.r", "n", "s.score")
    )
