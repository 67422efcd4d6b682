import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from syncweave.llm import phrases
from syncweave.llm.hashing import SLOT_BITS, Words

from .texts import odd_texts, prose


def expected(rows, at_least, best):
    """Counts every phrase of every text."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(own)
            counts.update((lang, tuple(own[i : i + k])) for k in range(1, 6) for i in range(len(own) - k + 1))
    frequent = {x: a for x, a in counts.items() if a >= at_least and len(x[1]) > 1}
    inside = set()
    for (lang, words), f in frequent.items():
        for k in range(2, len(words)):
            inside |= {(lang, p) for i in range(len(words) - k + 1) if 100 * f >= 100 * counts[lang, p := words[i : i + k]]}
    out = {}
    for (lang, words), a in frequent.items():
        if (lang, words) in inside:
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append(
            (-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {(lang, n, p.decode(), -a, left, right, totals[lang], -s)
            for lang, found in out.items() for n, (s, a, p, left, right) in enumerate(sorted(found)[:best], 1)}


@pytest.mark.parametrize("best", [7, 2000])
def test_equals_counting_every_phrase(spark, best):
    rng = random.Random(8)
    fixed = ["terms of use apply to all", "New York City", "é ü é ü é ü é ü", "a a a a a a a", "one\x00two b"]
    rows = [(None, t) for t in odd_texts()[:-7]]
    for i in range(200):
        text = prose(rng, rng.randrange(1, 60), 40)
        for _ in range(rng.randrange(4)):
            text += rng.choice([" ", ", ", "\n", "\t"]) + rng.choice(fixed)
        rows.append((rng.choice(["en", "en", "en", "de", None, ""]), text))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = [tuple(r) for r in phrases.collocations(docs, at_least=8, best=best).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 8, best)


def test_automaton_weighs_every_phrase():
    rng = np.random.default_rng(2)
    words = rng.integers(1, 4, 500).astype(np.uint64)
    reach = np.minimum(rng.integers(0, 6, 500), 500 - np.arange(500))
    paths, weights = phrases.automaton(words, reach, 2)
    found = {tuple(int(w) for w in p if w): int(n) for p, n in zip(zip(*paths), weights)}
    counted = Counter(tuple(words[i : i + k].tolist()) for i in range(500) for k in range(2, reach[i] + 1))
    assert found == counted


def test_longer_phrases_grow_from_frequent_ones_only():
    """Every pair is frequent here, but few phrases of three words are."""
    rng = random.Random(5)
    own = [rng.choice("abcdefghij") for _ in range(5000)]
    counts = Counter(tuple(own[i : i + 3]) for i in range(len(own) - 2))
    frequent = {p for p, n in counts.items() if n >= 9}
    texts = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [" ".join(own)]})
    hashes = Words()
    paths = [hashes.of(" ".join(p[i] for p in frequent)) for i in range(3)]
    known = np.zeros(1 << SLOT_BITS, np.int64)
    for key in phrases._keys("en", paths):
        known[(key >> 6) & (len(known) - 1)] |= np.int64(1) << (key & 63)
    rows = sum(len(b) for b in phrases._build(known, 4)(iter([texts])))
    grown = {p for p in zip(own, own[1:], own[2:], own[3:]) if p[:3] in frequent and p[1:] in frequent}
    assert 0 < rows == len(grown)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
