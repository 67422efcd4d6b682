import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from syncweave.llm import jaccard
from syncweave.llm.jaccard import similar_groups

from .texts import frame, odd_texts, prose, words


def shingles(text):
    own = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(text)]
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def expected(texts):
    """Groups by comparing all pairs."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def edited(rng, text, changes):
    own = text.split(" ")
    for _ in range(changes):
        own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
    return " ".join(own)


def families():
    """Copies with few to many edits, chains of edits, a common passage, short texts."""
    rng = random.Random(11)
    common = prose(rng, 60)
    texts = odd_texts()
    for size in (2, 5, 30, 70):
        base = prose(rng, rng.randrange(60, 300))
        texts += [edited(rng, base, rng.randrange(0, 9)) for _ in range(size)]
    for _ in range(3):
        text = prose(rng, 200)
        for _ in range(12):
            text = edited(rng, text, 2)
            texts.append(text)
    texts += [common + " " + prose(rng, rng.randrange(0, 30)) for _ in range(40)]
    texts += [prose(rng, rng.randrange(1, 9), 5) for _ in range(60)]
    texts += [prose(rng, 100) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "FIRST_LEADERS", 2)
    monkeypatch.setattr(jaccard, "PIECE", 7)
    texts = families()
    rows = similar_groups(frame(spark, texts).repartition(3)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts)
    assert len(rows) == len(texts)


def test_few_unlike_sets_are_paired(spark, monkeypatch):
    """Edits leave 80 texts a common half each; comparing all would take 3160 pairs."""
    rng, paired, stored = random.Random(3), [], jaccard.stored

    def counted(df, label):
        out = stored(df, label)
        if label == "pairs":
            paired.append(out.count())
        return out

    monkeypatch.setattr(jaccard, "stored", counted)
    base = prose(rng, 150)
    texts = [edited(rng, base, 3) for _ in range(80)]
    rows = similar_groups(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts)
    assert 0 < sum(paired) < 1000


def test_parities_of_different_sizes_never_exceed_the_difference(spark):
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in (100, 500, 520, 1000, 1100)]
    sets += [s[: len(s) * 9 // 10] for s in sets]
    rows = [(i, j, a.tolist(), b.tolist()) for i, a in enumerate(map(jaccard._parities, sets)) for j, b in enumerate(map(jaccard._parities, sets))]
    found = spark.createDataFrame(rows, "i int, j int, a array<long>, b array<long>").select("i", "j", jaccard._differ(F.col("a"), F.col("b")))
    for i, j, bits in found.collect():
        assert bits <= len(np.setxor1d(sets[i], sets[j]))


def test_tree_walk_equals_set_overlaps():
    rng = np.random.default_rng(4)
    leader = rng.integers(0, 400, 300)
    leader = np.unique(leader)[::-1].copy()
    others = [leader[: rng.integers(1, len(leader) + 1)] for _ in range(30)]
    others += [np.unique(rng.choice(leader, rng.integers(150, 300)))[::-1].copy() for _ in range(30)]
    others += [np.unique(np.concatenate([leader, rng.integers(400, 480, k)]))[::-1].copy() for k in range(80)]
    others.sort(key=list)
    near = [i for i, o in enumerate(others)
            if 5 * len(set(o) & set(leader)) >= 4 * len(set(o) | set(leader))]
    assert near and jaccard.partners(leader, others, Fraction(4, 5)) == near


def test_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (7, "A b c d e f"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(rows).collect()), key=str) == [(7, 2, 7), (None, 0, None), (None, 2, 7)]
    assert similar_groups(rows.limit(0)).collect() == []
