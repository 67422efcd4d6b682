import random

import numpy as np
import xxhash

from syncweave.llm import simhash

from .texts import frame, odd_texts, prose, words


def expected_print(text):
    t = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(t[i : i + 3]) for i in range(max(1, len(t) - 2))] if t else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def expected_components(prints, distance=3):
    """prints: {id: fingerprint}; compares all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def near_copies(rng, text, n):
    out = []
    for _ in range(n):
        t = text.split(" ")
        t[rng.randrange(len(t))] = "changed"
        out.append(" ".join(t))
    return out


def test_components_match_all_pairs(spark):
    rng = random.Random(4)
    texts = odd_texts() + [prose(rng, 60) for _ in range(60)]
    for _ in range(6):
        texts += near_copies(rng, prose(rng, 300), 12)
    texts += [texts[20].upper(), texts[20]]
    got = simhash.near_duplicates(frame(spark, texts)).collect()
    prints = {i: expected_print(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    want = expected_components(prints)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(texts) - 30


def test_trie_join_on_dense_and_chained_fingerprints(spark):
    rng = random.Random(6)
    values = [rng.getrandbits(64) for _ in range(300)]
    chain = [rng.getrandbits(64)]
    for _ in range(60):  # each within 3 bits of the one before
        x = chain[-1]
        for b in rng.sample(range(64), 3):
            x ^= 1 << b
        chain.append(x)
    centre = rng.getrandbits(64)
    ball = [centre ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i, 12)]
    prints = dict(enumerate({*values, *chain, *ball, 0, 2**64 - 1, 1 << 63, 7}))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    docs = spark.createDataFrame(rows, "doc_id long, fp long")
    got = {r.doc_id: r.component_id for r in simhash.with_components(docs).collect()}
    assert got == expected_components(prints)


def test_small_blocks_of_node_pairs_give_the_same_groups(monkeypatch):
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 20, 3000, dtype=np.uint64))
    whole = simhash.near_roots(values, 4, 2)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    assert (simhash.near_roots(values, 4, 2) == whole).all()


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(7)
    a, b = prose(rng, 200), prose(rng, 200)
    docs = frame(spark, [None, a, b, a, "", b, a])
    twice = docs.union(docs)
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(twice).collect()) == [0, 1, 2]
    nameless = twice.selectExpr("cast(null as bigint) doc_id", "text", "1 as root")
    assert len(simhash.drop_near_duplicates(nameless).collect()) == 3
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
