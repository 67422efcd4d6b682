import random
from collections import Counter

from syncweave.llm import decontaminate as d

from .texts import frame, odd_texts, prose


def brute(text, items):
    """Every window of every item's length against that item."""
    w, out = d.tokens(text), {}
    for item_id, t in items:
        want = d.tokens(t)
        size = min(len(want), len(w))
        if not want or not size:
            continue
        best = max(
            d._similarity(Counter(d.shingles(w[i : i + size])), Counter(d.shingles(want))) for i in range(len(w) - size + 1)
        )
        if best >= 0.8:
            out[item_id] = best
    return out


def test_planted_passages_match_a_plain_search(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, n)) for i, n in enumerate([3, 5, 14, 20, 30, 40, 59, 25, 25])]
    items += [(100, None), (None, "a b c"), (101, ""), (102, items[3][1])]
    texts = [t for t in odd_texts() if len(t or "") < 5000]
    for _ in range(40):
        words = prose(rng, 150).split(" ")
        leak = rng.choice(items[:9])[1].split(" ")
        change = rng.randrange(4)
        if change == 1:
            leak[rng.randrange(len(leak))] = "changed"
        elif change == 2:
            leak.insert(len(leak) // 2, "added")
        elif change == 3:
            leak = [x.upper() + "!!" for x in leak]
        texts.append(" ".join(words[:70] + leak + words[70:]))
    texts += [items[6][1], " ".join(items[6][1].split(" ")[:-3])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = d.find_leaks(frame(spark, texts), table).collect()
    usable = [x for x in items if x[0] is not None]
    want = {i: brute(t, usable) for i, t in enumerate(texts)}
    assert {r.doc_id: {x.item_id: x.similarity for x in r.leaks} for r in got} == want
    assert sum(map(bool, want.values())) > 15
    kept = d.drop_leaks(frame(spark, texts), table)
    assert {r.doc_id for r in kept.collect()} == {i for i, x in want.items() if not x}


def test_benchmark_in_blocks_empty_tables_and_repeated_rows(spark, monkeypatch):
    rng = random.Random(9)
    items = [(i, prose(rng, 20)) for i in range(12)]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, [items[3][1] + " and " + items[7][1], prose(rng, 90)])
    docs = docs.union(docs)
    monkeypatch.setattr(d, "BLOCK_CHARS", 400)
    got = [sorted(x.item_id for x in r.leaks) for r in d.find_leaks(docs, table).collect()]
    assert sorted(got) == [[], [], [3, 7], [3, 7]]
    assert d.drop_leaks(docs, table.limit(0)).count() == 4
    assert d.drop_leaks(docs.limit(0), table).collect() == []
