import math
import random
import re
from collections import Counter

import pytest

from syncweave.llm import lexical

from .texts import prose


def expected(docs, items, count=10):
    """Scores of all documents for all items, worked out one by one."""
    found = [(i, [t.translate(LOWER) for t in re.findall(TERM, x or "")]) for i, x in docs]
    n_docs, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    held = Counter(t for _, own in found for t in set(own))
    rows = []
    for item, text in items:
        scores = []
        for doc, own in found:
            score = 0
            for term in {t.translate(LOWER) for t in re.findall(TERM, text or "")}:
                df, tf = held[term], own.count(term)
                if tf:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * len(own) * n_docs // total)))
            if score > 0:
                scores.append((-score, doc is None, doc))
        rows += [(item, k, doc, -s) for k, (s, _, doc) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows, key=str)


TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    docs = [(i, prose(rng, 5 + i * 7 % 90)) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(15)]  # ties
    docs += [(400, None), (401, ""), (402, " .,;"), (None, docs[9][1]), (403, "ÀB c ÀB x9-X9 àb"), (404, prose(rng, 6000))]
    items = [(i, prose(rng, 25)) for i in range(12)]
    items += [(50, "x9 Àb C"), (51, None), (52, "nowhere-to-be-found"), (53, docs[7][1]), (53, docs[7][1]), (None, docs[3][1])]
    return docs, items


def test_equals_scoring_every_document(spark, tables):
    docs, items = tables
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    i = spark.createDataFrame(items, "item_id long, text string")
    rows = [tuple(r) for r in lexical.search(d, i, segment=64).collect()]
    assert sorted(rows, key=str) == expected(docs, list(dict.fromkeys(items)))


def test_items_in_several_rounds(spark, tables, monkeypatch):
    docs, items = tables
    d = spark.createDataFrame(docs, "doc_id long, text string")
    i = spark.createDataFrame(items, "item_id long, text string")
    whole = lexical.search(d, i).collect()
    monkeypatch.setattr(lexical, "QUERY_BYTES", 1000)
    assert sorted(map(str, lexical.search(d, i).collect())) == sorted(map(str, whole))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.search(none, items).collect() == []
    assert lexical.search(none, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
