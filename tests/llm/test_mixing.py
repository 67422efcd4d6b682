import random

import pytest
from pyspark.sql import functions as F

from syncweave.llm import mixing

from .texts import frame, odd_texts, prose, words


def targets(sizes):
    """Share by weight, cap, and share the excess again until nothing is above."""
    order = sorted(k for k in sizes if k is not None) + [None] * (None in sizes)
    weight = {k: i % 3 + 1 for i, k in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[k] for k in capped)
        free = [k for k in order if k not in capped]
        share = {k: left * weight[k] / sum(weight[j] for j in free) for k in free}
        above = {k for k in free if share[k] > 3 * sizes[k]}
        if not above:
            return {k: 3 * sizes[k] if k in capped else share[k] for k in order}
        capped |= above


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    texts = odd_texts() + [prose(rng, rng.randrange(0, 200)) for _ in range(200)]
    hosts = [rng.choice(["a", "a", "a", "b", "Z", "é", "tiny", None]) if i % 40 else "rare" for i in range(len(texts))]
    sizes = {}
    for t, h in zip(texts, hosts):
        sizes[h] = sizes.get(h, 0) + len(words(t))
    want = targets(sizes)
    got = mixing.mix(frame(spark, texts, hosts)).collect()
    assert len(got) == len(texts)
    taken = {}
    for r in got:
        assert r.size == len(words(texts[r.doc_id])) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size
        assert len(r.positions) == (-(-r.taken // r.size) if r.size else 0)
        assert all(0 <= p < 1 for p in r.positions) and r.positions == sorted(r.positions)
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(abs(taken[k] - want[k]) <= 1 for k in want)
    again = mixing.mix(frame(spark, texts, hosts).repartition(7)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def test_heavier_sources_gain_weight_towards_the_end(spark):
    texts = ["w " * 10] * 600
    mixed = mixing.mix(frame(spark, texts, ["a", "b", "c"] * 200))
    late = mixed.select("source", F.explode("positions").alias("p")).groupBy("source").agg(F.avg("p").alias("p"))
    mean = {r.source: r.p for r in late.collect()}
    assert mean["a"] == pytest.approx(0.5, abs=0.02) and mean["a"] < mean["b"] < mean["c"]


def test_empty_table_and_repeated_rows(spark):
    docs = frame(spark, ["a b", None], [None, None])
    assert mixing.mix(docs.limit(0)).collect() == []
    assert {r.taken for r in mixing.mix(docs.filter("text is null")).collect()} == {0}
    got = mixing.training_order(mixing.mix(docs.union(docs).withColumn("size", F.lit("x")))).collect()
    assert sorted(r.taken for r in got) == [0, 0, 2, 2]
