import random

from syncweave.llm import repeats

from .texts import frame, odd_texts, prose


def expected(texts, length=100):
    seen, out = set(), {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        gone = bytearray(len(b))
        for s in range(len(b) - length + 1):
            w = b[s : s + length]
            if w in seen:
                gone[s : s + length] = b"\1" * length
            seen.add(w)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone) if not g))
    return out


def check(spark, texts, **options):
    want = expected(texts)
    got = repeats.remove_repeats(frame(spark, texts).repartition(3), **options).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id
    return want


def test_removed_bytes_match_a_plain_search(spark):
    rng = random.Random(12)
    texts = odd_texts()
    passages = [prose(rng, 60) for _ in range(5)]
    for _ in range(60):
        t = prose(rng, rng.randrange(5, 200))
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) - 120)
            cut = rng.randrange(len(t))
            t = t[:cut] + p[a : a + rng.randrange(90, 300)] + t[cut:]
        texts.append(t)
    texts += [texts[20], texts[20][7:], "ab" * 200, "ab" * 90 + "c" + "ba" * 90, "x" * 99, "x" * 100, "x" * 101]
    want = check(spark, texts)
    assert sum(bool(x[1]) for x in want.values()) > 25


def test_pieces_of_long_texts_give_the_same(spark):
    rng = random.Random(13)
    p = prose(rng, 400)
    check(spark, [p, p[50:1200], "ab" * 500, prose(rng, 50) + p[:700]], piece=150)


def test_null_ids_repeated_rows_and_empty_table(spark):
    rng = random.Random(14)
    a, b = prose(rng, 80), prose(rng, 80)
    docs = spark.createDataFrame([(1, a, "x"), (1, a, "x"), (2, a + b, "x"), (None, b, None)], "doc_id long, text string, part string")
    got = sorted((r.doc_id or 0, r.n_removed, len(r.kept)) for r in repeats.remove_repeats(docs).collect())
    n, m = len(a.encode()), len(b.encode())
    assert [x for x in got if x[0] == 1] == [(1, 0, n)] * 2
    assert sum(x[1] for x in got) == n + m and len(got) == 4
    assert repeats.remove_repeats(docs.limit(0)).collect() == []
