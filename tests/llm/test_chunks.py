import random

import numpy as np

from syncweave.llm import chunks, queries

from .texts import frame, odd_texts, prose


def plain_ends(raw, mean, longest):
    """The rolling hash as it is defined, one byte after another."""
    ends, h, last = [], 0, 0
    for i, b in enumerate(raw):
        h = (h * 2 + int(chunks.GEAR[b])) % (1 << 16)
        if h < (1 << 16) // mean or i + 1 == len(raw) or i + 1 - last == longest:
            ends.append(i + 1)
            last = i + 1
    return ends


def expected(texts, mean=32, longest=512, least=80):
    seen, out = set(), []
    for t in texts:
        raw, a, gone = (t or "").encode(), 0, []
        for b in plain_ends(raw, mean, longest):
            if raw[a:b] in seen:
                if gone and gone[-1][1] == a:
                    gone[-1][1] = b
                else:
                    gone.append([a, b])
            seen.add(raw[a:b])
            a = b
        gone = [g for g in gone if g[1] - g[0] >= least]
        out.append((len(raw), sum(b - a for a, b in gone), len(gone)))
    return out


def test_chunk_ends_follow_the_rolling_hash():
    rng = random.Random(15)
    for t in odd_texts() + [prose(rng, 900)]:
        raw = (t or "").encode()
        assert chunks.chunk_ends(np.frombuffer(raw, np.uint8), 32, 64).tolist() == plain_ends(raw, 32, 64)


def test_shared_passages_are_removed_but_for_the_first(spark):
    rng = random.Random(16)
    passages = [prose(rng, 70) for _ in range(4)]
    texts = odd_texts() + [prose(rng, 100) + passages[i % 4] + prose(rng, i) for i in range(40)]
    got = chunks.drop_repeated_chunks(frame(spark, texts).repartition(3)).collect()
    want = expected(texts)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in got} == dict(enumerate(want))
    assert sum(x[1] > 200 for x in want[-36:]) > 30
    assert all(len(r.kept) == r.n_bytes - r.n_removed for r in got)


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = prose(random.Random(17), 100)
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed > 0) for r in chunks.drop_repeated_chunks(docs).collect())
    assert got == [(0, False), (1, False), (1, False), (2, True)]
    assert chunks.drop_repeated_chunks(docs.limit(0)).collect() == []


def test_query_returns_documents_without_repeats_too(spark, tmp_path):
    rng = random.Random(18)
    passage = prose(rng, 100)
    texts = [passage, prose(rng, 60), passage + prose(rng, 60), None, ""]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.repeated_chunks(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(len(texts)))
    assert [i for i in got if got[i].n_removed > 0] == [2]
    assert bytes(got[1].kept).decode() == texts[1]
