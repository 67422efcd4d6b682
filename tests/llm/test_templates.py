import random

from syncweave.llm import templates

from .texts import frame, odd_texts, prose


def line(rng, n=12):
    return prose(rng, n).replace("\n", " ")


def test_recurring_templates_go_and_their_first_line_stays(spark):
    rng = random.Random(10)
    texts = []
    for i in range(60):
        lines = [line(rng) for _ in range(4)]
        if i % 2:  # a counter and a changing name are variable fields
            lines.insert(2, f"Page {i} was read by {rng.choice('abcdefgh')}name at our old site today again")
        if i % 3 == 0:
            lines.append("All rights are kept by the owner of this page")
        lines.append("so it goes")
        texts.append("\n".join(lines))
    got = {r.doc_id: r for r in templates.drop_recurring_lines(frame(spark, texts).coalesce(1), counts=True).collect()}
    seen = set()
    for i, t in enumerate(texts):
        want = []
        for x in t.split("\n"):
            kind = x.split(" ")[0] if x.startswith(("Page", "All rights")) else None
            if kind is None or kind not in seen:
                want.append(x)
            seen.add(kind)
        assert got[i].text == "\n".join(want), i
        assert got[i].n_lines - got[i].n_dropped == len(want)


def test_unrelated_lines_of_one_leaf_stay(spark):
    rng = random.Random(11)
    texts = ["it was the " + line(rng, 9) for _ in range(80)]
    texts = [" ".join(t.split()[:12]) for t in texts]
    got = templates.drop_recurring_lines(frame(spark, texts)).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(texts))


def test_odd_texts_repeated_rows_and_other_columns(spark):
    texts = odd_texts()
    docs = frame(spark, texts).withColumnRenamed("lang", "row").withColumnRenamed("source", "leaf")
    twice = docs.union(docs.selectExpr("cast(null as bigint) doc_id", "text", "row", "leaf", "n_chars"))
    got = templates.drop_recurring_lines(twice)
    assert got.columns == docs.columns
    rows = got.collect()
    assert sorted((r.doc_id, r.text) for r in rows if r.doc_id is not None) == sorted(
        enumerate(texts), key=lambda x: x[0])
    assert len(rows) == 2 * len(texts)
    copies = docs.filter("doc_id = 12")
    for _ in range(4):
        copies = copies.union(copies)
    kept = [r.text for r in templates.drop_recurring_lines(copies).collect()]
    assert len(kept) == 16 and sum(texts[12].split("\n")[0] in t for t in kept) in (1, 16)
    assert templates.drop_recurring_lines(docs.limit(0)).collect() == []


def test_a_leaf_holds_several_templates(spark):
    rng = random.Random(12)
    fixed = "Read more about the history of this old town and its people"
    names = [f"{a}{b}son" for a in "abcdefgh" for b in "vwxyz"]
    named = [f"Read more about {n} and all other writers of our daily paper" for n in names]
    second = [f"Read more about cheap flights from {n} to every city in Europe" for n in names[:20]]
    lines = [fixed] * 60 + named + second
    rng.shuffle(lines)
    got = templates.drop_recurring_lines(frame(spark, lines).coalesce(1)).collect()
    left = [r.text for r in got if r.text]
    assert len(got) == len(lines) and len(left) == 3
    assert {t.split()[-1] for t in left} == {"people", "paper", "Europe"}


def test_long_lines_recur_in_fewer_documents(spark):
    rng = random.Random(13)
    long, middle, short = line(rng, 55), line(rng, 25), line(rng, 12)
    own = [line(rng, 20) for _ in range(9)]
    shared = [[long] * (i < 2) + [middle] * (i < 4) + [short] * (i < 6) for i in range(9)]
    texts = ["\n".join([x, *more]) for x, more in zip(own, shared)]
    got = {r.doc_id: r.text for r in templates.drop_recurring_lines(frame(spark, texts).coalesce(1)).collect()}
    assert got[0] == texts[0] and long not in got[1]
    assert all(middle not in got[i] for i in (1, 2, 3))
    assert all(short in got[i] for i in range(6)) and all(own[i] in got[i] for i in range(9))


def test_short_lines_recur_in_more_documents(spark):
    rng = random.Random(14)
    own = [line(rng, 20) for _ in range(70)]
    texts = [f"{x}\n\nAll rights reserved.\nPage {i} of 70\nyes" for i, x in enumerate(own)]
    got = {r.doc_id: r.text for r in templates.drop_recurring_lines(frame(spark, texts).coalesce(1)).collect()}
    assert got == {i: texts[0] if i == 0 else f"{x}\n\nyes" for i, x in enumerate(own)}
