import random
from collections import Counter

from pyspark.sql import functions as F

from syncweave.llm import quality

from .texts import frame, odd_texts, prose, words


def expected(text):
    t = words(text)
    windows = [tuple(t[i : i + 3]) for i in range(len(t) - 2)]
    found = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if words(line):
            dup += line in seen
            seen.add(line)
    failed = len(t) < 50 or 100 * len(covered) > 50 * len(t)
    return (len(t), sum(map(len, t)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered), failed)


def test_figures_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = odd_texts() + [prose(rng, rng.randrange(0, 300), rng.choice([5, 60, 600])) for _ in range(80)]
    got = quality.judge(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert expected(texts[r.doc_id]) == (
            r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed), r.doc_id


def test_a_failing_host_takes_its_good_documents_along(spark):
    rng = random.Random(2)
    good = [prose(rng, 120) for _ in range(60)]
    texts = good + ["too short"] * 60 + good[:3]
    hosts = ["clean"] * 60 + ["spam"] * 60 + ["spam", "spam", None]
    kept = {r.doc_id for r in quality.judge(frame(spark, texts, hosts)).filter("kept").collect()}
    assert kept == {*range(60), 122}


def test_empty_table_clashing_names_and_repeated_rows(spark):
    docs = frame(spark, [None, "a b c"])
    assert quality.judge(docs.limit(0)).collect() == []
    twice = docs.union(docs).withColumns({"kept": F.lit("x"), "_host": F.lit(1), "doc_id": F.lit(None).cast("long")})
    got = quality.judge(twice).collect()
    assert len(got) == 4 and {r.kept for r in got} == {False}
