"""Small made-up documents for the tests, odd rows included."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Invented words, a full stop and a new line now and then."""
    out = []
    for _ in range(n):
        k = int(rng.random() ** 2 * vocabulary)
        out.append(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}é" if k % 7 == 0 else f"{chr(97 + k % 26)}{chr(97 + k // 26)}ly")
        if rng.random() < 0.08:
            out[-1] += rng.choice([".", ".\n", " |", "\t"])
    return " ".join(out)


def frame(spark, texts, sources=None):
    """Documents numbered from 0; ``texts`` may hold None."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    rows = [(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    """Null, empty, blank, one word, repeats, other spaces, a very long word and text."""
    rng = random.Random(5)
    return [None, "", " \n\t ", "one", "a b", "a b c", "x " * 300, "a b   c", "é" * 5000,
            prose(rng, 12_000), "same line\nsame line\n\nsame line", "# * $ % & | < >", prose(rng, 80), None, "", "one"]
