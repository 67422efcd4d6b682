import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syncweave.llm import tokens
from syncweave.session import run_folder

from .texts import frame, odd_texts, prose


def test_counts_match_another_tokenizer(spark):
    rng = random.Random(18)
    texts = odd_texts() + [prose(rng, rng.randrange(200)) for _ in range(40)] + ["<|endoftext|> is plain text"]
    path = run_folder(spark, "tokens-test")
    tokens.write_token_files(frame(spark, texts).coalesce(1), path)
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    want = [len(other.encode(t or "", add_special_tokens=False).ids) for t in texts]
    for block in (tokens.BLOCK, 7):
        got = tokens.document_lengths(spark, path, block=block).orderBy("document").collect()
        assert [r.n_tokens for r in got] == want and all(r.ended for r in got)
        assert [r.first_token for r in got] == np.cumsum([0, *(n + 1 for n in want)])[:-1].tolist()


def test_blocks_without_separators_and_unfinished_documents(spark, tmp_path):
    files = {"a": [1, 2, 9, 9, 3], "b": [1] * 20, "c": [9], "d": [], "e": [1] * 8 + [9], "f": [9, 1, 1, 1, 1, 9]}
    for name, ids in files.items():
        np.array(ids, "<u4").tofile(tmp_path / name)
    got = tokens.document_lengths(spark, f"file://{tmp_path}", end=9, dtype="<u4", block=3)
    rows = got.select(F.substring_index("path", "/", -1).alias("f"), "document", "n_tokens", "ended").collect()
    assert sorted(map(tuple, rows)) == [
        ("a", 0, 2, True), ("a", 1, 0, True), ("a", 2, 1, False), ("b", 0, 20, False), ("c", 0, 0, True),
        ("e", 0, 8, True), ("f", 0, 0, True), ("f", 1, 4, True)]


def test_empty_table(spark):
    path = run_folder(spark, "tokens-test")
    tokens.write_token_files(frame(spark, ["a"]).limit(0), path)
    assert tokens.document_lengths(spark, path).collect() == []
