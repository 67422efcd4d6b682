"""The corpus pipeline on a small made-up folder, with columns of clashing names."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

from .texts import frame, odd_texts, prose


def test_stages_keep_extra_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(11)
    clean = [prose(rng, 200, 5_000) for _ in range(60)]
    # Copies in short lines, which recur in too few documents to be boilerplate.
    clean[0] = "\n".join(prose(rng, 12, 5_000).replace("\n", " ") for _ in range(20))
    item = prose(rng, 60, 5_000)
    leak = f"{prose(rng, 80, 5_000)} {item} {prose(rng, 80, 5_000)}"
    texts = clean + [clean[0], clean[0], leak, "too short"] + odd_texts()
    docs = frame(spark, texts, ["site"] * len(texts))
    extra = ["a.b", "_hash", "_found", "_leaks0", "_doc", "Kept", "leaks", "_from"]
    docs.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in extra], F.lit("x").alias("Size")).write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    rows = [r.asDict() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    kept = {r["doc_id"] for r in rows}
    assert set(range(60)) <= kept and not kept & {60, 61, 62, 63}
    assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in extra)
    assert all(r["size"] > 0 and "Size" not in r for r in rows)
    read = [r["positions"][0] for r in rows if r["positions"]]
    assert read == sorted(read) and all(r["positions"] for r in rows[: len(read)])
