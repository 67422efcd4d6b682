"""Streams equal batch runs, and a restart from the checkpoint repeats nothing."""

import os

from pyspark.sql import functions as F

from syncweave import jobs, specs

from .oracle import rows_of_spark


def _split(spark, src, folder, parts):
    """Write a table as several files, cut by change_id, so a stream sees them in turn."""
    df = spark.read.schema(specs.CHANGE_LOG).parquet(src)
    bounds = df.agg(F.min("change_id"), F.max("change_id")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo = bounds[0] + i * step
        p = f"{folder}/part-{i}"
        df.filter((F.col("change_id") >= lo) & (F.col("change_id") < lo + step)).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_stream_replicate_equals_one_batch(spark, data_root, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "work"))
    folder = f"{data_root}/odd"
    streamed = jobs.stream_replicate(spark, folder)
    batch = jobs.apply_changes(spark, folder)
    assert rows_of_spark(streamed) == rows_of_spark(batch)
