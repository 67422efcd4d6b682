"""From raw documents to a training mix.

Each stage works on all that the one before kept: rules reject poor documents
and hosts, boilerplate lines go, one document of each group of near copies
stays, documents that hold benchmark passages go, and the rest is mixed by
source and put in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncweave.llm import decontaminate, mixing, quality, simhash, templates
from syncweave.llm.tables import stored


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that mostly do."""
    return quality.keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents."""
    return templates.drop_recurring_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with near fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.drop_leaks(docs, items)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, with the words to take from each."""
    return mixing.training_order(mixing.mix(docs))


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` of a folder, storing what each keeps."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
