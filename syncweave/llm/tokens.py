"""Flat token files, and the documents found in them by their separators.

A token file is nothing but ids, two bytes each, with an end-of-document id
after every document; there is no index.  To count tokens per document, blocks
of ids are searched for the separator in one vector operation each.  A document
may start in an earlier block, so where the last separator before a block stood
is worked out by a running maximum over the blocks of the file.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# How the vocabulary's authors split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 50256
ID = np.dtype("<u2")
DOCUMENTS_PER_FILE = 5000
BLOCK = 1 << 20


def encode(text: Column, vocabulary: str) -> Column:
    """The ids of a text as bytes.  ``vocabulary`` is a file of byte ranks on
    the driver; it is sent to the tasks (about a megabyte)."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    if max(ranks.values()) >= END_OF_DOCUMENT:
        raise ValueError("the vocabulary uses the end-of-document id")
    sent = SparkSession.getActiveSession().sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        import tiktoken

        if not hasattr(sent, "_encoding"):
            sent._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=sent.value, special_tokens={})
        return pd.Series([np.array(sent._encoding.encode_ordinary(t or ""), ID).tobytes() for t in texts])

    return ids.asNondeterministic()(text)


def write_token_files(docs: DataFrame, path: str, text: str = "text", vocabulary: str | None = None) -> None:
    """Write the ids of all documents to gzipped flat files in the new folder ``path``.

    A null or empty text is a document without ids.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    # The writer puts its line separator after each row: here, the separator id.
    separator = np.array([END_OF_DOCUMENT], ID).tobytes().decode("latin-1")
    docs.select(encode(F.col(text), vocabulary).cast("string").alias("value")).write.options(
        lineSep=separator, encoding="ISO-8859-1", compression="gzip", maxRecordsPerFile=DOCUMENTS_PER_FILE
    ).text(path)


def _find_separators(end: int, dtype: np.dtype, block: int):
    """Task code: a row per block with its length and where separators stand."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data = content.as_py()
                data = zlib.decompress(data, 31) if data[:2] == b"\x1f\x8b" and path.as_py().endswith(".gz") else data
                ids = np.frombuffer(data, dtype)
                starts = range(0, max(1, len(ids)), block)
                found = [np.flatnonzero(ids[a : a + block] == end) + a for a in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(found)), pa.array(starts, pa.int64()),
                     pa.array([min(a + block, len(ids)) for a in starts], pa.int64()),
                     pa.array(found, pa.list_(pa.int64()))],
                    ["path", "start", "stop", "ends"],
                )

    return run


def document_lengths(spark: SparkSession, path: str, end: int = END_OF_DOCUMENT, dtype: str = "<u2",
                     block: int = BLOCK) -> DataFrame:
    """``path``, ``document`` (from 0 in its file), ``first_token``, ``n_tokens``.

    Ids after the last separator of a file are one more document, whose
    ``ended`` is false.  An empty file has no document.  Files are read whole,
    so they should stay well below the 2 GB that Spark takes in one row.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    blocks = files.mapInArrow(
        _find_separators(end, np.dtype(dtype), block), "path string, start long, stop long, ends array<long>"
    )
    # A file has one row per block, so this window holds a few thousand rows at most.
    order = Window.partitionBy("path").orderBy("start")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.select(
        "path", "stop", "ends",
        F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("seen"),
        F.lead("start").over(order).isNull().alias("last"),
    )
    final = F.coalesce(F.get("ends", F.size("ends") - 1), "before")
    rest = F.when(F.col("last") & (F.col("stop") > final + 1), F.array("stop")).otherwise(F.array().cast("array<long>"))
    each = placed.select("path", "before", "seen", "ends", F.posexplode(F.concat("ends", rest)).alias("k", "at"))
    first = F.when(F.col("k") > 0, F.get("ends", F.col("k") - 1)).otherwise(F.col("before")) + 1
    return each.select(
        "path", (F.col("seen") + F.col("k")).alias("document"), first.alias("first_token"),
        (F.col("at") - first).alias("n_tokens"), (F.col("k") < F.size("ends")).alias("ended"),
    )
