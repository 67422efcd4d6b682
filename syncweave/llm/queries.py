"""The training-data operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from . import chunks, decontaminate, jaccard, lexical, mixing, phrases, pseudonyms, quality, repeats, simhash, templates, tokens, warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen before."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def archived(pages: DataFrame) -> DataFrame:
    """Write pages to web archives and tell, from what is read back, how each
    was stored: payload size and digest, record type, and the page it revisits."""
    path = run_folder(pages.sparkSession, "warc")
    warc.write_pages(pages, path, "2026-01-01T00:00:00Z")
    records = warc.read_records(pages.sparkSession, path)
    # Payloads are measured before the join, so they take no part in it.
    measured = records.withColumns({
        "size": F.octet_length("payload").cast("long"),
        "digest": F.when(F.col("type") == "response", warc.payload_digest(F.col("payload")))
        .otherwise(F.substring_index("payload_digest", ":", -1)),
        "page": F.when(F.col("type") == "metadata", F.regexp_extract(F.col("payload").cast("string"), r"page-id: (-?\d+)", 1)),
    }).drop("payload", "http_header")
    found = warc.captures(measured).select(
        F.col("metadata.page").try_cast("long").alias("page_id"), "capture.record_id", "capture.size",
        "capture.digest", "capture.type", "capture.refers_to",
    )
    target = found.filter("type = 'response'").select(
        F.col("record_id").alias("_id"), F.col("page_id").alias("_page"), F.col("size").alias("_size")
    )
    # Responses look themselves up, so that rows without a target do not all meet in one task.
    return found.join(target, F.coalesce("refers_to", "record_id") == F.col("_id"), "left").select(
        "page_id", F.coalesce("_size", "size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), F.col("_page")).alias("refers_to"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a web archive and read back."""
    return archived(_table(spark, data_dir, "pages"))


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold."""
    return chunks.drop_repeated_chunks(_table(spark, data_dir, "documents").select("doc_id", "text"))


def line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in others."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return templates.drop_recurring_lines(docs, counts=True)


def private_values(spark: SparkSession, data_dir: str, key: str = "replace this key") -> DataFrame:
    """Every document with its personal numbers and dates replaced.  Pass a
    secret key of your own: who knows it can undo the replacement."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group that near ones link it to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each benchmark item found in a document, with its best window."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, _table(spark, data_dir, "benchmark")).drop("text")
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures and the verdict for every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return quality.judge(docs, keep_text=False).drop("source")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, counted in flat token files made of the texts."""
    path = run_folder(spark, "token-files")
    tokens.write_token_files(_table(spark, data_dir, "documents").select("text"), path)
    name = F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)", 0)
    shard = F.concat_ws("-", F.regexp_extract(name, r"part-(\d+)", 1), F.regexp_extract(name, r"-c(\d+)$", 1))
    return tokens.document_lengths(spark, path).select(shard.alias("shard"), "document", "first_token", "n_tokens")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weight."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.training_order(mixing.mix(docs, keep_text=False).drop("source"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word sequences."""
    return jaccard.similar_groups(_table(spark, data_dir, "documents"))
