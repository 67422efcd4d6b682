"""Web archives (WARC): writing pages as captures and putting captures together.

A capture is a response, or a revisit of an earlier equal payload, with the
request that led to it and a metadata record.  These name the response in
``WARC-Concurrent-To``, and only through that are they joined again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
# Captures in one file: a file is read whole by one task.
CAPTURES_PER_FILE = 2000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
          "payload_digest string, http_header string, payload binary")


def payload_digest(data: Column) -> Column:
    """SHA-1 in base 32, as archives write it: 20 bits of hex make 4 letters."""
    hexed = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexed, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uuid(*parts: Column) -> Column:
    h = F.md5(F.concat_ws("\n", *parts))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def _record(kind: Column | str, record_id: Column, content_type: str, block: Column, *fields: tuple[str, Column]) -> Column:
    """One record without the blank lines that end it; null fields are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields, ("Content-Type", F.lit(content_type)),
             ("Content-Length", F.octet_length(block).cast("string"))]
    named = [F.when(v.isNotNull(), F.concat(F.lit(f"{n}: "), v)) for n, v in lines]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *named), F.lit(END), block)


def write_pages(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a request, a response or revisit, and a metadata record per page.

    Of pages with equal payloads, that with the largest id is the response, and
    the others revisit it.  A null payload is empty.  An address that names no
    host, or is none at all, is kept as it is.  Rows repeated whole are
    written with the same record ids, so they count as one capture.  The files
    are written by Spark, so ``path`` can be in any store; ``path`` must be new.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(page_id).cast("string").alias("page"), F.col(page_id).alias("n"),
        F.regexp_replace(F.col(url), r"[\x00-\x20]", "%20").alias("url"), body.alias("body"),
        payload_digest(body.cast("binary")).alias("digest"),
    )
    # The digest alone tells the response of a group, so texts are not grouped.
    last = rows.groupBy("digest").agg(F.max(F.struct("n", "url")).alias("last"))
    rows = rows.join(last, "digest")
    own, first = (_uuid(F.col("digest"), *p) for p in ((F.col("page"), F.col("url")), (F.col("last.n").cast("string"), F.col("last.url"))))
    rows = rows.withColumns({"id": own, "first": F.when(own != first, first)})
    again = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("body").cast("string"), F.lit(END))
    about = (("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit(date)))
    beside = (*about, ("WARC-Concurrent-To", F.col("id")))
    host, rest = F.try_parse_url("url", F.lit("HOST")), F.regexp_replace(F.col("url"), "^[a-zA-Z]+://[^/]*", "")
    get = F.concat(F.lit("GET "), F.when(rest.startswith("/"), rest).otherwise("/"), F.lit(" HTTP/1.1\r\nHost: "),
                   F.coalesce(host, F.lit("")), F.lit(END))
    records = F.array(
        _record("request", _uuid(F.lit("request"), F.col("id")), "application/http; msgtype=request", get, *beside),
        _record(F.when(again, "revisit").otherwise("response"), F.col("id"), "application/http; msgtype=response",
                F.concat(http, F.when(again, "").otherwise(F.col("body"))), *about,
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                ("WARC-Profile", F.when(again, REVISIT)), ("WARC-Refers-To", F.col("first"))),
        _record("metadata", _uuid(F.lit("metadata"), F.col("id")), "application/warc-fields",
                F.concat(F.lit("page-id: "), F.coalesce("page", F.lit("")), F.lit("\r\n")), *beside),
    )
    # What ends a record is what the writer puts after each row.
    rows.select(F.explode(records).alias("value")).write.options(
        lineSep=END, compression="gzip", maxRecordsPerFile=3 * CAPTURES_PER_FILE
    ).text(path)


def _parse(data: bytes) -> Iterator[tuple]:
    """The records of one archive file; lengths, not blank lines, end a record."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        version, *lines = data[at:end].decode("utf-8", "replace").lstrip("\r\n").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        field = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(field["content-length"])
        block, header = data[start:at], None
        if field.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            header = head.decode("utf-8", "replace")
        yield (field.get("warc-record-id"), field.get("warc-type"), field.get("warc-concurrent-to"),
               field.get("warc-refers-to"), field.get("warc-target-uri"), field.get("warc-date"),
               field.get("warc-payload-digest"), header, block)
        at += 4


def _unzipped(data: bytes) -> bytes:
    """Plain files as they are; of compressed ones all members."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) or data


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split(" ")[0] for c in RECORD.split(", ")]
    for batch in batches:
        for content in batch.column("content"):
            rows = list(_parse(_unzipped(content.as_py())))
            if rows:
                columns = [pa.array(c, pa.binary() if n == "payload" else pa.string()) for n, c in zip(names, zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``, plain or gzipped.  A file is read whole, so
    files should stay well below the 2 GB that Spark takes in one row."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit: ``capture``, ``request``, ``metadata``.

    A capture without a request or metadata record has null there.  Records
    repeated under one id count once.
    """
    def of(*kinds: str) -> DataFrame:
        return records.filter(F.col("type").isin(*kinds)).dropDuplicates(["record_id"])

    def beside(kind: str) -> DataFrame:
        found = of(kind).select(F.col("concurrent_to").alias("_to"), F.struct(*records.columns).alias(kind))
        return found.groupBy("_to").agg(F.first(kind).alias(kind))

    out = of("response", "revisit").select(F.struct(*records.columns).alias("capture"))
    for kind in ("request", "metadata"):
        out = out.join(beside(kind), F.col("capture.record_id") == F.col("_to"), "left").drop("_to")
    return out
