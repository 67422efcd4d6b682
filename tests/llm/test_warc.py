import base64
import gzip
import hashlib

from syncweave.llm import queries, warc
from syncweave.session import run_folder

# Made-up pages; one payload looks like the end of a record and a new one.
PAGES = [(1, "http://a.example/x?y=1", "<p>é</p>"), (2, "http://b.example", "<p>é</p>"), (3, None, None), (4, "http://c.example/\r\nX: 1", ""),
         (5, "http://d.example/", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\r\n\r\n"), (6, "http://e.example/", "<p>é</p>"),
         (7, "http://f.example/", "long " * 50_000)]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = {r.page_id: r for r in queries.archived(pages.union(pages.limit(2))).collect()}
    assert len(got) == len(PAGES)
    last = {digest(h): i for i, _, h in PAGES}
    for i, _, html in PAGES:
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len((html or "").encode()), digest(html))
        want = last[digest(html)]
        assert (r.record_type, r.refers_to) == (("response", None) if want == i else ("revisit", want))
    assert queries.archived(pages.limit(0)).collect() == []


def test_addresses_of_any_form(spark):
    odd = ["http://x.example/a|b", "http://x.example/[1]", "http://x.example/{x}", 'http://x.example/"q\'', "http://x/%zz", "", "::", None]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(odd)], "page_id long, url string, html string")
    assert sorted(r.page_id for r in queries.archived(pages).collect()) == list(range(len(odd)))


def test_captures_nest_their_records(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    path = run_folder(spark, "warc-test")
    warc.write_pages(pages, path, "2026-01-01T00:00:00Z")
    rows = {r.metadata.payload.decode(): r for r in warc.captures(warc.read_records(spark, path)).collect()}
    r = rows["page-id: 1\r\n"]
    assert r.request.http_header.startswith("GET /x?y=1 HTTP/1.1\r\nHost: a.example")
    assert r.capture.type == "revisit" and r.capture.refers_to == rows["page-id: 6\r\n"].capture.record_id
    assert bytes(rows["page-id: 5\r\n"].capture.payload).decode() == PAGES[4][2]
    lonely = warc.read_records(spark, path).filter("type = 'response'")
    assert {x.request for x in warc.captures(lonely).collect()} == {None}


def test_several_gzip_members_in_a_file():
    parts = [b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"] * 2
    assert len(list(warc._parse(warc._unzipped(b"".join(map(gzip.compress, parts)))))) == 2
    assert len(list(warc._parse(warc._unzipped(b"".join(parts))))) == 2
