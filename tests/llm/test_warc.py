import gzip
import hashlib
import io

from pyspark.sql import functions as F

from logsift.llm import jobs, warc

LONG = "<p>é</p>" * 20


def test_pages_survive_the_archive(spark):
    rows = [(9, "http://a.example/x?y=1", LONG), (4, "http://a.example/", LONG), (4, "http://a.example/", LONG),
            (5, None, "short"), (6, "http://[bad", "short"), (7, "x\r\nWARC-Type: response", None), (None, "u", "\r\n\r\nWARC/1.1\r\n" * 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    records = warc.read_records(warc.write_archives(pages, "page_id", "url", "html")).cache()
    assert records.count() == 3 * len(rows)
    captures = warc.assemble(records).collect()
    assert len(captures) == len(rows)
    originals = {c.capture_id: c for c in captures if c.response.type == "response"}
    got = []
    for c in captures:
        key = c.metadata.fields.get("key")
        source = originals[c.response.refers_to] if c.response.refers_to else c
        payload = bytes(source.response.payload)
        assert c.response.payload_digest == hashlib.sha256(payload).hexdigest()
        assert c.metadata.fields["payload-length"] == str(len(payload))
        assert (c.n_requests, c.n_metadata) == (1, 1)
        got.append((key and int(key), payload.decode(), c.response.type, source.metadata.fields.get("key")))
    kept = lambda key, html, kind, first: (key, html or "", kind, None if first is None else str(first))
    want = [kept(9, LONG, "revisit", 4), kept(4, LONG, "response", 4), kept(4, LONG, "revisit", 4), kept(5, "short", "response", 5),
            kept(6, "short", "response", 6), kept(7, None, "response", 7), kept(None, rows[-1][2], "response", None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_listed_lengths_are_those_read(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", LONG), (2, "http://a.example/", LONG)], "page_id long, url string, html string")
    records = warc.read_records(warc.write_archives(pages, "page_id", "url", "html"), with_payload=False)
    # Made up for the test: the stored payload was cut to 7 bytes.
    cut = records.withColumn("payload_bytes", F.when(F.col("payload_bytes").isNotNull(), F.lit(7).cast("long")))
    rows = jobs.listed_pages(warc.assemble(cut)).collect()
    assert sorted((r.page_id, r.record_type, r.payload_bytes) for r in rows) == [(1, "response", 7), (2, "revisit", 7)]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.assemble(warc.read_records(warc.write_archives(pages, "page_id", "url", "html"))).count() == 0


def test_links_may_go_either_way(spark):
    row = lambda record_id, kind, to: (record_id, kind, None, to, None, None, None, {"k": "v"} if kind == "metadata" else None, None)
    records = spark.createDataFrame([
        row("a", "response", ["q"]), row("q", "request", []), row("m1", "metadata", ["a"]), row("m2", "metadata", ["a"]),
        row("b", "response", []), row("lost", "request", ["gone"]), row("info", "warcinfo", [])], warc.RECORD)
    rows = {r.capture_id: r for r in warc.assemble(records).collect()}
    assert rows["a"].request.record_id == "q" and rows["a"].metadata.record_id == "m1" and rows["a"].n_metadata == 2
    assert rows["b"].request is None and rows["gone"].response is None


def test_parsing_folds_headers_and_skips_noise():
    data = b"\r\nWARC/1.0\r\nA: 1\r\n 2\r\nContent-Length: 3\r\n\r\nxyz\r\n\r\nWARC/1.0\r\n\r\n"
    parsed = list(warc.parse(io.BytesIO(gzip.decompress(gzip.compress(data)))))
    assert parsed == [({"a": ["1 2"], "content-length": ["3"]}, b"xyz"), ({}, b"")]
